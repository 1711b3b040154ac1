"""SentencePiece encoding and decoding, with giant texts encoded by a parallel scan.

Two neighbouring pieces can stand in a byte-pair encoding only if encoding their joint text
gives the same two back. Let such a step score 0 and any other minus infinity: of all ways to
cut a text into pieces exactly one has a finite total, and that is its encoding. So encoding is a
best path, and best paths can be computed in parts.

A text over ``CHUNK`` characters is split anywhere. Each chunk finds out, for every last
piece that may stand before it, which last pieces it can end with: a transfer matrix over
boundary states, kept as the list of its finite entries. Matrices of neighbouring chunks
combine associatively. Once the state at every boundary is known, each chunk traces its own
pieces, without the others. Pieces never run on into a space, so a chunk's matrix depends on
the words at its edges alone.

Defined results: null and empty texts have no pieces; characters outside the vocabulary are
written as bytes; repeated rows are encoded alike; an empty table gives an empty result.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadscope.llm.workers import kept
from threadscope.sources.tables import read_table
from threadscope.storage import materialize

CHUNK = 50_000
# Words, and beginnings of words, whose ids a Python worker remembers.
CACHED = 250_000
SPACE = "▁"
# Longer words are encoded from their start on, without remembering their beginnings.
LONG_WORD = 64
UNIT = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
WORD_START = re.compile(f"(?<=[^{SPACE}]){SPACE}")


class PieceModel:
    """Pieces of a byte-pair SentencePiece model with byte fallback."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        special = {i for i in range(len(self.pieces)) if model.is_byte(i) or model.is_control(i) or model.is_unknown(i)}
        self.ids = {p: i for i, p in enumerate(self.pieces) if i not in special}
        self.score = {p: model.get_score(i) for p, i in self.ids.items()}
        self.bytes = {int(self.pieces[i][3:5], 16): i for i in special if model.is_byte(i)}
        byte_of = {i: b for b, i in self.bytes.items()}
        self.raw = [bytes([byte_of[i]]) if i in byte_of else p.encode() for i, p in enumerate(self.pieces)]
        self.longest = max(map(len, self.ids))
        # Length of the longest piece by its last three characters.
        self.reach: dict[str, int] = {}
        for piece in sorted(self.ids, key=len):
            self.reach[piece[-3:]] = len(piece)
        self.fits: dict[tuple[str, str], bool] = {}
        # Ids and last piece by word; plain values, which Python's garbage collector needn't visit.
        self.words: dict[str, bytes] = {}
        self.last: dict[str, str] = {}

    def merge(self, text: str) -> list[str]:
        """Pieces of a short text: join the pair of the best score until none is left."""
        parts = list(text)
        while True:
            pairs = [(-self.score[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.score]
            if not pairs:
                return parts
            i = min(pairs)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def may_follow(self, a: str, b: str) -> bool:
        known = self.fits.get((a, b))
        if known is None:
            if len(self.fits) > 2 * CACHED:
                self.fits.clear()
            known = self.fits[a, b] = self.merge(a + b) == [a, b]
        return known

    def last_pieces(self, text: str, start: int, before: str) -> list[str | None]:
        """For each end from ``start`` on, the last piece of the only path there from piece
        ``before``, or None."""
        last: list[str | None] = [before] + [None] * (len(text) - start)
        reached, ids, fits = [start], self.ids, self.fits
        for end in range(start + 1, len(text) + 1):
            for at in reached:
                if end - at > self.longest:
                    continue
                piece = text[at:end]
                if piece in ids or end - at == 1:
                    previous = last[at - start]
                    if not previous or fits.get((previous, piece)) or self.may_follow(previous, piece):
                        last[end - start] = piece
                        reached.append(end)
                        break
            if len(reached) > 64 and end - reached[0] > self.longest:
                reached = [r for r in reached if end - r <= self.longest]
        return last

    def trace(self, last: list[str | None], end: int) -> bytes:
        """Ids of the path that ends at ``end`` (relative to its start)."""
        path = []
        while end:
            path.append(last[end])
            end -= len(last[end])
        found = []
        for piece in reversed(path):
            found += [self.ids[piece]] if piece in self.ids else [self.bytes[b] for b in piece.encode()]
        return np.array(found, np.uint32).tobytes()

    def begun(self, word: str) -> bytes:
        """Ids of a word or the beginning of one. The path to a place doesn't depend on what
        follows, so words share those of their common beginnings."""
        size, ids = len(word), self.ids
        for at in range(max(0, size - self.reach.get(word[-3:], 2)), size):
            piece = word[at:]
            if piece in ids or at == size - 1:
                path = b""
                if at:
                    start = word[:at]
                    path = self.words.get(start) or self.begun(start)
                    before = self.last[start]
                    if not (self.fits.get((before, piece)) or self.may_follow(before, piece)):
                        continue
                break
        known = ids.get(piece)
        if known is None:
            path += b"".join(self.bytes[b].to_bytes(4, "little") for b in piece.encode())
        else:
            piece = self.pieces[known]
            path += known.to_bytes(4, "little")
        self.last[word], self.words[word] = piece, path
        return path

    def encode(self, text: str) -> bytes:
        """Ids of a text that starts and ends between words, word by word."""
        if len(self.words) > CACHED:
            self.words.clear()
            self.last.clear()
        out, words = [], self.words
        for unit in UNIT.findall(text):
            if len(unit) > LONG_WORD:
                out.append(self.trace(self.last_pieces(unit, 0, ""), len(unit)))
            else:
                out.append(words.get(unit) or self.begun(unit))
        return b"".join(out)

    def decode(self, ids: np.ndarray) -> str:
        """Text of ids; the space put before a text when it was encoded is taken off."""
        return b"".join(map(self.raw.__getitem__, ids.tolist())).decode("utf-8", "replace").replace(SPACE, " ")[1:]

    def edges(self, text: str, start: int) -> tuple[int, int] | None:
        """First and last place from ``start`` on where a word begins."""
        found = [m.start() for m in WORD_START.finditer(text, max(start, 1))]
        return (found[0], found[-1]) if found else None

    def ends(self, text: str, start: int, before: str, final: bool) -> list[tuple[int, str]]:
        """States in which a path can leave ``text``: characters left over, and last
        piece, which is empty where a word begins."""
        last = self.last_pieces(text, start, before)
        spare = range(1 if final else min(self.longest, len(last)))
        return [(n, last[-1 - n]) for n in spare if last[-1 - n] is not None]

    def transfer(self, text: str, start: int, first: bool, final: bool) -> list[tuple[int, str, int, str]]:
        """Finite entries of a chunk's matrix: state before it, state at its end. ``text`` has
        the chunk from ``start`` on, and before it what pieces across the boundary need."""
        states = [(0, "")]
        if not first:
            places = range(start, max(0, start - self.longest), -1)
            states = [(start - p, "") for p in places if WORD_START.match(text, p)]
            states += [
                (start - p, text[at:p]) for p in places for at in range(max(0, p - self.longest), p) if text[at:p] in self.ids or p - at == 1
            ]
        words = self.edges(text, start)
        out = []
        common = self.ends(text, words[1], "", final) if words else []
        for n, piece in states:
            if words:
                whole = self.last_pieces(text[: words[0]], start - n, piece)[-1] is not None
                out += [(n, piece, *end) for end in common] if whole else []
            else:
                out += [(n, piece, *end) for end in self.ends(text, start - n, piece, final)]
        return out

    def between(self, text: str, start: int, before: str, left: int) -> bytes:
        """Ids from a known state to the end of ``text`` less ``left`` characters."""
        end, words = len(text) - left, self.edges(text, start)
        if not words or words[0] >= end:
            return self.trace(self.last_pieces(text[:end], start, before), end - start)
        head = self.trace(self.last_pieces(text[: words[0]], start, before), words[0] - start)
        tail = self.last_pieces(text[words[1] : end], 0, "") if words[1] < end else [""]
        return head + self.encode(text[words[0] : words[1]]) + self.trace(tail, len(tail) - 1)


def encode(docs: DataFrame, model_path: str) -> DataFrame:
    """``ids`` (little-endian unsigned 32-bit) of every row of ``docs`` (row, text), by ``row``."""
    marked = docs.select("row", F.when(F.length("text") > 0, F.concat(F.lit(SPACE), F.translate("text", " ", SPACE))).otherwise("").alias("text"))
    context = 64

    def short(batches):
        model = kept(f"pieces of {model_path}", lambda: PieceModel(model_path))
        for batch in batches:
            ids = [model.encode(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(ids, pa.binary())], ["row", "ids"])

    def matrices(frames):
        model = kept(f"pieces of {model_path}", lambda: PieceModel(model_path))
        for frame in frames:
            frame["matrix"] = [
                [dict(zip(("n", "piece", "left", "last"), e)) for e in model.transfer(r.part, r.start, r.chunk == 0, r.final)] for r in frame.itertuples()
            ]
            yield frame[["key", "chunk", "matrix"]]

    def boundaries(rows: pd.DataFrame) -> pd.DataFrame:
        """State before and after each chunk on the one path through all matrices of a text."""
        rows = rows.sort_values("chunk")
        steps, reached = [], {(0, "")}
        for matrix in rows["matrix"]:
            steps.append({(e["left"], e["last"]): (e["n"], e["piece"]) for e in matrix if (e["n"], e["piece"]) in reached})
            reached = set(steps[-1])
        state, out = next(iter(reached)), []
        for step in reversed(steps):
            out.append((*step[state], state[0]))
            state = step[state]
        found = pd.DataFrame(out[::-1], columns=["n", "piece", "left"])
        return found.assign(key=rows["key"].to_numpy(), chunk=rows["chunk"].to_numpy())[["key", "chunk", "n", "piece", "left"]]

    def pieces(frames):
        model = kept(f"pieces of {model_path}", lambda: PieceModel(model_path))
        for frame in frames:
            frame["ids"] = [model.between(r.part, r.start - r.n, r.piece, r.left) for r in frame.itertuples()]
            yield frame[["key", "chunk", "ids"]]

    giant = F.length("text") > CHUNK
    last = F.ceil(F.length("text") / CHUNK) - 1
    begin = F.greatest(F.col("chunk") * CHUNK - context, F.lit(0))
    # Ids may be null or come again, so every giant text gets a key, stored to stay the same.
    giants = materialize(marked.where(giant).withColumn("key", F.monotonically_increasing_id()), docs.sparkSession, "giant_texts")
    chunks = (
        giants.withColumn("final", last).withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), last)))
        .select(
            "key", "chunk", (F.col("chunk") == F.col("final")).alias("final"), (F.col("chunk") * CHUNK - begin).alias("start"),
            F.expr("substring(text, cast(greatest(chunk * {0} - {1}, 0) as int) + 1, cast((chunk + 1) * {0} - greatest(chunk * {0} - {1}, 0) as int))".format(CHUNK, context)).alias("part"),
        )
        .repartition("key", "chunk")
    )
    states = (
        chunks.mapInPandas(matrices, "key long, chunk long, matrix array<struct<n int, piece string, left int, last string>>")
        .groupBy("key").applyInPandas(boundaries, "key long, chunk long, n int, piece string, left int")
    )
    traced = (
        chunks.join(states, ["key", "chunk"]).mapInPandas(pieces, "key long, chunk long, ids binary")
        .groupBy("key").agg(F.array_sort(F.collect_list(F.struct("chunk", "ids"))).alias("all"))
        .select("key", F.aggregate("all", F.lit(b""), lambda a, x: F.concat(a, x["ids"])).alias("ids"))
    )
    return marked.where(~giant).mapInArrow(short, "row long, ids binary").union(giants.join(traced, "key").select("row", "ids"))


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """``encoded`` (row, ids) with the ``text`` of each row's ids."""

    def run(batches):
        model = kept(f"pieces of {model_path}", lambda: PieceModel(model_path))
        for batch in batches:
            texts = [model.decode(np.frombuffer(b, np.uint32)) for b in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("ids"), pa.array(texts, pa.string())], ["row", "ids", "text"])

    return encoded.select("row", "ids").mapInArrow(run, "row long, ids binary, text string")


def document_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of pieces and checksum of the ids of every document, and of the text decoded from them."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, tables_dir, "documents").select(F.col("doc_id").cast("long").alias("row"), "text")
    # Ids are stored first, so that the same Python workers encode and then decode.
    encoded = materialize(encode(docs, path), spark, "document_pieces")
    return decode(encoded, path).select(
        F.col("row").alias("doc_id"), F.expr("octet_length(ids) div 4").alias("n_pieces"), F.crc32("ids").alias("ids_crc32"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
    )
