"""Packing documents into fixed-length training sequences with a grouping genetic algorithm.

Every document is tokenised whole and ends with an end token. Documents longer than a
sequence are cut into full sequences and a remainder; nothing else is cut. The remainders are
packed so that few sequences are needed.

A solution is a partition of documents into sequences, so it is bred by sequences, not by
documents: a child takes a few well-filled sequences of one parent whole, drops the sequences
of the other parent that hold the same documents, and puts the documents displaced by that
where they fit best. Remainders are dealt into blocks of about ``BLOCK`` documents. Each block
evolves on several islands, each in its own task; between epochs every island receives the
best solution of its neighbour. A block is finished early once it needs no more sequences than
its tokens do. Documents of sequences left under ``WELL_FILLED`` full are dealt and packed once
more, now over all blocks together.

Defined results: a null or empty text is the end token alone; repeated rows are packed once
each; a document of exactly one sequence fills it; an empty table gives an empty result.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadscope.llm.workers import kept
from threadscope.sources.tables import read_table

SEQUENCE = 4096
END_TOKEN = 1
BLOCK = 20_000
ISLANDS = 3
EPOCHS = 3
GENERATIONS = 6
POPULATION = 3
# Share of a parent's sequences that a child takes over.
INJECTED = 0.02
WELL_FILLED = 0.98
# Words whose ids a Python worker remembers.
CACHED_WORDS = 800_000
# Documents whose words are looked up together.
DOCUMENTS = 1024
_MARKS = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum())


class WordTokenizer:
    """Ids of whole texts from a tokenizer that never joins characters across a space.

    Ids of a word are remembered. Letters and the marks that follow them are separate units
    of such a vocabulary, and it ignores case, so a new word is put together from those.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.known = Tokenizer.from_file(path), {}
        ends = [i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]
        self.ends_unit = np.zeros(self.tokenizer.get_vocab_size() + 1, bool)
        self.ends_unit[ends] = True

    def _encode(self, words: list[str]) -> None:
        for word, found in zip(words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False)):
            self.known[word] = np.array(found.ids, np.uint32).tobytes()

    def _encode_letters(self, words: list[str]) -> None:
        """Encode words of letters alone, many as one text: the last token of each is marked."""
        for at in range(0, len(words), 256):
            some = words[at : at + 256]
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, np.uint32)
            ends = np.flatnonzero(self.ends_unit[ids]) + 1
            if len(ends) != len(some):
                self._encode(some)
                continue
            raw, start = ids.tobytes(), 0
            for word, end in zip(some, (4 * ends).tolist()):
                self.known[word] = raw[start:end]
                start = end

    def _learn(self, new: set[str]) -> None:
        parts = {}
        for word in new:
            letters = word.rstrip(_MARKS)
            # Letters whose lower case has a combining mark (such as İ) belong with the marks behind them.
            if letters.isalpha() and len(lower := letters.lower()) == len(letters):
                parts[word] = (lower if letters.isascii() else letters, word[len(letters) :])
        letters = {pair[0] for pair in parts.values()}
        self._encode_letters(list(letters.difference(self.known)))
        self._encode(list(({pair[1] for pair in parts.values()} | (new - parts.keys())).difference(self.known)))
        for word, (letters, marks) in parts.items():
            if marks or word != letters:
                self.known[word] = self.known[letters] + self.known[marks]

    def encode(self, texts: pa.Array | list[str | None]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        column = pc.fill_null(pa.array(texts, pa.string()) if isinstance(texts, list) else texts, "")
        split = pc.split_pattern(pc.replace_substring(column, "\n", " "), " ")
        # Words that come again are looked up once; their ids are copied as arrays.
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        self._learn(set(words).difference(self.known))
        found = [self.known[w] for w in words]
        size = np.fromiter(map(len, found), np.int64, len(found)) // 4
        ids = pa.LargeListArray.from_arrays(np.append(0, np.cumsum(size)), np.frombuffer(b"".join(found), np.uint32))
        raw = ids.take(coded.indices).flatten().to_numpy().tobytes()
        before = np.append(0, np.cumsum(size[coded.indices.to_numpy()]))
        bounds = 4 * before[np.append(0, np.cumsum(split.value_lengths().to_numpy()))]
        return [raw[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]


def tokenized_pieces(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) of every row of ``docs`` (doc_id, text)."""

    def run(batches):
        tokenizer = kept(f"words of {tokenizer_path}", lambda: WordTokenizer(tokenizer_path))
        end = np.array([END_TOKEN], np.uint32).tobytes()
        for batch in batches:
            ids = batch.column("doc_id")
            for at in range(0, len(ids), DOCUMENTS):
                rows = []
                for i, b in enumerate(tokenizer.encode(batch.column("text").slice(at, DOCUMENTS))):
                    b += end
                    for p, start in enumerate(range(0, len(b), 4 * SEQUENCE)):
                        cut = b[start : start + 4 * SEQUENCE]
                        rows.append((at + i, p, start // 4, len(cut) // 4, zlib.crc32(cut)))
                row, piece, start, length, crc = (pa.array(c, pa.int64()) for c in zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [ids.take(row), piece.cast(pa.int32()), start, length, crc],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


def best_fit(lengths: np.ndarray, items: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Place ``items``, longest first, in the fullest sequence with room; -1 in ``bins`` means
    not placed. Returns ``bins`` completed and numbered from 0."""
    placed = bins >= 0
    names, own = np.unique(bins[placed], return_inverse=True)
    bins[placed] = own
    rooms = SEQUENCE - np.bincount(own, lengths[placed], len(names)).astype(np.int64)
    free = sorted((int(r), i) for i, r in enumerate(rooms) if r)
    following = len(names)
    for i in items[np.argsort(-lengths[items], kind="stable")].tolist():
        need = int(lengths[i])
        at = bisect_left(free, (need, -1))
        if at < len(free):
            room, where = free.pop(at)
        else:
            room, where, following = SEQUENCE, following, following + 1
        bins[i] = where
        if room > need:
            insort(free, (room - need, where))
    return bins


def fitness(lengths: np.ndarray, bins: np.ndarray) -> float:
    """Mean squared fill: rewards few sequences, and full ones beside an emptier one."""
    return float(np.mean((np.bincount(bins, lengths) / SEQUENCE) ** 2))


def crossover(lengths: np.ndarray, a: np.ndarray, b: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """A child of ``a`` that takes some well-filled sequences of ``b`` whole."""
    fill = np.bincount(b, lengths)
    best = np.argsort(-fill)[: max(1, len(fill) // 2)]
    taken = np.isin(b, rng.choice(best, max(1, int(len(fill) * INJECTED)), replace=False))
    child = a.copy()
    displaced = np.isin(a, a[taken]) & ~taken
    child[taken] = b[taken] + a.max() + 1
    child[displaced] = -1
    return best_fit(lengths, np.flatnonzero(displaced), child)


def evolve(lengths: np.ndarray, population: list[np.ndarray], seed: int) -> list[np.ndarray]:
    """Some generations on one island, best solution first."""
    rng = np.random.default_rng(seed)
    nothing = np.full(len(lengths), -1)
    while len(population) < POPULATION:
        some = np.argsort(-lengths * (1 + 0.1 * len(population) * rng.random(len(lengths))), kind="stable")
        head = some[: len(some) // 2 if population else len(some)]
        population.append(best_fit(lengths, np.setdiff1d(some, head), best_fit(lengths, head, nothing.copy())))
        if population[-1].max() + 1 <= -(-lengths.sum() // SEQUENCE):
            return [population[-1]]
    for _ in range(GENERATIONS):
        population.sort(key=lambda s: -fitness(lengths, s))
        if population[0].max() + 1 <= -(-lengths.sum() // SEQUENCE):
            break
        a, b = rng.choice(len(population), 2, replace=False)
        population[-1] = crossover(lengths, population[a], population[b], rng)
    return sorted(population, key=lambda s: -fitness(lengths, s))


_STATE = "block long, island long, ids binary, lengths binary, solutions binary, sequences long, fitness double"


def _settle(rows: pd.DataFrame) -> pd.DataFrame:
    """One row per island of a block, without solutions yet."""
    rows = rows.sort_values("piece_id")
    ids, lengths = (rows[c].to_numpy(np.int64).tobytes() for c in ("piece_id", "length"))
    return pd.DataFrame({
        "block": rows["block"].iloc[0], "island": range(ISLANDS), "ids": ids, "lengths": lengths,
        "solutions": b"", "sequences": 0, "fitness": 0.0,
    })


def _epoch(frames):
    """Breed on each island, starting from its solutions and the one that arrived."""
    for frame in frames:
        for r in frame.itertuples():
            lengths = np.frombuffer(r.lengths, np.int64)
            known = np.frombuffer(r.solutions + (r.arrived or b""), np.int64).reshape(-1, len(lengths))
            population = evolve(lengths, [s.copy() for s in known], 1000 * r.block + 10 * r.island + len(known))[:POPULATION]
            yield pd.DataFrame({
                "block": [r.block], "island": [r.island], "ids": [r.ids], "lengths": [r.lengths],
                "solutions": [np.stack(population).astype(np.int64).tobytes()],
                "sequences": [int(population[0].max()) + 1], "fitness": [fitness(lengths, population[0])],
            })


def _lay_out(frames):
    """A block's best solution as one row per piece."""
    for frame in frames:
        for r in frame.itertuples():
            lengths = np.frombuffer(r.lengths, np.int64)
            bins = np.frombuffer(r.solutions, np.int64)[: len(lengths)]
            yield pd.DataFrame({
                "piece_id": np.frombuffer(r.ids, np.int64), "length": lengths, "block": r.block,
                "sequence": bins, "fill": np.bincount(bins, lengths)[bins] / SEQUENCE,
            })


def pack(pieces: DataFrame, first_block: int = 0) -> DataFrame:
    """(piece_id, length, block, sequence, fill) for ``pieces`` (piece_id, length): sequences
    are numbered within a block, and blocks from ``first_block``."""
    blocks = max(1, -(-pieces.count() // BLOCK))
    ring = Window.partitionBy("block").orderBy("island")
    everyone = ring.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    elite = F.expr("substring(solutions, 1, length(lengths))")
    state = (
        pieces.select("piece_id", "length", (F.pmod(F.xxhash64("piece_id"), F.lit(blocks)) + first_block).alias("block"))
        .groupBy("block").applyInPandas(_settle, _STATE)
    )
    for _ in range(EPOCHS):
        arrived = F.coalesce(F.lag(elite).over(ring), F.last(elite).over(everyone))
        state = state.withColumn("arrived", arrived).repartition("block", "island").mapInPandas(_epoch, _STATE)
    first = Window.partitionBy("block").orderBy("sequences", F.desc("fitness"), "island")
    return state.withColumn("_n", F.row_number().over(first)).where("_n = 1").drop("_n").mapInPandas(
        _lay_out, "piece_id long, length long, block long, sequence long, fill double"
    )


def packed(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """One row per piece of every row of ``docs`` (doc_id, text): the columns of
    :func:`tokenized_pieces` with ``sequence_id`` and the piece's ``offset`` there."""
    pieces = tokenized_pieces(docs, tokenizer_path).withColumn("piece_id", F.monotonically_increasing_id()).checkpoint()
    placed = pack(pieces.where(F.col("length") < SEQUENCE)).checkpoint()
    well = F.col("fill") >= WELL_FILLED
    blocks = placed.agg(F.max("block")).first()[0] or 0
    placed = placed.where(well).unionByName(pack(placed.where(~well), blocks + 1))
    inside = Window.partitionBy("block", "sequence").orderBy("piece_id")
    placed = placed.select(
        "piece_id",
        (2 * (F.col("block") * F.lit(BLOCK * BLOCK) + F.col("sequence"))).alias("sequence_id"),
        (F.sum("length").over(inside) - F.col("length")).alias("offset"),
    )
    # A full piece is a sequence of its own; those have odd numbers.
    return pieces.join(placed, "piece_id", "left").select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        F.coalesce("sequence_id", 2 * F.col("piece_id") + 1).alias("sequence_id"),
        F.coalesce("offset", F.lit(0).cast("long")).alias("offset"),
    )


def sequence_packing(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document packed into sequences of 4096 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return packed(docs, os.path.join(folder, "word_bpe_49k.json"))
