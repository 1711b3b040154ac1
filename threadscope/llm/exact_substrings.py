"""Removing every byte that lies in a string of ``MIN_BYTES`` bytes found elsewhere too.

A full suffix array holds a tuple for every byte of the corpus. Here only sampled suffixes are
kept, and what is known about them is induced to the suffixes around them:

1. Sample: in every window of ``WINDOW`` positions the one whose next ``SAMPLE_BYTES`` bytes
   hash lowest. The strings of ``MIN_BYTES`` bytes that share their lowest position form a block,
   one per about ``WINDOW / 2`` bytes. Equal strings have the same place in equal blocks.
2. Name: each block is named by the hash of its core, which all its strings contain, and of
   the whole. A core found once proves all strings of the block unique; a whole found twice
   proves them all repeated. Both are decided by counting, spread over all tasks.
3. Induce: only where repeated text begins or ends is a core repeated and the whole unique.
   Just those blocks are resolved string by string, against one block of each other name.

Hashes have 64 bits and stand for the strings. Strings never cross documents, and all are
judged on the input. Very frequent cores are spread over tasks by string hash.

Defined results: null and empty texts have no bytes; texts under ``MIN_BYTES`` lose nothing;
repeated rows repeat each other, so both lose all such strings; an empty table gives an empty
result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadscope.llm.text_arrays import Texts, slices, window_extreme
from threadscope.sources.tables import read_table
from threadscope.storage import materialize

MIN_BYTES = 400
WINDOW = 256
SAMPLE_BYTES = 32
CORE_BYTES = MIN_BYTES - WINDOW + 1
# Blocks resolved together in one group.
GROUP_BLOCKS = 4000
# Bytes hashed at a time, so that the arrays stay in a processor's cache.
SLICE = 1 << 17
_HIGH = np.uint64(0xFFFFFFFF00000000)
_LOW = np.uint64(0xFFFFFFFF)


def blocks_of(t: Texts, running: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First start, last start and sampled position of every block of strings."""
    n = len(t.data) - SAMPLE_BYTES + 1
    none = (np.zeros(0, np.int64),) * 3
    if n < WINDOW:
        return none
    order = t.rolling_hash(running, SAMPLE_BYTES)
    lowest = window_extreme((order & _HIGH) | np.arange(n, dtype=np.uint64), WINDOW)
    valid = np.zeros(len(lowest) + 1, bool)
    for a, b in zip(t.bounds[:-1], t.bounds[1:]):
        valid[a : max(a, b - MIN_BYTES + 1)] = True
    sample = np.where(valid[:-1], (lowest & _LOW).astype(np.int64), -1)
    new = np.concatenate([[0], np.flatnonzero(np.diff(sample)) + 1, [len(sample)]])
    first, last = new[:-1], new[1:] - 1
    real = sample[first] >= 0
    return first[real], last[real], sample[first][real]


def blocks(docs: DataFrame) -> DataFrame:
    """(core, whole, key, at, n) of every block of ``docs`` (key, text): ``n`` strings start
    from byte ``at`` on."""

    def run(batches):
        for batch in batches:
            keys = batch.column("key").to_numpy(zero_copy_only=False)
            for t in slices(batch.column("text"), SLICE):
                running = t.running()
                first, last, sample = blocks_of(t, running)
                of = np.searchsorted(t.bounds, first, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(t.span_hash(running, sample, sample + CORE_BYTES).view(np.int64)),
                        pa.array(t.span_hash(running, first, last + MIN_BYTES).view(np.int64)),
                        pa.array(keys[t.first + of]),
                        pa.array((first - t.bounds[of]).astype(np.int32)),
                        pa.array((last - first + 1).astype(np.int32)),
                    ],
                    ["core", "whole", "key", "at", "n"],
                )

    return docs.select("key", "text").mapInArrow(run, "core long, whole long, key long, at int, n int")


def edge_strings(texts: DataFrame, edges: DataFrame, groups: int) -> DataFrame:
    """(key, at, n) of runs of repeated strings in the blocks ``edges`` (core, key, at, n,
    times, spread)."""

    def strings(batches):
        for batch in batches:
            rows = []
            columns = (batch.column(c).to_pylist() for c in ("key", "raw", "edges"))
            for key, raw, found in zip(*columns):
                data = np.frombuffer(raw, np.uint8)
                t = Texts(0, data, np.array([0, len(data)]))
                running = t.running()
                for e in found:
                    start = np.arange(e["at"], e["at"] + e["n"])
                    h = t.span_hash(running, start, start + MIN_BYTES)
                    share = (h % np.uint64(e["spread"])).astype(np.int64)
                    for s in range(e["spread"]):
                        if (share == s).any():
                            place = start[share == s]
                            # A block has at most WINDOW strings, so their distance from the first fits in a byte.
                            after = (place - place[0]).astype(np.uint8)
                            rows.append(((e["core"] + s * 7919) % groups, key, e["times"], place[0], after.tobytes(), h[share == s].tobytes()))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], ["part", "key", "times", "at", "after", "hashes"]
            )

    def repeated(rows: pd.DataFrame) -> pd.DataFrame:
        h = np.frombuffer(b"".join(rows["hashes"]), np.uint64)
        size = rows["after"].str.len().to_numpy()
        place = np.repeat(rows["at"].to_numpy(), size) + np.frombuffer(b"".join(rows["after"]), np.uint8)
        value, at = np.unique(h, return_inverse=True)
        times = np.bincount(at, np.repeat(rows["times"].to_numpy(), size), len(value))
        hit = (times[at] > 1) & np.repeat(rows["times"].to_numpy() == 1, size)
        out = pd.DataFrame({
            "key": np.repeat(rows["key"].to_numpy(), size)[hit],
            "at": place[hit],
        }).sort_values(["key", "at"])
        new = (out["key"].diff() != 0) | (out["at"].diff() != 1)
        runs = out.groupby(new.cumsum()).agg(key=("key", "first"), at=("at", "first"), n=("at", "size"))
        return runs.astype({"key": "int64", "at": "int32", "n": "int32"})

    per_text = edges.groupBy("key").agg(F.collect_list(F.struct("core", "at", "n", "times", "spread")).alias("edges"))
    # Every column of ``texts`` is read, so that a later join by key finds the same exchange and reuses it.
    return (
        texts.join(per_text, "key")
        .mapInArrow(strings, "part long, key long, times long, at int, after binary, hashes binary")
        .groupBy("part").applyInPandas(repeated, "key long, at int, n int")
    )


def repeated_strings(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """(key, at, n): strings of ``MIN_BYTES`` bytes starting at ``at``, ``at + 1``, ... that are
    found elsewhere too. ``texts`` has the same texts as bytes (key, raw)."""
    found = materialize(blocks(docs), docs.sparkSession, "string_blocks")
    cores = (
        found.groupBy("core").agg(F.count("*").alias("total"), (F.min("whole") == F.max("whole")).alias("alike"))
        .where("total > 1").drop("total")
    )
    busy = found.join(cores, "core").checkpoint()
    named = busy.where("not alike").groupBy("core", "whole").agg(
        F.count("*").alias("times"), F.min(F.struct("key", "at", "n")).alias("one")
    ).checkpoint()
    again = busy.where("not alike").join(named.where("times > 1").select("core", "whole"), ["core", "whole"], "left_semi")
    names = named.groupBy("core").agg(F.ceil(F.count("*") / GROUP_BLOCKS).cast("int").alias("spread"))
    edges = named.join(names, "core").select("core", "one.*", "times", "spread")
    groups = max(1, named.count() // GROUP_BLOCKS)
    columns = ["key", "at", "n"]
    return busy.where("alike").select(columns).union(again.select(columns)).union(edge_strings(texts, edges, groups))


def without_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every row of ``docs`` (doc_id, text);
    ``kept`` holds the bytes that are left."""

    def cut(batches):
        for batch in batches:
            kept, counts = [], []
            for raw, runs in zip(batch.column("raw").to_pylist(), batch.column("runs").to_pylist()):
                parts, done, spans, removed = [], 0, 0, 0
                for r in runs or ():
                    start, end = r["at"], r["at"] + r["n"] - 1 + MIN_BYTES
                    if start > done or not spans:
                        spans += 1
                        parts.append(raw[done:start])
                        done = start
                    removed += max(0, end - done)
                    done = max(done, end)
                kept.append(b"".join([*parts, raw[done:]]))
                counts.append((len(raw), removed, spans))
            columns = [pa.array([c[i] for c in counts], pa.int64()) for i in range(3)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *columns, pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
            )

    keyed = docs.select(
        F.xxhash64("doc_id", "text").alias("key"), F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")
    )
    texts = keyed.select("key", "doc_id", F.col("text").cast("binary").alias("raw"))
    runs = repeated_strings(keyed, texts).groupBy("key").agg(F.array_sort(F.collect_set(F.struct("at", "n"))).alias("runs"))
    return texts.join(runs, "key", "left").select("doc_id", "raw", "runs").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def exact_substrings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What exact removal leaves of every document, as counts and a digest."""
    return without_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
