"""Near-duplicate documents by joining MinHash signatures on their coordinates.

Every distinct shingle set gets a signature of ``COORDINATES`` minima. Two sets of Jaccard
similarity s agree in each coordinate with probability s, so linked sets (``MIN_PERCENT``
or more) agree in fewer than ``MIN_MATCHES`` of them with a probability of about 1e-7.
Candidates come from an inverted index that posts each set under its (coordinate, value)
pairs:

* Pairs met by one set only are dropped, and sets left with fewer than ``MIN_MATCHES``.
* Prefix rule: a set needs no entry under its ``MIN_MATCHES - 1`` most frequent pairs, as two
  sets with enough matches still meet under another one. That skips the longest lists.
* Lists with the same members are searched once.

Long lists are cut into blocks, and each pair of blocks is one task's work, so no task holds
more than two blocks. A task counts matching coordinates, then confirms on full shingle sets.
It skips sets that it has already joined: it returns at most one link per set instead of all
pairs, yet every pair of its sets ends up connected exactly if links connect it. Connected
components over these links give the classes.

Defined results: rows with equal shingle sets are one class without any comparison; a text
of fewer than ``SHINGLE_WORDS`` words is one shingle; a null text or one without words has
no shingles and is linked with nothing; rows that share a doc_id but not the text are
compared like any others; a row without doc_id takes the class of the rows with equal
shingles, or null if there are none. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadscope.llm.text_arrays import Texts, mix, shingle_hashes, slices
from threadscope.operators.components import connected_components
from threadscope.sources.tables import read_table

SHINGLE_WORDS = 3
MIN_PERCENT = 85
COORDINATES = 16
MIN_MATCHES = 5
# Members of a list compared in one block.
BLOCK = 1024

_SEEDS = np.random.default_rng(11).integers(1, 2**63, (2, COORDINATES), dtype=np.uint64)


def shingle_sets(t: Texts, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted within the text, and their number per text.
    A text of fewer than ``k`` words is one shingle of all of them."""
    starts, ends, owner = t.words()
    words = t.span_hash(t.running(fold_case=True), starts, ends)
    n_words = np.bincount(owner, minlength=t.count)
    hashes, first = shingle_hashes(words, owner, k)
    of = owner[first]
    short = np.flatnonzero((n_words > 0) & (n_words < k))
    if len(short):
        at = np.searchsorted(owner, short)
        whole = words[at] + np.uint64(1)
        for i in range(1, k - 1):
            more = n_words[short] > i
            whole[more] = mix(whole[more]) + words[at[more] + i] + np.uint64(i)
        hashes, of = np.concatenate([hashes, mix(whole)]), np.concatenate([of, short])
    order = np.lexsort((hashes, of))
    hashes, of = hashes[order], of[order]
    new = np.ones(len(of), bool)
    new[1:] = (of[1:] != of[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new], np.bincount(of[new], minlength=t.count)


def set_ids(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """An id per text, equal for equal shingle sets; 0 for none."""
    full = np.flatnonzero(sizes)
    ids = np.zeros(len(sizes), np.uint64)
    if len(full):
        at = (np.cumsum(sizes) - sizes)[full]
        ids[full] = mix(np.add.reduceat(mix(values ^ _SEEDS[0, 0]), at) + sizes[full].astype(np.uint64))
    return ids.view(np.int64)


def signatures(docs: DataFrame, k: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, version, n_shingles, set_id, signature): ``version`` is a hash of the text; equal shingle sets have equal ``set_id``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t in slices(batch.column("text")):
                values, sizes = shingle_sets(t, k)
                full = np.flatnonzero(sizes)
                at = (np.cumsum(sizes) - sizes)[full]
                minima = np.zeros((t.count, COORDINATES), np.uint64)
                if len(full):
                    for i in range(COORDINATES):
                        minima[full, i] = np.minimum.reduceat((values ^ _SEEDS[0, i]) * (_SEEDS[1, i] | np.uint64(1)), at)
                offsets = pa.array(np.arange(t.count + 1, dtype=np.int32) * COORDINATES)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(t.first, t.count),
                        batch.column("version").slice(t.first, t.count),
                        pa.array(sizes.astype(np.int64)),
                        pa.array(set_ids(values, sizes)),
                        pa.ListArray.from_arrays(offsets, pa.array(minima.ravel().view(np.int64))),
                    ],
                    ["doc_id", "version", "n_shingles", "set_id", "signature"],
                )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("version"), "text")
    return rows.mapInArrow(
        run, "doc_id long, version long, n_shingles long, set_id long, signature array<long>"
    )


def postings(sets: DataFrame) -> DataFrame:
    """(list_id, node, size): members of every list that has to be searched.

    ``sets`` has one row (node, signature) per distinct shingle set.
    """
    listed = sets.select("node", F.posexplode("signature").alias("i", "value")).select(
        "node", F.xxhash64("i", "value").alias("list_id")
    )
    shared = listed.groupBy("list_id").agg(F.count("*").alias("size")).where("size > 1")
    by_set = Window.partitionBy("node")
    prefix = (
        listed.join(shared, "list_id")
        .withColumn("n", F.count("*").over(by_set))
        .withColumn("rank", F.row_number().over(by_set.orderBy("size", "list_id")))
        .where(F.col("rank") <= F.col("n") - (MIN_MATCHES - 1))
        .select("list_id", "node")
    )
    distinct = (
        prefix.groupBy("list_id")
        .agg(F.count("*").alias("size"), F.sum(F.xxhash64("node").cast("decimal(20,0)")).alias("members"))
        .where("size > 1")
        .groupBy("size", "members")
        .agg(F.min("list_id").alias("list_id"))
    )
    return prefix.join(distinct.select("list_id", "size"), "list_id")


def links_among(size: np.ndarray, signature: np.ndarray, values: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """A forest of links that connects exactly the sets that links connect."""
    root = np.arange(len(size))
    links = []
    for i in range(len(size)):
        near = (signature == signature[i]).sum(1) >= MIN_MATCHES
        near &= (root != root[i]) & (100 * np.minimum(size, size[i]) >= percent * np.maximum(size, size[i]))
        others = np.flatnonzero(near)
        if not len(others):
            continue
        flat = np.concatenate([values[j] for j in others])
        at = np.minimum(np.searchsorted(values[i], flat), size[i] - 1)
        common = np.add.reduceat((values[i][at] == flat).astype(np.int64), np.cumsum(size[others]) - size[others])
        for j in others[100 * common >= percent * (size[i] + size[others] - common)]:
            if root[i] != root[j]:
                links.append((i, int(j)))
                root[root == root[j]] = root[i]
    return links


def similar_links(docs: DataFrame, sets: DataFrame, k: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """(src, dst) between shingle sets of ``percent`` similarity, enough to connect every class.

    ``sets`` has one row (node, doc_id, signature) per distinct set, with a row of ``docs``
    that holds it.
    """
    lists = postings(sets).checkpoint()

    def full_sets(batches):
        for batch in batches:
            for t in slices(batch.column("text")):
                values, sizes = shingle_sets(t, k)
                at = np.append(0, np.cumsum(sizes)) * 8
                raw = values.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(set_ids(values, sizes)), pa.array([raw[a:b] for a, b in zip(at[:-1], at[1:])], pa.binary())],
                    ["node", "shingles"],
                )

    listed = sets.join(lists.select("node").distinct(), "node", "left_semi")
    full = (
        docs.withColumn("doc_id", F.col("doc_id").cast("long"))
        .join(listed.select("doc_id").distinct(), "doc_id", "left_semi")
        .select("text")
        .mapInArrow(full_sets, "node long, shingles binary")
        .dropDuplicates(["node"])
        .join(listed.select("node", "signature"), "node")
    )
    blocks = F.ceil(F.col("size") / BLOCK)
    dealt = (
        lists.withColumn("own", F.pmod(F.xxhash64("node"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .select("list_id", "node", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
    )

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        values = [np.frombuffer(v, np.uint64) for v in rows["shingles"]]
        nodes = rows["node"].to_numpy()
        found = links_among(np.array([len(v) for v in values]), np.stack(rows["signature"]), values, percent)
        return pd.DataFrame([(nodes[i], nodes[j]) for i, j in found], columns=["src", "dst"], dtype="int64")

    return dealt.join(full, "node").groupBy("list_id", "a", "b").applyInPandas(search, "src long, dst long").distinct().checkpoint()


def duplicate_classes(docs: DataFrame, k: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept, version) for every row of ``docs`` (doc_id, text, ...)."""
    signed = signatures(docs, k).checkpoint()
    sets = (
        signed.where("n_shingles > 0")
        .groupBy(F.col("set_id").alias("node"))
        .agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature"))
        .checkpoint()
    )
    classes = connected_components(similar_links(docs, sets, k, percent)).withColumnRenamed("id", "node")
    named = sets.select("node", "doc_id").join(classes, "node", "left").withColumn("class", F.coalesce("component", "node"))
    smallest = named.groupBy("class").agg(F.min("doc_id").alias("component_id"))
    by_set = named.join(smallest, "class").select(F.col("node").alias("set_id"), "component_id")
    same = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return (
        signed.select("doc_id", "version", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_id")).alias("set_id"))
        .join(by_set, "set_id", "left")
        .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
        .select("doc_id", "n_shingles", "component_id", same.alias("kept"), "version")
    )


def one_of_each(docs: DataFrame, k: int, percent: int) -> DataFrame:
    """``docs`` without near-duplicates: the smallest doc_id of each class stays, once."""
    # One column names a row in both steps, so that whole documents are exchanged once. It leaves out a null id.
    names = docs.columns
    kept = duplicate_classes(docs, k, percent).where("kept").select(F.concat_ws(" ", "doc_id", "version").alias("_row")).distinct()
    row = F.concat_ws(" ", F.col("doc_id").cast("long"), F.xxhash64("text"))
    whole = docs.select(row.alias("_row"), F.struct(*names).alias("_whole"))
    return whole.join(kept, "_row").dropDuplicates(["_row"]).select(*[F.col("_whole").getField(c).alias(c) for c in names])


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near-duplicates of every document; the smallest doc_id of each is kept."""
    return duplicate_classes(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
