"""Communities that share their commenters: exact counts, by blocks of communities.

An author who writes in m communities links m * m pairs of them, and some authors write nearly
everywhere. So communities are numbered and cut into blocks, and what an author contributes is
a few short lists, one for each block. Tasks multiply these lists as 0/1 matrices, which counts
all pairs of two blocks at once, and pass on only sums. No author's pairs are ever written out.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadscope.operators.corpus import live_author
from threadscope.operators.ranking import assign_ids, top_k

# Functions of this module travel to Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Communities in a block, and authors that are multiplied at a time.
BLOCK = 1024
AUTHORS = 2048


def _matrix(lists: list[list[int]], block: int) -> np.ndarray:
    """One row per author, with 1 for each community of the block that the author writes in."""
    out = np.zeros((len(lists), BLOCK), np.float32)
    rows = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    out[rows, np.concatenate(lists).astype(np.int64) - block * BLOCK] = 1
    return out


def _shared_in_task(batches):
    """(a, b, shared) for communities a < b, summed over the task's authors; rows come in order of
    the two blocks."""
    key, total = None, None

    def sums():
        a, b = np.nonzero(total)
        a, b, n = a + key[0] * BLOCK, b + key[1] * BLOCK, total[a, b].astype(np.int64)
        one = a < b
        return pa.RecordBatch.from_arrays([pa.array(x[one]) for x in (a, b, n)], ["a", "b", "shared"])

    for batch in batches:
        first, second, left, right = (c.to_pylist() for c in batch.columns)
        blocks = list(zip(first, second))
        at = 0
        while at < len(blocks):
            end = at
            while end < len(blocks) and end < at + AUTHORS and blocks[end] == blocks[at]:
                end += 1
            if blocks[at] != key:
                if key is not None:
                    yield sums()
                key, total = blocks[at], np.zeros((BLOCK, BLOCK), np.float64)
            total += _matrix(left[at:end], key[0]).T @ _matrix(right[at:end], key[1])
            at = end
    if key is not None:
        yield sums()


def shared_authors(members: DataFrame) -> DataFrame:
    """(a, b, shared) for each pair a < b of community numbers in ``members`` (author, number),
    whose rows are distinct, that have an author in common."""
    lists = members.groupBy("author", F.floor(F.col("number") / BLOCK).alias("block")).agg(F.collect_list("number").alias("numbers"))
    others = lists.select(F.col("author").alias("same"), F.col("block").alias("other"), F.col("numbers").alias("more"))
    pairs = lists.join(others, (F.col("author") == F.col("same")) & (F.col("block") <= F.col("other")))
    # An author of one community links none.
    pairs = pairs.where((F.col("block") < F.col("other")) | (F.size("numbers") > 1)).select("block", "other", "numbers", "more")
    return (
        pairs.sortWithinPartitions("block", "other").mapInArrow(_shared_in_task, "a long, b long, shared long")
        .groupBy("a", "b").agg(F.sum("shared").alias("shared"))
    )


def related_communities(current: DataFrame, k: int = 10) -> DataFrame:
    """(subreddit, rank, related, shared, similarity): the ``k`` communities whose live authors
    overlap most with those of each community (shared authors by authors of either)."""
    members = current.where(live_author() & F.col("subreddit").isNotNull()).select("author", "subreddit").distinct()
    numbers = assign_ids(members, ["subreddit"], name="number")
    members = members.join(numbers, "subreddit").checkpoint(eager=True)
    names = members.groupBy("subreddit", "number").agg(F.count("*").alias("authors"))
    shared = shared_authors(members.select("author", "number"))
    both = shared.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p"), "shared")
    own = names.select(F.col("number").alias("own"), "subreddit", "authors")
    other = names.select(F.col("number").alias("other"), F.col("subreddit").alias("related"), F.col("authors").alias("others"))
    found = both.join(own, F.col("p.a") == F.col("own")).join(other, F.col("p.b") == F.col("other")).select(
        "subreddit", "related", "shared", (F.col("shared") / (F.col("authors") + F.col("others") - F.col("shared"))).alias("similarity")
    )
    best = top_k(found, ["subreddit"], [F.col("similarity").desc(), F.col("related").asc()], k, name="rank")
    return best.select("subreddit", F.col("rank").cast("int").alias("rank"), "related", "shared", "similarity")
