"""Reply pairs and the who-replies-to-whom graph built from them.

A reply pair is a current comment R whose ``parent_id`` equals the ``name`` of a current
comment P. It belongs to P's community. Top-level comments (parent is a thread) and
replies to absent parents form no pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadscope.operators.corpus import live_author

# Comment names carry this kind prefix; only such parents can pair.
COMMENT_PREFIX = "t1_"

PAIR_COLUMNS = [
    "Subreddit", "OrigId", "RespId", "OrigAuth", "RespAuth", "OrigScore", "RespScore",
    "OrigLikes", "RespLikes", "OrigReports", "RespReports", "OrigUps", "RespUps",
    "OrigDowns", "RespDowns", "OrigControv", "RespControv",
]

_SIDE_FIELDS = [
    ("Id", "name"), ("Auth", "author"), ("Score", "score"), ("Likes", "likes"),
    ("Reports", "num_reports"), ("Ups", "ups"), ("Downs", "downs"), ("Controv", "controversiality"),
]


def reply_pairs(current: DataFrame) -> DataFrame:
    """The 17-column reply-pair table: P's community, then Orig (P) and Resp (R) fields.

    Both sides are pruned to the eight fields they carry and filtered to comment names
    before the shuffle, so thread-level replies never cross the network.
    """
    parents = current.where(F.col("name").startswith(COMMENT_PREFIX)).select(
        F.col("subreddit").alias("Subreddit"),
        *[F.col(src).alias("Orig" + dst) for dst, src in _SIDE_FIELDS],
    )
    replies = current.where(F.col("parent_id").startswith(COMMENT_PREFIX)).select(
        F.col("parent_id").alias("_parent"),
        *[F.col(src).alias("Resp" + dst) for dst, src in _SIDE_FIELDS],
    )
    joined = parents.join(replies, parents["OrigId"] == replies["_parent"], "inner")
    return joined.select(*PAIR_COLUMNS)


def active_reply_communities(pairs: DataFrame, min_pairs: int = 1_000) -> DataFrame:
    """Communities with strictly more than ``min_pairs`` pairs, counted before any author filter."""
    return (
        pairs.groupBy(F.col("Subreddit").alias("subreddit"))
        .agg(F.count(F.lit(1)).alias("pairs"))
        .where(F.col("pairs") > F.lit(min_pairs))
    )


def author_edges(pairs: DataFrame, weight: str = "RespUps") -> DataFrame:
    """One edge per pair between live authors: (subreddit, src = replier, dst = parent author,
    weight), the weight being the reply's upvotes or another column of the pairs.

    Parallel edges and self-loops stay.
    """
    return pairs.where(live_author("RespAuth") & live_author("OrigAuth")).select(
        F.col("Subreddit").alias("subreddit"),
        F.col("RespAuth").alias("src"),
        F.col("OrigAuth").alias("dst"),
        F.col(weight).alias("weight"),
    )


def encode_edges(edges: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Author edges with both endpoints replaced by dictionary ids (author, id).

    Two joins; an edge whose author has no id (deleted or null authors are never in the
    dictionary) is dropped.
    """
    ids = dictionary.select("author", "id")
    return (
        edges.join(ids.withColumnRenamed("author", "src").withColumnRenamed("id", "src_id"), "src")
        .join(ids.withColumnRenamed("author", "dst").withColumnRenamed("id", "dst_id"), "dst")
        .select("subreddit", "src_id", "dst_id", *[c for c in edges.columns if c not in ("subreddit", "src", "dst")])
    )


def distinct_pair_authors(pairs: DataFrame) -> DataFrame:
    """Live authors on either side of any pair, from one scan (explode, then distinct)."""
    both = pairs.select(F.explode(F.array("OrigAuth", "RespAuth")).alias("author"))
    return both.where(live_author("author")).distinct()


def mutual_repliers(edges: DataFrame) -> DataFrame:
    """Author pairs of one community who replied to each other in both directions.

    Edges are first collapsed to counts per ordered pair (partial aggregation), then
    joined with their reverse on the ordered pair key.
    """
    counts = (
        edges.where(F.col("src") != F.col("dst"))
        .groupBy("subreddit", "src", "dst")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    fwd = counts.where(F.col("src") < F.col("dst")).select(
        "subreddit", F.col("src").alias("author_a"), F.col("dst").alias("author_b"),
        F.col("n").alias("a_to_b"),
    )
    back = counts.where(F.col("src") > F.col("dst")).select(
        "subreddit", F.col("dst").alias("author_a"), F.col("src").alias("author_b"),
        F.col("n").alias("b_to_a"),
    )
    return fwd.join(back, ["subreddit", "author_a", "author_b"], "inner")


def comment_graph_edges(current: DataFrame) -> DataFrame:
    """One edge per comment with a parent: its name to the parent's name or thread, weight 1."""
    return current.where(F.col("parent_id").isNotNull()).select(
        F.col("name").alias("src"), F.col("parent_id").alias("dst"), F.lit(1.0).alias("weight")
    )
