"""Corpus operators: the current version of each comment, and community-level counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadscope.functions.times import epoch_seconds, event_time, utc_month
from threadscope.sources.tables import DELETED


def current_comments(comments: DataFrame) -> DataFrame:
    """One row per id: the crawl with the largest ``retrieved_on``.

    Rows equal in (id, retrieved_on) are identical copies, so any one of them may win.
    The row-number filter becomes a partial group limit before the shuffle on ``id``.
    """
    w = Window.partitionBy("id").orderBy(F.col("retrieved_on").desc_nulls_last())
    return comments.withColumn("_v", F.row_number().over(w)).where("_v = 1").drop("_v")


def with_event_time(df: DataFrame, source: str = "created_utc") -> DataFrame:
    """Add ``created_ts`` (UTC timestamp of the epoch seconds in ``source``) and ``month``."""
    secs = epoch_seconds(F.col(source))
    return df.withColumn("created_ts", event_time(secs)).withColumn("month", utc_month(secs))


def live_author(author_col: str = "author"):
    """True for authors that are neither null nor the deleted sentinel."""
    a = F.col(author_col)
    return a.isNotNull() & (a != F.lit(DELETED))


def in_communities(df: DataFrame, names: list[str] | DataFrame, column: str = "subreddit") -> DataFrame:
    """Rows of the given communities: an ``IN`` filter for a list (pushed into the scan),
    a left-semi join for a table of names."""
    if isinstance(names, DataFrame):
        return df.join(names.select(F.col(names.columns[0]).alias(column)).distinct(), column, "left_semi")
    return df.where(F.col(column).isin(list(names)))


def community_counts(current: DataFrame) -> DataFrame:
    """Comments per community (exact names); partial aggregation before the shuffle."""
    return current.groupBy("subreddit").agg(F.count(F.lit(1)).alias("comments"))


def popular_communities(current: DataFrame, min_comments: int = 10_000) -> DataFrame:
    """Communities with strictly more than ``min_comments`` current comments, any author."""
    return community_counts(current).where(F.col("comments") > F.lit(min_comments))


def distinct_communities(comments: DataFrame) -> DataFrame:
    """Exact distinct community ids (null counted once) and distinct names, in one pass.

    Spark rewrites the two distinct counts into an expand and a two-level aggregation,
    so no single task sees all values of a key.
    """
    return comments.agg(
        (
            F.count_distinct("subreddit_id")
            + F.coalesce(F.max(F.when(F.col("subreddit_id").isNull(), 1).otherwise(0)), F.lit(0))
        ).cast("bigint").alias("community_ids"),
        (
            F.count_distinct("subreddit")
            + F.coalesce(F.max(F.when(F.col("subreddit").isNull(), 1).otherwise(0)), F.lit(0))
        ).cast("bigint").alias("names"),
    )


def community_profile(current: DataFrame, pairs: DataFrame) -> DataFrame:
    """Size, live authors, deleted share, top-level count, reply pairs and mean score."""
    base = current.groupBy("subreddit").agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_distinct(F.when(live_author(), F.col("author"))).alias("live_authors"),
        F.avg(F.when(F.col("author") == F.lit(DELETED), 1.0).otherwise(0.0)).alias("deleted_share"),
        F.count(F.when(F.col("parent_id").startswith("t3_"), F.lit(1))).alias("top_level"),
        F.avg(F.col("score").cast("double")).alias("mean_score"),
    )
    per_pair = pairs.groupBy(F.col("Subreddit").alias("subreddit")).agg(
        F.count(F.lit(1)).alias("reply_pairs")
    )
    return base.join(per_pair, "subreddit", "left").select(
        "subreddit",
        "comments",
        "live_authors",
        "deleted_share",
        "top_level",
        F.coalesce("reply_pairs", F.lit(0)).cast("bigint").alias("reply_pairs"),
        "mean_score",
    )
