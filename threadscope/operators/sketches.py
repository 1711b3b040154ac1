"""Bounded-error sketches per community, merged across tasks before the shuffle.

* Distinct authors: HyperLogLog++ (``approx_count_distinct``). With relative standard
  deviation 0.01 the sketch has 2^14 registers (about 12 KB per community); small counts
  use the exact linear-counting range. The promised error is 5% (or 2 below 40 authors), more
  than five standard deviations.
* Score quantiles: Greenwald-Khanna summaries (``percentile_approx``) whose answers are
  values of the column; with accuracy 10,000 the rank error is at most n / 10,000,
  well inside 0.01 n + 1.

Both aggregate partially in every task, so a community with a third of all rows never
sends its rows to one task, only its sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadscope.operators.corpus import live_author

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_authors(current: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """(subreddit, approx_authors) over live authors."""
    return (
        current.where(live_author())
        .groupBy("subreddit")
        .agg(F.approx_count_distinct("author", rsd).cast("bigint").alias("approx_authors"))
    )


def approx_score_quantiles(current: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """(subreddit, comments, p50, p90) over non-null scores."""
    q = F.percentile_approx("score", [0.5, 0.9], accuracy)
    return (
        current.where(F.col("score").isNotNull())
        .groupBy("subreddit")
        .agg(F.count(F.lit(1)).alias("comments"), q.alias("_q"))
        .select(
            "subreddit", "comments",
            F.col("_q")[0].cast("bigint").alias("p50"), F.col("_q")[1].cast("bigint").alias("p90"),
        )
    )
