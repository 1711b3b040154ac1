"""Plan shapes that matter at scale: pushdown, pruning, partial limits, no single-task steps."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from conftest import tables
from threadscope.operators import search as S
from threadscope.operators.ranking import positions
from threadscope.operators.replies import reply_pairs
from threadscope.plans import corpus


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reply_pairs_read_only_needed_columns(spark):
    plan = _plan(reply_pairs(corpus.current(spark, tables("sf0.001"))))
    scans = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert scans and all("body" not in line and "author_flair" not in line for line in scans)


def test_newest_crawl_limits_before_the_shuffle(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(corpus.current(spark, tables("sf0.001")).select("id", "subreddit"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in plan and "Partial" in plan


def _single_partition_inputs(plan: str) -> list[str]:
    lines = plan.splitlines()
    return [lines[i + 1] for i, line in enumerate(lines) if "Exchange SinglePartition" in line]


def test_positions_never_gather_rows_in_one_task(spark):
    df = spark.range(1000).select((F.col("id") % 3).alias("g"), F.col("id").alias("v"))
    assert _single_partition_inputs(_plan(positions(df, ["g"], [F.col("v")]))) == []
    # a global order gathers only the per-task offset table (one row per task)
    inputs = _single_partition_inputs(_plan(positions(df, [], [F.col("v")])))
    assert inputs and all("keys=[_task" in line for line in inputs)


def test_comments_are_not_shuffled_to_find_mentions(spark):
    docs = S.documents(spark.createDataFrame([("1", "zorblax here")], "id string, body string"))
    terms = spark.createDataFrame([(1, "zorblax")], "term_id int, term string").coalesce(1)
    plan = _plan(S.mentions(docs, F.broadcast(terms)))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
