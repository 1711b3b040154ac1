"""Streams over landed dump files: restarts, replays and late comments."""

from __future__ import annotations

import os

import json

from pyspark.sql import functions as F
from threadscope.storage import fresh_dir
from threadscope.streaming import dump_stream as DS


def _line(i: str, sub: str, created: int, retrieved: int, body: str = "zorblax glimmerball", score=1) -> str:
    return json.dumps(
        {"id": i, "subreddit": sub, "subreddit_id": "t5_" + sub, "author": "u" + i, "body": body,
         "created_utc": str(created), "retrieved_on": retrieved, "score": score}
    )


DAY = 86400
T0 = 1388534400  # 2014-01-01
# Made-up dump files for the test; file m3 holds a late comment from the first day.
FILES = {
    "m1": [_line("a", "Pets", T0, T0 + 10), _line("b", "Pets", T0 + 5, T0 + 10), "{broken"],
    "m2": [_line("c", "Pets", T0 + DAY, T0 + DAY + 9), _line("a", "Pets", T0, T0 + 99, score=7)],
    "m3": [_line("d", "Pets", T0 + 60, T0 + 2 * DAY, body="nothing here")],
}


def _lines(spark, names):
    rows = [(n, k + 1, v) for n in names for k, v in enumerate(FILES[n])]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, value string")


def test_activity_counts_late_rows_once(spark):
    root = fresh_dir(spark, "activity-test")
    landing, out, cp = f"{root}/landing", f"{root}/out", f"{root}/cp"
    DS.land_lines(_lines(spark, ["m1", "m2"]), landing)
    DS.community_activity_stream(spark, landing, out, cp)
    DS.land_lines(_lines(spark, ["m3", "m1"]), landing)
    counts = DS.community_activity_stream(spark, landing, out, cp)
    got = {(r.subreddit, str(r.day)): r.comments for r in counts.collect()}
    assert got == {("Pets", "2014-01-01"): 3, ("Pets", "2014-01-02"): 1}
    # the file with the rejected line was landed twice
    rejected = spark.read.parquet(f"{out}/rejected").select("file_name", "line_no").collect()
    assert rejected == [("m1", 3)] * 2


def test_term_stream_counts_distinct_ids(spark):
    root = fresh_dir(spark, "terms-test")
    landing, out, cp = f"{root}/landing", f"{root}/out", f"{root}/cp"
    DS.land_lines(_lines(spark, ["m1", "m2", "m3"]), landing)
    terms = spark.createDataFrame([(1, "Zorblax"), (2, "glimmerball zorblax")], "term_id int, term string")
    counts = DS.term_trend_stream(spark, landing, terms, out, cp)
    got = {(r.term_id, r.hour.strftime("%Y-%m-%d %H")): r.mentions for r in counts.collect()}
    assert got == {(1, "2014-01-01 00"): 2, (1, "2014-01-02 00"): 1}
    assert counts.where(F.col("term_id") == 2).count() == 0


def test_parts_and_batches_follow_the_size_of_the_files(spark, scratch):
    landing = f"{scratch}/landing"
    DS.land_lines(_lines(spark, ["m1", "m2", "m3"]), landing)
    assert len(spark.read.parquet(landing).inputFiles()) == 3


def test_term_trend_takes_one_batch_for_each_small_file(spark, scratch):
    landing = f"{scratch}/landing"
    DS.land_lines(_lines(spark, ["m1", "m2", "m3"]), landing)
    terms = spark.createDataFrame([(1, "cat")], "term_id int, term string")
    DS.term_trend_stream(spark, landing, terms, f"{scratch}/out", f"{scratch}/checkpoint")
    assert len([name for name in os.listdir(f"{scratch}/checkpoint/commits") if name.isdigit()]) == 3
