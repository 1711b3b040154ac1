"""Distributed row numbers, dense ids and top-k against plain Python, with a hot group."""

from __future__ import annotations

import random


from pyspark.sql import functions as F

from threadscope.operators.ranking import assign_ids, positions, top_k


def _rows(seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(3000):
        group = "hot" if i % 3 else rnd.choice(["a", "b", "c", None])  # one group holds 2/3
        rows.append((group, f"k{i:05d}", round(rnd.random(), 2)))
    return rows


def test_positions_within_groups(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, key string, v double").repartition(7)
    numbered = positions(df, ["g"], [F.col("v").desc(), F.col("key")])
    got = {(r.g, r.key): r.position for r in numbered.collect()}
    want = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))
        for pos, r in enumerate(members, 1):
            want[(g, r[1])] = pos
    assert got == want


def test_global_positions_and_ids(spark):
    rows = _rows(5)
    df = spark.createDataFrame(rows, "g string, key string, v double")
    got = {r.key: r.position for r in positions(df, [], [F.col("key")]).collect()}
    assert got == {k: i + 1 for i, k in enumerate(sorted(r[1] for r in rows))}
    ids = assign_ids(df.union(df), ["g"], name="id").collect()
    assert sorted(r.id for r in ids) == list(range(len({r[0] for r in rows})))
    again = {r.g: r.id for r in assign_ids(df.repartition(3), ["g"], name="id").collect()}
    assert again == {r.g: r.id for r in ids}


def test_top_k(spark):
    rows = _rows(9)
    df = spark.createDataFrame(rows, "g string, key string, v double")
    got = {(r.g, r.rank): r.key for r in top_k(df, ["g"], [F.col("v").desc(), F.col("key")], 3).collect()}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:3]
        for pos, r in enumerate(members, 1):
            assert got[(g, pos)] == r[1]


def test_rankings_written_per_community_with_text_copy(spark):
    import os

    from threadscope.operators.ranking import preview
    from threadscope.sources.sinks import write_rankings
    from threadscope.storage import fresh_dir

    rows = [("a", f"u{i}", 1.0 / (i + 1), i + 1) for i in range(30)] + [("b", "v", 0.5, 1)]
    ranking = spark.createDataFrame(rows, "subreddit string, author string, rank double, position int")
    out = fresh_dir(spark, "rankings-test")
    stored = write_rankings(spark, ranking, out, top=3, text_copy=True)
    assert stored.count() == 31
    assert sorted(os.listdir(out.replace("file:", "") + "/ranking"))[-2:] == ["subreddit=a", "subreddit=b"]
    top = spark.read.parquet(f"{out}/top")
    assert sorted((r.subreddit, r.position) for r in top.collect()) == [("a", 1), ("a", 2), ("a", 3), ("b", 1)]
    text = spark.read.csv(f"{out}/text")
    assert text.count() == 31
    assert [r.author for r in preview(ranking, ["author"], 2).collect()] == ["u0", "u1"]
