"""The stored archive: any order of crawls, repeats, readers of older versions, stopped loads."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from threadscope.operators import search as S
from threadscope.sources.archive import Archive
from threadscope.sources.tables import COMMENT_COLUMNS, COMMENT_SCHEMA

# Made-up crawls (id, crawl time, body): replaced, repeated, emptied and missing bodies.
CRAWLS = {
    "a": [("c1", 10, "one two two"), ("c2", 11, "Two, three"), ("c2", 11, "Two, three"), ("c3", 12, None)],
    "b": [("c1", 20, "two four"), ("c3", 21, "three"), ("c4", 22, ""), ("c5", 20, "one")],
    "c": [("c2", 30, None), ("c5", 30, "one"), ("c6", 31, "five one"), ("c6", 29, "six")],
}


@pytest.fixture(scope="module")
def crawls(spark):
    def row(comment_id, crawled, body):
        given = {"id": comment_id, "name": f"t1_{comment_id}", "retrieved_on": crawled, "body": body}
        return tuple(given.get(c) for c in COMMENT_COLUMNS)

    return {name: spark.createDataFrame([row(*r) for r in rows], COMMENT_SCHEMA) for name, rows in CRAWLS.items()}


def _state(archive, version=None):
    comments = {(r.id, r.retrieved_on, r.body) for r in archive.comments(version).collect()}
    return comments, {(r.term, r.id, r.tf, tuple(r.positions), r.dl) for r in archive.postings(version).collect()}


def _log(archive):
    return [
        (r.crawl, r.new_comments, r.replaced_comments, r.comments_total, r.postings_added, r.postings_removed, r.postings_total)
        for r in archive.log().orderBy("version", "step").collect()
    ]


@pytest.fixture(scope="module")
def whole(spark, crawls, tmp_path_factory):
    archive = Archive(spark, str(tmp_path_factory.mktemp("whole")))
    rows = [df.withColumn("crawl", F.lit(name)) for name, df in crawls.items()]
    archive.apply(rows[0].unionByName(rows[1]).unionByName(rows[2]), F.col("crawl"))
    return archive


def test_log_counts_what_each_crawl_changed(whole):
    assert _log(whole) == [("a", 3, 0, 3, 4, 0, 4), ("b", 2, 2, 5, 3, 1, 6), ("c", 1, 2, 6, 2, 2, 6)]
    comments, postings = _state(whole)
    assert comments == {("c1", 20, "two four"), ("c2", 30, None), ("c3", 21, "three"), ("c4", 22, ""), ("c5", 30, "one"), ("c6", 31, "five one")}
    assert {p[:2] for p in postings} == {("two", "c1"), ("four", "c1"), ("three", "c3"), ("one", "c5"), ("five", "c6"), ("one", "c6")}


def test_crawls_in_any_order_give_the_same_store(spark, crawls, whole, scratch):
    for order in ("abc", "bca", "cba"):
        archive = Archive(spark, f"{scratch}/{order}")
        for name in order:
            archive.apply(crawls[name], F.lit(name))
        assert _state(archive) == _state(whole)
        assert archive.latest().comments_total == 6 and archive.latest().postings_total == 6 and archive.latest().tokens_total == 6
        if order == "abc":
            assert _log(archive) == _log(whole)


def test_repeats_change_nothing_and_old_versions_stay(spark, crawls, scratch):
    archive = Archive(spark, scratch)
    first = archive.apply(crawls["a"], F.lit("a"))
    before, reader = _state(archive), archive.comments()
    archive.apply(crawls["a"], F.lit("a"))
    assert _state(archive) == before and _log(archive)[1] == ("a", 0, 3, 3, 0, 0, 4)
    archive.apply(crawls["b"], F.lit("b"))
    latest = _state(archive)
    assert _state(archive, first) == before and {r.id for r in reader.collect()} == {"c1", "c2", "c3"}
    archive.compact()
    assert _state(archive) == latest and _state(archive, first) == before
    archive.apply(crawls["a"], F.lit("a"))
    assert _state(archive) == latest


def test_a_stopped_load_leaves_nothing_visible(spark, crawls, scratch, monkeypatch):
    archive = Archive(spark, scratch)
    archive.apply(crawls["a"], F.lit("a"))
    before = _state(archive)
    with monkeypatch.context() as stopped:
        stopped.setattr(Archive, "_log", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            archive.apply(crawls["c"], F.lit("c"))
    assert _state(archive) == before
    archive.apply(crawls["b"], F.lit("b"))
    assert {c[0] for c in _state(archive)[0]} == {"c1", "c2", "c3", "c4", "c5"}


def test_search_reads_only_its_terms(spark, whole, crawls):
    terms = spark.createDataFrame([(1, "ONE"), (2, "five one"), (3, "two three"), (4, "??"), (5, "absent")], "term_id int, term string")
    hits = whole.hits(terms)
    for mode in S.MODES:
        want = S.bm25_search(whole.comments(), terms, mode=mode).collect()
        assert [(r.term_id, r.rank, r.id, pytest.approx(r.score)) for r in want] == [tuple(r) for r in S.ranked(hits, terms, mode=mode).collect()]
        assert want
    plan = whole.postings(terms=spark.createDataFrame([("one",)], "term string"))._jdf.queryExecution().toString()
    assert "In(term, [one])" in plan or "EqualTo(term,one)" in plan
    assert "PartitionFilters: [isnotnull(version" in plan and "bucket#" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_empty_store_and_empty_crawl(spark, crawls, scratch):
    archive = Archive(spark, scratch)
    assert _state(archive) == (set(), set())
    terms = spark.createDataFrame([(1, "one")], "term_id int, term string")
    archive.apply(crawls["a"].limit(0), F.lit("a"))
    assert _state(archive) == (set(), set()) and S.ranked(archive.hits(terms), terms).count() == 0


@pytest.fixture()
def tables_dir_small():
    from conftest import tables

    return tables("sf0.001")


def test_postings_of_one_version_are_not_merged(whole):
    assert "Exchange" not in whole.postings()._jdf.queryExecution().executedPlan().toString()


def test_bodies_are_exchanged_once(spark, crawls, scratch, monkeypatch):
    archive, plans = Archive(spark, scratch), []
    write = Archive._write
    monkeypatch.setattr(Archive, "_write", lambda self, changes, version: plans.append(changes._jdf.queryExecution().optimizedPlan()) or write(self, changes, version))
    archive.apply(crawls["a"], F.lit("a"))
    exchanged = plans[0].toString().split("RepartitionByExpression")[1].split("Project [")[1].split("\n")[0]
    assert "AS own" in exchanged and "body" not in exchanged.split("AS own")[0].split("struct(")[0] and "body" not in exchanged.split("AS own")[1]
