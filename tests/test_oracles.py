"""Every job with a SQL statement agrees with DuckDB on the small and the odd-row tables."""

from __future__ import annotations

import pytest

from conftest import tables
from oracle import compare, duck
from threadscope.plans import corpus, influence, recommend

_connections: dict[str, object] = {}


def _duck(folder: str):
    if folder not in _connections:
        _connections[folder] = duck(tables(folder))
    return _connections[folder]


def _with_threshold(sql: str, old: str, new: str) -> str:
    assert old in sql
    return sql.replace(old, new)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pagerank_with_low_threshold(spark, folder):
    """At these scales no community passes 1000 pairs; rank the ones with more than 10."""
    sql = _with_threshold(influence.AUTHOR_PAGERANK_SQL, "> 1000", "> 10")
    ok, msg = compare(influence.author_pagerank_by_community(spark, tables(folder), min_pairs=10), _duck(folder), sql)
    assert ok, msg
    sql = _with_threshold(influence.WEIGHTED_AUTHOR_PAGERANK_SQL, "> 1000", "> 10")
    ok, msg = compare(influence.weighted_author_pagerank(spark, tables(folder), min_pairs=10), _duck(folder), sql)
    assert ok, msg
    sql = _with_threshold(influence.REPLY_GRAPH_COMPONENTS_SQL, "> 1000", "> 10")
    ok, msg = compare(influence.reply_graph_components(spark, tables(folder), min_pairs=10), _duck(folder), sql)
    assert ok, msg


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_popularity_with_low_threshold(spark, folder):
    for job, sql in (
        (recommend.build_interactions, recommend.BUILD_INTERACTIONS_SQL),
        (recommend.favourite_check, recommend.FAVOURITE_CHECK_SQL),
        (corpus.popular_communities, corpus.POPULAR_COMMUNITIES_SQL),
    ):
        ok, msg = compare(job(spark, tables(folder), 20), _duck(folder), _with_threshold(sql, "> 10000", "> 20"))
        assert ok, msg


def test_ad_hoc_sql_with_bound_parameter(spark):
    folder = tables("sf0.001")
    got = sorted(r.id for r in corpus.comments_in(spark, folder, "AskTheCrowd").collect())
    want = sorted(
        r[0]
        for r in _duck(folder).sql(
            "SELECT id FROM (SELECT * FROM comments QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) = 1) "
            "WHERE subreddit = 'AskTheCrowd'"
        ).fetchall()
    )
    assert got == want and got


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_dictionaries_are_dense_over_the_right_keys(spark, folder):
    con = _duck(folder)
    cur = "SELECT * FROM comments QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) = 1"
    authors = {
        r[0]
        for r in con.sql(
            f"WITH cur AS ({cur}) SELECT p.author FROM cur p JOIN cur r ON r.parent_id = p.name "
            f"UNION SELECT r.author FROM cur p JOIN cur r ON r.parent_id = p.name"
        ).fetchall()
        if r[0] is not None and r[0] != "[deleted]"
    }
    got = influence.author_dictionary(spark, tables(folder)).collect()
    assert {r.author for r in got} == authors
    assert sorted(r.id for r in got) == list(range(len(authors)))
    items = {
        r[0]
        for r in con.sql(
            f"WITH cur AS ({cur}) SELECT subreddit FROM cur GROUP BY 1 HAVING count(*) > 20 "
            f"AND count(*) FILTER (WHERE author IS NOT NULL AND author <> '[deleted]') > 0"
        ).fetchall()
    }
    got = recommend.item_dictionary(spark, tables(folder), 20).collect()
    assert {r.subreddit for r in got} == items and items
    assert sorted(r.id for r in got) == list(range(len(items)))


def test_influence_jobs_reuse_stored_pairs(spark):
    folder = tables("sf0.001")
    stored = influence.build_reply_pairs(spark, folder)
    path = stored.inputFiles()[0].rsplit("/", 1)[0]
    direct = {(r.subreddit, r.author): (r.rank, r.position) for r in influence.author_pagerank_by_community(spark, folder, min_pairs=10).collect()}
    reused = {
        (r.subreddit, r.author): (r.rank, r.position)
        for r in influence.author_pagerank_by_community(spark, folder, min_pairs=10, pairs_path=path).collect()
    }
    assert direct.keys() == reused.keys() and direct
    for k, (rank, pos) in direct.items():
        assert reused[k][0] == pytest.approx(rank, rel=1e-12) and reused[k][1] == pos
    assert sorted(map(tuple, influence.mutual_repliers(spark, folder, pairs_path=path).collect())) == sorted(
        map(tuple, influence.mutual_repliers(spark, folder).collect())
    )
