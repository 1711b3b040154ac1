"""Approximate distinct authors and quantiles stay within their stated error bounds."""

from __future__ import annotations

from conftest import tables
from oracle import duck
from threadscope.plans import corpus

CURRENT = """WITH cur AS (SELECT * FROM comments QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) = 1)"""


def test_distinct_authors_within_bound(spark):
    con = duck(tables("sf0.01"))
    exact = dict(con.sql(f"""{CURRENT} SELECT subreddit, count(DISTINCT author) FROM cur
        WHERE author IS NOT NULL AND author <> '[deleted]' GROUP BY 1""").fetchall())
    got = {r.subreddit: r.approx_authors for r in corpus.approx_authors_per_community(spark, tables("sf0.01")).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= (2 if n < 40 else 0.05 * n)


def test_quantiles_within_rank_bound(spark):
    con = duck(tables("sf0.01"))
    scores: dict[str, list[int]] = {}
    for s, v in con.sql(f"{CURRENT} SELECT subreddit, score FROM cur WHERE score IS NOT NULL").fetchall():
        scores.setdefault(s, []).append(v)
    got = corpus.approx_score_quantiles(spark, tables("sf0.01")).collect()
    assert {r.subreddit for r in got} == scores.keys()
    for r in got:
        xs = sorted(scores[r.subreddit])
        n = len(xs)
        assert r.comments == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            places = [i + 1 for i, x in enumerate(xs) if x == v]
            assert places and min(abs(p - q * n) for p in places + [places[0] - 1]) <= 0.01 * n + 1
