"""Recommender laws on planted taste groups, and fold-in against trained factors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from threadscope.operators import recommend as R
from conftest import tables
from threadscope.plans import recommend as P
from threadscope.plans.corpus import current
from threadscope.plans.recommend import check_favourites, recommend_new_user
from threadscope.sources.tables import read_table

# Two taste groups with more communities than the factor rank, so the low-rank model has
# to generalise from a group's other members.
GROUP_A = [f"a{i}" for i in range(1, 26)]
GROUP_B = [f"b{i}" for i in range(1, 26)]


@pytest.fixture(scope="module")
def ratings(spark):
    rng = np.random.default_rng(7)
    rows = []
    for u in range(60):
        items = GROUP_A if u < 30 else GROUP_B
        for it in items:
            if rng.random() < 0.5:
                rows.append((f"user{u}", it, float(rng.integers(1, 30))))
    # one user rates exactly two communities 100, as a favourites profile would
    rows += [("fan", "a1", 100.0), ("fan", "a2", 100.0)]
    return spark.createDataFrame(rows, "user string, subreddit string, count double")


@pytest.fixture(scope="module")
def factors(ratings):
    return R.train(ratings)


def test_factors_shape_and_seed(factors, ratings):
    table = R.factor_table(factors).collect()
    assert all(len(r.features) == R.RANK and all(np.isfinite(r.features)) for r in table)
    again = {(r.kind, r.name): r.features for r in R.factor_table(R.train(ratings)).collect()}
    assert all(np.allclose(again[(r.kind, r.name)], r.features) for r in table)


def test_seen_items_score_higher(factors, ratings):
    scores = R.score_unseen(factors, ratings, factors.users.select("name"))
    seen = (
        ratings.join(factors.users.withColumnRenamed("name", "user"), "user")
        .join(factors.items.select(F.col("name").alias("subreddit"), F.col("features").alias("y")), "subreddit")
        .select(R.dot(F.col("features"), F.col("y")).alias("s"))
        .agg(F.avg("s"))
        .first()[0]
    )
    unseen = scores.agg(F.avg("score")).first()[0]
    assert seen > unseen
    assert scores.join(ratings, ["user", "subreddit"]).count() == 0


def test_new_user_gets_own_group_first(spark, ratings):
    favourites = GROUP_A[:6] + ["nosuch"]
    top, unknown = recommend_new_user(ratings, favourites, k=30)
    rows = top.orderBy("rank").collect()
    assert unknown == ["nosuch"]
    names = [r.subreddit for r in rows]
    assert len(names) == 30 and not set(favourites) & set(names)
    assert set(names[:10]) <= set(GROUP_A)
    assert all(x.score >= y.score for x, y in zip(rows, rows[1:]))
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))


def test_fold_in_matches_trained_user(spark, factors):
    profiles = spark.createDataFrame([(1, "a1"), (1, "a2"), (1, "a1"), (2, "b3"), (3, "zzz")], "profile_id bigint, favourite string")
    got = R.fold_in_top_k(factors, profiles, k=30).collect()
    assert {r.profile_id for r in got} == {1, 2}
    fan = np.array(factors.users.where("name = 'fan'").first().features, dtype=float)
    items = {r.name: np.array(r.features, dtype=float) for r in factors.items.collect()}
    for r in got:
        assert r.subreddit not in ("a1", "a2") or r.profile_id != 1
        if r.profile_id == 1:
            assert r.score == pytest.approx(float(fan @ items[r.subreddit]), rel=1e-4, abs=1e-6)
    p1 = sorted((r for r in got if r.profile_id == 1), key=lambda r: r.rank)
    assert all(x.score >= y.score for x, y in zip(p1, p1[1:]))


def test_favourite_check(spark):
    accepted = spark.createDataFrame([("AskTheCrowd",), ("Pets",), ("pets2",)], "subreddit string")
    favs = spark.createDataFrame(
        [(1, 1, " Pets "), (1, 2, "askthecrowd"), (1, 3, "nope"), (1, 4, "Pets")],
        "profile_id bigint, position int, favourite string",
    )
    got = {r.position: (r.trimmed, r.status, r.suggestion) for r in check_favourites(favs, accepted).collect()}
    assert got == {
        1: ("Pets", "ok", None),
        2: ("askthecrowd", "case", "AskTheCrowd"),
        3: ("nope", "unknown", None),
        4: ("Pets", "ok", None),
    }


def test_blocks_give_the_same_answers(spark, factors, ratings):
    profiles = spark.createDataFrame([(1, "a1"), (1, "a2"), (2, "b3"), (2, "b4")], "profile_id bigint, favourite string")
    whole = sorted(map(tuple, R.fold_in_top_k(factors, profiles, k=12).collect()))
    blocked = sorted(map(tuple, R.fold_in_top_k(factors, profiles, k=12, block_rows=7).collect()))
    assert [r[:3] for r in whole] == [r[:3] for r in blocked]
    assert [r[3] for r in whole] == pytest.approx([r[3] for r in blocked], rel=1e-12)
    users = factors.users.select("name").orderBy("name").limit(5)
    one = sorted(map(tuple, R.score_unseen(factors, ratings, users).collect()))
    many = sorted(map(tuple, R.score_unseen(factors, ratings, users, block_rows=9).collect()))
    assert [r[:2] for r in one] == [r[:2] for r in many] and one


def test_jobs_give_rows_where_communities_are_popular(spark):
    folder = tables("sf0.001")
    factors = P.train_implicit_factors(spark, folder, 20)
    assert {r.kind for r in factors.select("kind").distinct().collect()} == {"user", "item"}
    favourites = ["AskTheCrowd", "Graniteboats"]
    top = P.recommend_for_favourites(spark, folder, favourites, 20).collect()
    assert top and not {r.subreddit for r in top} & set(favourites)
    assert P.recommend_for_profiles(spark, folder, 8).count() > 0


def test_recommended_communities_share_authors_with_the_favourites(spark):
    folder = tables("sf0.01")
    cur = current(spark, folder)
    members = {}
    for r in R.interactions(cur, R.mean_comments(cur)).collect():
        members.setdefault(r.subreddit, set()).add(r.user)
    liked = {}
    for r in read_table(spark, folder, "favourites").collect():
        if r.favourite.strip() in members:
            liked.setdefault(r.profile_id, set()).add(r.favourite.strip())
    lists = {}
    for r in P.recommend_scaled(spark, folder).collect():
        lists.setdefault(r.profile_id, []).append(r)
    assert set(lists) == set(liked)
    inside, outside = [], []
    for profile, rows in lists.items():
        rows.sort(key=lambda r: r.rank)
        names = [r.subreddit for r in rows]
        assert len(set(names)) == len(names) == 30 and not set(names) & liked[profile]
        assert all(a.score >= b.score for a, b in zip(rows, rows[1:]))
        for c in members.keys() - liked[profile]:
            (inside if c in names else outside).append(sum(len(members[c] & members[f]) for f in liked[profile]))
    assert np.mean(inside) > np.mean(outside)


def test_held_out_ranks_match_a_full_table(spark, monkeypatch):
    """Three taste groups of made-up users; ranks are recomputed from all scores."""
    rng = np.random.default_rng(2)
    rows = []
    for u in range(90):
        for c in rng.choice([f"g{u % 3}_{i}" for i in range(8)], rng.integers(1, 6), replace=False):
            rows += [(f"u{u:02}", str(c), str(rng.integers(1, 20)))] * int(rng.integers(1, 4))
    rows += [(None, f"g0_{i}", "3") for i in range(8)] + [("[deleted]", "ghost town", "1")] * 6
    comments = spark.createDataFrame(rows, "author string, subreddit string, created_utc string")
    trained = {}
    fit = R.train
    monkeypatch.setattr(R, "train", lambda ratings: trained.setdefault("f", fit(ratings)))
    got = {r.author: r for r in R.held_out_ranks(comments, 2).collect()}

    count, joined = {}, {}
    for a, c, t in rows:
        count[c] = count.get(c, 0) + 1
        if a not in (None, "[deleted]"):
            joined.setdefault(a, {}).setdefault(c, []).append(int(t))
    popular = {c for c, n in count.items() if n > 2}
    joined = {a: {c: min(t) for c, t in cs.items() if c in popular} for a, cs in joined.items()}
    held = {a: max(cs, key=lambda c: (cs[c], c)) for a, cs in joined.items() if len(cs) > 1}
    rest = {a: cs.keys() - {held.get(a)} for a, cs in joined.items()}
    users = {c: sum(c in cs for cs in rest.values()) for c in popular}
    x = {r.name: np.array(r.features, float) for r in trained["f"].users.collect()}
    y = {r.name: np.array(r.features, float) for r in trained["f"].items.collect()}
    assert set(got) == set(held) and held
    for a, h in held.items():
        candidates = popular - rest[a]
        by_users = sorted(candidates, key=lambda c: (-users[c], c))
        by_score = sorted(candidates, key=lambda c: (users[c] == 0, -(x[a] * y[c]).sum() if users[c] else 0, c))
        assert (got[a].held_out, got[a].candidates, got[a].popular_rank, got[a].model_rank) == (h, len(candidates), by_users.index(h) + 1, by_score.index(h) + 1)


def test_the_model_ranks_hidden_communities_high(spark):
    ranks = P.evaluate_recommender(spark, tables("sf0.01")).toPandas()
    assert len(ranks) >= 300 and ranks["model_rank"].mean() < ranks["candidates"].mean() / 2
