"""Reading order on random and very deep trees, and communities with shared commenters, against plain Python."""

from __future__ import annotations

import random
from collections import defaultdict

from threadscope.operators import overlap
from threadscope.operators.reading_order import reading_order

COMMENTS = "link_id string, id string, name string, parent_id string, created_utc string"


def _ordered(rows):
    """{id: (position, indent)} by walking the trees."""
    names = {(link, name): i for link, i, name, _, _ in rows}
    children, roots = defaultdict(list), defaultdict(list)
    for link, i, _, parent, created in rows:
        above = names.get((link, parent))
        (children[above] if above is not None else roots[link]).append((int(created), i))
    out = {i: (None, None) for _, i, *_ in rows}
    for found in roots.values():
        stack, position = [(i, 0) for _, i in sorted(found, reverse=True)], 0
        while stack:
            i, indent = stack.pop()
            position += 1
            out[i] = position, indent
            stack += [(c, indent + 1) for _, c in sorted(children[i], reverse=True)]
    return out


def test_reading_order_of_random_trees(spark):
    rng = random.Random(9)
    rows = []
    for thread in range(12):
        for n in range(rng.choice([1, 2, 40])):
            # Parents that are threads, absent, null, in another thread, and later ones: these make cycles.
            parent = rng.choice(["t3_x", "t1_gone", None, "t1_0_0", *[f"t1_{thread}_{rng.randrange(n + 3)}" for _ in range(12)]])
            rows.append((f"t3_{thread}", f"{thread}_{n}", f"t1_{thread}_{n}", parent, str(rng.randrange(5, 12))))
    want = _ordered(rows)
    assert None in {p for p, _ in want.values()}
    got = reading_order(spark.createDataFrame(rows, COMMENTS)).collect()
    assert {r.id: (r.position, r.indent) for r in got} == want and len(got) == len(rows)


def test_a_thread_of_nested_replies(spark):
    n = 100_000
    ids = spark.range(n).selectExpr(
        "'t3_a' AS link_id", "cast(id AS string) AS id", "concat('t1_', id) AS name", "concat('t1_', id - 1) AS parent_id", "'7' AS created_utc"
    )
    wrong = reading_order(ids).where("position != cast(id AS long) + 1 OR indent != cast(id AS int) OR position IS NULL")
    assert wrong.count() == 0


def test_empty_thread_table(spark):
    assert reading_order(spark.createDataFrame([], COMMENTS)).count() == 0


def test_related_communities_by_blocks(spark, monkeypatch):
    monkeypatch.setattr(overlap, "BLOCK", 8)
    monkeypatch.setattr(overlap, "AUTHORS", 5)
    rng = random.Random(3)
    names = [f"c{i}" for i in range(40)]
    # One author writes everywhere, others in a few communities, some only in one.
    rows = [("everywhere", c) for c in names] + [(f"u{i}", c) for i in range(60) for c in rng.sample(names, rng.choice([1, 2, 5]))]
    rows += [("alone", "lonely"), ("[deleted]", "lonely"), ("[deleted]", "c1"), (None, "lonely"), rows[3]]
    authors = defaultdict(set)
    for a, c in rows:
        if a not in (None, "[deleted]"):
            authors[c].add(a)
    want = set()
    for c, own in authors.items():
        near = sorted((-len(own & other) / len(own | other), d, len(own & other)) for d, other in authors.items() if d != c and own & other)
        want |= {(c, rank, d, shared, -s) for rank, (s, d, shared) in enumerate(near[:10], 1)}
    got = overlap.related_communities(spark.createDataFrame(rows, "author string, subreddit string")).collect()
    assert {tuple(r) for r in got} == want and len(got) == 400
