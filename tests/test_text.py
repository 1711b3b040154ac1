"""Tokens, phrase mentions, BM25 and sentiment on hand-made bodies against plain Python."""

from __future__ import annotations

import json
import math
import re
from collections import Counter

import pytest
from threadscope.operators import search as S

BODIES = [
    ("c1", "Zorblax! zorblax's glimmerball, ZORBLAX."),
    ("c2", "the Zorblaxian is not a zorblax glimmerball fan"),
    ("c3", "Le vélo, café et VÉLO: de la route."),
    ("c4", ""),
    ("c5", None),
    ("c6", "zorblax   glimmerball zorblax glimmerball 42 nqx"),
    ("c7", "glimmerball zorblax"),
]
TERMS = [(1, "Zorblax"), (2, "zorblax glimmerball"), (3, "vélo"), (4, "nothingmatcheshere"), (5, "!!!"), (6, "café")]


def py_tokens(text):
    return [t.lower() for t in re.findall(r"[^\W_]+", text or "")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(BODIES, "id string, body string")


@pytest.fixture(scope="module")
def terms(spark):
    return spark.createDataFrame(TERMS, "term_id int, term string")


def _py_mentions():
    out = set()
    for i, body in BODIES:
        toks = py_tokens(body)
        for tid, term in TERMS:
            q = py_tokens(term)
            if q and any(toks[k : k + len(q)] == q for k in range(len(toks) - len(q) + 1)):
                out.add((tid, i))
    return out


def test_mentions_match_python(spark, docs, terms):
    assert {(r.term_id, r.id) for r in S.mentions(S.documents(docs), terms).collect()} == _py_mentions()


def test_thousands_of_watch_terms(spark, docs):
    many = [(i, f"unseen{i} zorblax") for i in range(5000)] + [(-1, "is NOT a"), (-2, "zorblax")]
    found = S.mentions(S.documents(docs), spark.createDataFrame(many, "term_id int, term string")).collect()
    assert sorted((r.term_id, r.id) for r in found) == [(-2, "c1"), (-2, "c2"), (-2, "c6"), (-2, "c7"), (-1, "c2")]


def _py_bm25(mode="all"):
    toks = {i: py_tokens(b) for i, b in BODIES}
    n = len(toks)
    avgdl = sum(len(t) for t in toks.values()) / n
    df = Counter(t for ts in toks.values() for t in set(ts))
    out = {}
    for tid, term in TERMS:
        q = sorted(set(py_tokens(term)))
        if not q:
            continue
        scores = []
        for i, ts in toks.items():
            phrase = " " + " ".join(py_tokens(term)) + " "
            found = {"all": all(t in ts for t in q), "any": any(t in ts for t in q), "phrase": phrase in f" {' '.join(ts)} "}
            if found[mode]:
                s = 0.0
                for t in (t for t in q if t in ts):
                    tf = ts.count(t)
                    idf = math.log(1 + (n - df[t] + 0.5) / (df[t] + 0.5))
                    s += idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(ts) / avgdl))
                scores.append((i, s))
        scores.sort(key=lambda x: (-round(x[1], 9), x[0]))
        out[tid] = scores[:10]
    return out


@pytest.mark.parametrize("mode", S.MODES)
def test_bm25_matches_python(spark, docs, terms, mode):
    got = {}
    for r in S.bm25_search(docs, terms, mode=mode).orderBy("term_id", "rank").collect():
        got.setdefault(r.term_id, []).append((r.id, r.score))
    want = {k: v for k, v in _py_bm25(mode).items() if v}
    assert got.keys() == want.keys()
    for tid in want:
        assert [i for i, _ in got[tid]] == [i for i, _ in want[tid]]
        assert [s for _, s in got[tid]] == pytest.approx([s for _, s in want[tid]], rel=1e-9)


def test_term_index_positions(spark, docs):
    post = {(r.term, r.id): (r.tf, r.positions) for r in S.term_index(docs).collect()}
    assert post[("zorblax", "c1")] == (3, [0, 1, 4])
    assert ("zorblax", "c2") in post and ("zorblaxian", "c2") in post
    assert not any(i in ("c4", "c5") for _, i in post)


def test_search_without_terms_or_comments(spark, docs, terms):
    assert S.bm25_search(docs, terms.where("term_id = 5")).count() == 0
    assert S.bm25_search(docs.limit(0), terms).count() == 0


def test_term_index_needs_no_exchange(spark):
    comments = spark.createDataFrame([("a", "x y X", 1), ("b", None, 2), ("c", "", 3), (None, "y", 4)], "id string, body string, at int")
    post = S.term_index(comments, keep=["at"])
    assert sorted(map(tuple, post.collect()), key=str) == [("x", "a", 1, 2, [0, 2]), ("y", "a", 1, 1, [1]), ("y", None, 4, 1, [0])]
    assert "Exchange" not in post._jdf.queryExecution().executedPlan().toString()
