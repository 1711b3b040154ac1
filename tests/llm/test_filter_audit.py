"""The filter audit against the definition, applied document by document."""

import random
import re
from collections import Counter
from itertools import permutations

import pytest

from threadscope.llm.filter_audit import failed_filters, interactions

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def rows():
    """Documents made up for the test: null, empty, repeated, very long and shouting ones."""
    rng = random.Random(8)

    def prose(n, letters="abcdeéü漢"):
        return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(n))

    long_text = prose(260)
    texts = [
        long_text, long_text, prose(199), prose(200), "same word " * 150, prose(250, "abcdeFg"), prose(230) + " 5 $", None, "", "", " \n\t ",
        "Aé" * 20 + "\x0b" + "b c   d", prose(60_000), "x" * 200_000, "#", prose(230) + " A", long_text + "|",
    ]
    docs = [(i, t, f"made up {i % 3}" if i % 5 else None) for i, t in enumerate(texts)]
    docs += [docs[1], docs[3], (None, long_text, "made up 1"), (None, prose(210), None), (-4, texts[5], "made up 2")]
    labels = [(i, int(i % 2 == 0), int(i % 4 == 1)) for i in range(12)] + [(3, 1, None), (None, 1, 1), (99, 1, 1)]
    return docs, labels


def _fails(doc_id, text, docs):
    text = text or ""
    words = WORD.findall(text)
    return {
        f for f, failed in zip("ABCDE", (
            len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            bool(re.search(r"[#$%&*|]", text)), any(None not in (d, doc_id) and d < doc_id and (t or "") == text for d, t, _ in docs),
        )) if failed
    }


def _expected(docs, labels):
    want, shapley = {}, Counter()
    marks = {k: {d for d, *m in labels if d is not None and m[k] == 1} for k in (0, 1)}
    judged = [(d, s or "", _fails(d, t, docs)) for d, t, s in docs]
    for order in map("".join, permutations("ABCDE")):
        for part in {s for _, s, _ in judged}:
            left = [(d, f) for d, s, f in judged if s == part]
            every = list(left)
            for step, letter in enumerate(order, 1):
                gone, left = [x for x in left if letter in x[1]], [x for x in left if letter not in x[1]]
                shapley[part, letter] += len(gone)
                want[part, order, step] = (
                    len(left), len(gone), sum(letter in f for _, f in every) - len(gone), sum(f == {letter} for _, f in every),
                    sum(d in marks[0] for d, _ in gone), sum(d in marks[1] for d, _ in gone),
                )
    return {(p, o, s, *v, shapley[p, o[s - 1]]) for (p, o, s), v in want.items()}


def test_counts_match_plain_python(spark, rows):
    docs, labels = rows
    # Clashing and additional columns are ignored.
    df = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, source string, fails int, part string")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = interactions(failed_filters(df, marks)).collect()
    assert {tuple(r) for r in got} == _expected(docs, labels) and len(got) == 4 * 120 * 5


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert interactions(failed_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int"))).count() == 0
