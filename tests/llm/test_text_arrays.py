"""Words and span hashes of whole texts against plain Python."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from threadscope.llm import text_arrays as ta

WORD = re.compile(r"[^\x20\x09-\x0D]+")
texts = st.lists(st.one_of(st.none(), st.text(alphabet="abAB \n\té\x0b.", max_size=30)), max_size=12)


@settings(max_examples=150, deadline=None)
@given(texts, st.integers(1, 40))
def test_words_match_the_pattern(rows, most):
    got = [[] for _ in rows]
    for t in ta.slices(pa.array(rows, pa.string()), most):
        raw = t.data.tobytes()
        for s, e, i in zip(*t.words()):
            got[t.first + i].append(raw[s:e].decode())
    assert got == [WORD.findall(r or "") for r in rows]


def test_span_hashes_are_equal_for_equal_bytes_only():
    t = next(ta.slices(pa.array(["one two One two", "two one two"])))
    starts, ends, _ = t.words()
    exact = t.span_hash(t.running(), starts, ends)
    folded = t.span_hash(t.running(fold_case=True), starts, ends)
    raw = t.data.tobytes()
    words = [raw[s:e] for s, e in zip(starts, ends)]
    for h, key in ((exact, lambda w: w), (folded, bytes.lower)):
        for i, a in enumerate(words):
            for j, b in enumerate(words):
                assert (h[i] == h[j]) == (key(a) == key(b))


def test_shingles_stay_inside_their_text():
    h, first = ta.shingle_hashes(np.arange(6, dtype=np.uint64), np.array([0, 0, 0, 1, 1, 1]), 3)
    assert first.tolist() == [0, 3] and h[0] != h[1]
