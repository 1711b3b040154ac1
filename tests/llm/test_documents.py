"""Document operators against brute force, exact round trips and held-out accuracy."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from conftest import tables
from threadscope.llm import (
    exact_substrings,
    language_id,
    near_duplicates,
    packing,
    piece_encoding,
    quality_classifier,
    quality_rules,
    substring_dedup,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TOKENIZERS = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_documents():
    """Rows (doc_id, text, lang, source, n_chars) invented for the tests: nulls, empty and very
    long texts, exact, near and repeated rows, shared passages."""
    rng = random.Random(4)

    def prose(n):
        return " ".join("".join(rng.choice("abcdeéü") for _ in range(rng.randint(2, 8))) for _ in range(n))

    base, passage, huge = prose(300), prose(120), prose(15_000)
    near = base.split()
    near[40:42] = ["changed", "words"]
    texts = [
        base, base, " ".join(near), prose(100) + "\n" + passage + "\n" + prose(80), passage + " " + prose(150), None, "", "   \n ", "one", "one two",
        "One two", huge, huge[: len(huge) // 2] + prose(20), "x" * 3000, "same line again\n" * 60, prose(60), "A B C! 1 2 3 é　\U0001f600",
    ]
    rows = [(i, t, "en" if i % 3 else None, "made up", len(t or "")) for i, t in enumerate(texts)]
    return [*rows, rows[3], (None, prose(70), None, None, None)]


@pytest.fixture(scope="session")
def odd(spark, odd_documents):
    return spark.createDataFrame(odd_documents, "doc_id long, text string, lang string, source string, n_chars long")


def _base_counts(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (
        len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered),
    )


def test_quality_rules_count_like_plain_python(odd, odd_documents):
    got = Counter((r.doc_id, *(r[c] for c in quality_rules.COUNTS)) for r in quality_rules.judge(odd).collect())
    assert got == Counter((row[0], *_base_counts(row[1])) for row in odd_documents)


def test_quality_rules_reject_noise_and_keep_prose(spark):
    lab = spark.read.parquet(tables("sf0.1") + "/labels.parquet")
    judged = quality_rules.quality_rules(spark, tables("sf0.1")).where("not base_failed").join(lab, "doc_id")
    kept = {r.quality: r.kept for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[1] > 0.995 and kept[0] < 0.1


def test_clean_texts_of_a_rare_script_are_left_to_the_base_rules(spark):
    rng = random.Random(5)

    def prose(letters):
        common = ["".join(rng.choice(letters) for _ in range(3)) for _ in range(20)]
        return lambda: " ".join(rng.choice(common) if rng.random() < 0.5 else "".join(rng.choice(letters) for _ in range(7)) for _ in range(120))

    latin, russian, greek = prose("abcdefghijklmnop"), prose("абвгдежзиклмноп"), prose("αβγδεζηθικλμνξο")
    # The last row is noise made up for the test.
    rows = [(i, latin(), "en") for i in range(30)] + [(100, russian(), "ru"), (101, russian(), None), (102, greek(), None), (103, "§¶ " * 300, None)]
    kept = {r.doc_id: r.kept for r in quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert all(kept[i] for i in (*range(30), 100, 101, 102)) and not kept[103]


def _shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 3]) for i in range(len(words) - 2)} or ({tuple(words)} if words else set())


def test_near_duplicates_match_all_pairs(odd, odd_documents):
    rows = [(d, _shingles(t)) for d, t, *_ in odd_documents]
    component = list(range(len(rows)))
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                component = [component[j] if c == component[i] else c for c in component]
    smallest = {c: min((rows[i][0] for i, x in enumerate(component) if x == c and rows[i][0] is not None), default=None) for c in component}
    want = Counter((d, len(s), smallest[c]) for (d, s), c in zip(rows, component))
    got = near_duplicates.duplicate_classes(odd).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_large_group_of_near_copies_is_searched_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    words = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join([*words[:i], "changed", *words[i + 1 :]])) for i in range(60)]
    got = near_duplicates.duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in got} == {0}


def test_exact_substrings_match_brute_force(odd, odd_documents):
    raw = [(d, (t or "").encode()) for d, t, *_ in odd_documents]
    seen = Counter(b[i : i + 400] for _, b in raw for i in range(len(b) - 399))
    want = Counter()
    for doc, b in raw:
        covered = np.zeros(len(b) + 1, int)
        for i in range(len(b) - 399):
            if seen[b[i : i + 400]] > 1:
                covered[i] += 1
                covered[i + 400] -= 1
        gone = np.cumsum(covered)[:-1] > 0
        kept = np.frombuffer(b, np.uint8)[~gone].tobytes()
        want[doc, len(b), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.sha256(kept).digest()] += 1
    rows = exact_substrings.without_repeats(odd).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).digest()) for r in rows) == want


def test_exact_substrings_exchange_whole_texts_once(spark, odd):
    names = ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")
    before = [spark.conf.get(name) for name in names]
    try:
        for name, value in zip(names, ("false", "-1")):
            spark.conf.set(name, value)
        plan = exact_substrings.without_repeats(odd)._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in zip(names, before):
            spark.conf.set(name, value)
    assert plan.count(" AS raw#") == 1 and "ReusedExchange" in plan


def test_strings_around_a_frequent_core_are_spread(spark, monkeypatch):
    rng = random.Random(8)

    def letters(n):
        return "".join(rng.choice("abcdefgh ") for _ in range(n))

    common, left, right = letters(390), [letters(150) for _ in range(6)], [letters(150) for _ in range(6)]
    texts = [a + common + b for a in left for b in right] + [letters(150) + common + letters(150) for _ in range(6)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    seen = Counter(t[i : i + 400] for t in texts for i in range(len(t) - 399))
    want = {d: len({k for i in range(len(t) - 399) if seen[t[i : i + 400]] > 1 for k in range(i, i + 400)}) for d, t in enumerate(texts)}
    monkeypatch.setattr(exact_substrings, "GROUP_BLOCKS", 3)
    assert {r.doc_id: r.n_removed for r in exact_substrings.without_repeats(docs).collect()} == want


def test_languages_of_held_out_documents(spark, odd):
    docs = spark.read.parquet(tables("sf0.1") + "/documents.parquet")
    right = language_id.language_id(spark, tables("sf0.1")).where("held_out").join(docs, "doc_id").where("lang is not null")
    assert right.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.99
    got = {r.doc_id: r.lang_pred for r in language_id.predict(odd, language_id.fit(odd)).collect()}
    assert got[5] == got[6] == got[7] == "und" and got[8] == "en"


def test_quality_of_held_out_documents(spark, odd):
    lab = spark.read.parquet(tables("sf0.1") + "/labels.parquet")
    scored = quality_classifier.quality_classifier(spark, tables("sf0.1")).where("held_out").join(lab, "doc_id")
    right = {r.quality: r.right for r in scored.groupBy("quality").agg(F.avg((F.col("quality") == F.col("predicted")).cast("int")).alias("right")).collect()}
    assert right[0] > 0.95 and right[1] > 0.98
    assert {r.score for r in quality_classifier.score(odd, None).collect()} == {0.5}


def test_packing_is_exact_gapless_and_tight(odd, odd_documents):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    rows = packing.packed(odd, path).collect()
    want, total = Counter(), 0
    for doc, text, *_ in odd_documents:
        ids = [*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, 1]
        total += len(ids)
        for p in range(0, len(ids), 4096):
            want[doc, p // 4096, p, len(ids[p : p + 4096]), zlib.crc32(np.array(ids[p : p + 4096], "<u4").tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == want
    end = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == end[r.sequence_id]
        end[r.sequence_id] += r.length
    assert max(end.values()) <= 4096 and len(end) == -(-total // 4096)


def test_crossover_keeps_every_document_once():
    rng = np.random.default_rng(2)
    lengths = rng.integers(1, 4096, 400)
    parents = [packing.best_fit(lengths, rng.permutation(400), np.full(400, -1)) for _ in range(2)]
    child = packing.crossover(lengths, *parents, rng)
    assert (child >= 0).all() and np.bincount(child, lengths).max() <= packing.SEQUENCE


@pytest.mark.parametrize("chunk", [50_000, 500])
def test_pieces_equal_the_library_and_decode_back(odd, odd_documents, monkeypatch, chunk):
    from sentencepiece import SentencePieceProcessor

    monkeypatch.setattr(piece_encoding, "CHUNK", chunk)
    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    rows = odd.where("doc_id is not null").dropDuplicates(["doc_id"]).withColumnRenamed("doc_id", "row")
    encoded = piece_encoding.encode(rows, path)
    texts = {d: t or "" for d, t, *_ in odd_documents}
    assert all(np.frombuffer(r.ids, np.uint32).tolist() == library.encode(texts[r.row]) for r in encoded.collect())
    assert all(r.text == texts[r.row] for r in piece_encoding.decode(encoded, path).collect())


def test_giant_texts_with_null_or_repeated_ids_are_encoded_each(spark, monkeypatch):
    from sentencepiece import SentencePieceProcessor

    monkeypatch.setattr(piece_encoding, "CHUNK", 500)
    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    rows = [(i, f"text {k} goes on and on " * (60 + k)) for k, i in enumerate((None, None, 7, 7, 8))]
    got = piece_encoding.encode(spark.createDataFrame(rows, "row long, text string"), path).collect()
    library = SentencePieceProcessor(model_file=path)
    assert Counter((r.row, bytes(r.ids)) for r in got) == Counter((i, np.array(library.encode(t), "<u4").tobytes()) for i, t in rows)


def test_repeated_passages_are_cut_from_later_documents(odd, odd_documents):
    left = {r.doc_id: r.text for r in substring_dedup.without_passages(odd).collect() if r.doc_id is not None}
    texts = {d: t for d, t, *_ in odd_documents}
    assert left[0] == texts[0] and left[3] == texts[3] and left[15] == texts[15] and left[5] is None
    assert not left[1].split() and len(left[2].split()) < 5
    assert len(WORD.findall(left[4])) in range(148, 153)


def test_every_copy_in_a_text_that_quotes_a_passage_again_and_again(spark):
    rng = random.Random(8)
    own, passage = (" ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(n)) for n in (70, 60))
    docs = spark.createDataFrame([(1, own + " " + passage), (2, " + ".join([passage] * 14))], "doc_id long, text string")
    left = {r.doc_id: r.text for r in substring_dedup.without_passages(docs).collect()}
    assert left[1] == own + " " + passage
    assert len(left[2].split()) <= 13


def test_repeated_passage_whose_phrases_came_first_in_unrelated_texts(spark):
    rng = random.Random(3)

    def words(n):
        return ["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(n)]

    passage = words(60)
    phrases = [(i, " ".join([*words(30), *passage[4 * i : 4 * i + 8], *words(30)])) for i in range(14)]
    own = " ".join(words(70))
    rows = [*phrases, (50, " ".join(passage)), (51, own + " " + " ".join(passage))]
    left = {r.doc_id: r.text for r in substring_dedup.without_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert left[50] == " ".join(passage)
    assert left[51].strip() == own


def test_repeated_passages_with_changed_words_near_both_ends(spark):
    rng = random.Random(6)

    def words(n):
        return ["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(n)]

    rows, own = [], {}
    for i in range(12):
        passage, before, after = words(60), words(20), words(20)
        copy = [*passage[:10], "changed", *passage[11:50], *(["one", "more"] if i % 2 else []), *passage[51:]]
        rows += [(i, " ".join(passage)), (100 + i, " ".join([*before, *copy, *after]))]
        own[100 + i] = [*before, *after]
    left = {r.doc_id: r.text for r in substring_dedup.without_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: left[i].split() for i in own} == own


def test_runs_are_sent_only_where_their_seeds_came_first_apart(spark):
    rng = random.Random(9)
    # Texts made up for the test.
    first, second = (" ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(300)) for _ in range(2))

    def runs(*texts):
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        return substring_dedup.seed_runs(substring_dedup.with_first(substring_dedup.seeds(docs))).count()

    assert runs(first, first, "more " + first) == 0
    assert runs(first, second, first + " " + second, first + " " + second) in range(1, 20)


def test_changed_words_are_aligned_the_same_together_and_alone():
    rng = np.random.default_rng(2)
    a = rng.integers(0, 1000, 6000).astype(np.uint64)
    b = a.copy()
    b[rng.random(6000) < 0.1] = 5000
    start, one = np.arange(0, 6000, 60), np.ones(100, np.int64)
    step = np.where(np.arange(100) % 2, 1, -1)
    # Every stretch has 60 words, every third side of the source lacks its first one.
    lost = (np.arange(100) % 3 == 0) * one
    begin = np.where(step > 0, start, start + 59)
    stretches = substring_dedup.Stretches(begin, 60 * one, begin + step * lost, 60 - lost, step)
    together = substring_dedup.alike(a, b, stretches)
    alone = [substring_dedup.alike(a, b, stretches.take(np.array([i]))) for i in range(100)]
    assert (together == np.any(alone, axis=0)).all()
    assert not together[a != b].any()
    assert together.sum() > 0.95 * (a == b).sum()


def test_pipeline_stages_keep_columns_and_take_empty_tables(spark, odd):
    folder = tables("sf0.001")
    for docs in (odd, odd.limit(0)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            out = stage(spark, docs, folder)
            assert out.columns == docs.columns, name
            assert out.count() <= docs.count()
        assert corpus_pipeline.STAGES[-1][1](spark, docs, folder).count() >= docs.count()
