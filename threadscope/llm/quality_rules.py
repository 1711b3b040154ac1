"""Quality rules: does a text look like its language?

Every text is compared with the language references of the corpus by Jensen-Shannon
distance: once over its histogram of character classes, once over its histogram of common
words. A text that is far from every reference on either count is rejected: symbol noise,
shouting, tables of fragments and word salad differ there from running prose, in any
language. A text is compared only if some reference fits it: one of the language it names or, if it
names none, one in its script. Clean texts of rare languages are left to the base rules. Histograms of few characters or words are noisy, so each comparison is made only
from a minimum length on. Plain base rules (too few words, too much repetition) come first.

References are learned from all rows that name a language. A word is common in a language
if it makes up at least ``COMMON_SHARE`` of its words. A first pass sums each word over the
slices of rows where it has half that share or more. What it misses is less than half the
share overall, so every common word keeps at least half of it and becomes a candidate, and at
most 2/share words per language do. A second pass counts the candidates exactly: the outcome
does not depend on how rows are partitioned.

Defined results: a null or empty text has no words and fails the base rules; repeated rows
are judged alike; an empty table gives an empty result. Without any reference (no row names
a language) only the base rules decide. Memory in a task follows its longest text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadscope.llm.text_arrays import SPACE, Texts, shingle_hashes, slices
from threadscope.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# A word is common in a language from this share of its words on.
COMMON_SHARE = 1 / 250
# Rows a language needs before it becomes a reference.
MIN_REFERENCE_ROWS = 20
# Shortest texts that are compared, and the largest distances accepted.
MIN_LETTERS_COMPARED = 200
MIN_WORDS_COMPARED = 80
MAX_CLASS_DISTANCE = 0.25
MAX_WORD_DISTANCE = 0.45

SYMBOLS = b"#*$%&|<>"
# Character classes: lower case, upper case, digits, white space, sentence marks, other
# ASCII characters, non-ASCII characters; bytes that continue a character have no class.
CLASSES = 7
_CLASS = np.full(256, 5, np.int64)
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58] = 0, 1, 2
_CLASS[SPACE] = 3
_CLASS[list(b".,;:'\"!?-()")] = 4
_CLASS[128:192], _CLASS[192:] = 7, 6
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(SYMBOLS)] = True

# Scripts by the first byte of a character, 0 for signs of no script; after 0xE0 and 0xE1 the second
# byte tells scripts apart.
_SCRIPT = np.zeros(256, np.int64)
_SCRIPT[65:91] = _SCRIPT[97:123] = _SCRIPT[0xC3:0xCB] = LATIN = 1
_SCRIPT[0xCE:0xD0], _SCRIPT[0xD0:0xD4], _SCRIPT[0xD5], _SCRIPT[0xD7], _SCRIPT[0xD8:0xDC] = 2, 3, 4, 5, 6
_SCRIPT[0xE3:0xEA], _SCRIPT[0xEA:0xEE] = 7, 8
SCRIPTS = 9 + 64

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
DISTANCES = ["class_distance", "word_distance"]
VERDICTS = ["base_failed", "kept"]


def class_histograms(t: Texts) -> np.ndarray:
    """Characters of each class, one row per text."""
    owner = np.repeat(np.arange(t.count), np.diff(t.bounds))
    flat = np.bincount(owner * (CLASSES + 1) + _CLASS[t.data], minlength=t.count * (CLASSES + 1))
    return flat.reshape(t.count, CLASSES + 1)[:, :CLASSES].astype(float)


def script_histograms(t: Texts) -> np.ndarray:
    """Letters of each script, one row per text; column 0 is empty."""
    script = _SCRIPT[t.data]
    lead = np.flatnonzero((t.data == 0xE0) | (t.data == 0xE1))
    second = t.data[lead + 1].astype(np.int64)
    script[lead] = np.where((t.data[lead] == 0xE1) & (second >= 0xB8) & (second < 0xBC), LATIN, 9 + 32 * (t.data[lead] == 0xE1) + (second & 63) // 2)
    owner = np.repeat(np.arange(t.count), np.diff(t.bounds))
    out = np.bincount(owner * SCRIPTS + script, minlength=t.count * SCRIPTS).reshape(t.count, SCRIPTS)
    out[:, 0] = 0
    return out


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of each row of counts ``p`` from distribution ``q``."""
    p = p / np.maximum(p.sum(1, keepdims=True), 1e-12)
    m = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        left = np.where(p > 0, p * np.log2(p / m), 0).sum(1)
        right = np.where(q > 0, q * np.log2(q / m), 0).sum(1)
    return np.sqrt(np.maximum(left + right, 0) / 2)


def repeated(keys: np.ndarray) -> np.ndarray:
    """True where the same key stands elsewhere too."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def base_counts(t: Texts) -> dict[str, np.ndarray]:
    """Counts of the base rules, one value per text."""
    starts, ends, owner = t.words()
    running = t.running()
    inside = np.zeros(len(t.data) + 1, np.int64)
    np.add.at(inside, starts, 1)
    np.add.at(inside, ends, -1)
    inside = np.cumsum(inside[:-1]) > 0
    word_hash = t.span_hash(running, starts, ends)
    salt = owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)

    window, first = shingle_hashes(word_hash, owner, 3)
    twice = first[repeated(window ^ salt[first])]
    covered = np.zeros(len(starts), bool)
    for i in range(3):
        covered[twice + i] = True

    cuts = np.unique(np.concatenate([t.bounds, np.flatnonzero(t.data == 10) + 1]))
    line_start, line_end = cuts[:-1], cuts[1:]
    has_word = np.searchsorted(starts, line_start) < np.searchsorted(starts, line_end)
    line_start, line_end = line_start[has_word], line_end[has_word]
    line_end = line_end - (t.data[line_end - 1] == 10)
    line_owner = np.searchsorted(t.bounds, line_start, "right") - 1
    keys = t.span_hash(running, line_start, line_end) ^ (line_owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    lines = np.bincount(line_owner, minlength=t.count)
    distinct = np.bincount(line_owner[np.unique(keys, return_index=True)[1]], minlength=t.count)
    return {
        "n_words": np.bincount(owner, minlength=t.count),
        "word_chars": t.per_text(inside & ((t.data & 0xC0) != 0x80)),
        "n_symbols": t.per_text(_SYMBOL[t.data]),
        "n_dup_lines": lines - distinct,
        "n_repeat_words": np.bincount(owner, covered, t.count).astype(np.int64),
        "word_hash": word_hash,
        "owner": owner,
    }


def _language_rows(batches: Iterator[pa.RecordBatch]):
    """For each slice of rows with a language: language names, row codes, the texts, word hashes."""
    for batch in batches:
        lang = batch.column("lang").dictionary_encode()
        names, codes = lang.dictionary.to_pylist(), lang.indices.to_numpy(zero_copy_only=False)
        for t in slices(batch.column("text")):
            starts, ends, owner = t.words()
            code = codes[t.first : t.first + t.count].astype(np.int64)
            yield names, code, t, t.span_hash(t.running(), starts, ends), code[owner]


def _totals(totals: dict[tuple[str, int], int]) -> pa.RecordBatch:
    """Counts of one task as rows (lang, item, n)."""
    names = pa.array([k[0] for k in totals], pa.string())
    return pa.RecordBatch.from_arrays(
        [names, pa.array([k[1] for k in totals], pa.int64()), pa.array(list(totals.values()), pa.int64())],
        ["lang", "item", "n"],
    )


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each language's frequent words, and of all its words under item 0."""
    totals: Counter = Counter()
    for names, _, _, words, lang in _language_rows(batches):
        for i in np.unique(lang):
            value, count = np.unique(words[lang == i], return_counts=True)
            totals[names[i], 0] += int(count.sum())
            often = count >= COMMON_SHARE / 2 * count.sum()
            for v, n in zip(value[often].view(np.int64).tolist(), count[often].tolist()):
                totals[names[i], v] += n
    yield _totals(totals)


def language_references(docs: DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """Per language: character-class shares, hashes of its common words, their shares followed
    by the share of all other words, and its main script. Learned from every row that names a language."""
    rows = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    counted = rows.mapInArrow(_frequent, "lang string, item long, n long").groupBy("lang", "item").agg(F.sum("n").alias("n"))
    words = F.max(F.when(F.col("item") == 0, F.col("n"))).over(Window.partitionBy("lang"))
    often = counted.withColumn("words", words).where(F.col("n") >= COMMON_SHARE / 2 * F.col("words"))
    proposed: dict[str, list[int]] = {}
    for lang, word in often.where("item != 0").select("lang", "item").collect():
        proposed.setdefault(lang, []).append(word)
    proposed = {k: np.sort(np.array(v, np.int64).view(np.uint64)) for k, v in proposed.items()}

    def count(batches):
        totals: Counter = Counter()
        for names, code, t, words, lang in _language_rows(batches):
            classes = np.hstack([class_histograms(t), script_histograms(t)])
            for i in np.unique(code):
                own, known = words[lang == i], proposed.get(names[i], np.zeros(0, np.uint64))
                at = np.searchsorted(known, own)
                hit = at < len(known)
                hit[hit] = known[at[hit]] == own[hit]
                counts = [*np.bincount(at[hit], minlength=len(known)), len(own), *classes[code == i].sum(0), (code == i).sum()]
                totals.update({(names[i], k): int(n) for k, n in enumerate(counts)})
        yield _totals(totals)

    totals: dict[str, dict[int, int]] = {}
    for lang, item, n in rows.mapInArrow(count, "lang string, item long, n long").groupBy("lang", "item").agg(F.sum("n")).collect():
        totals.setdefault(lang, {})[item] = n
    out = {}
    for lang, by_item in totals.items():
        n = np.array([by_item[i] for i in range(len(by_item))], float)
        known = proposed.get(lang, np.zeros(0, np.uint64))
        k = len(known)
        if n[-1] < MIN_REFERENCE_ROWS or not n[k]:
            continue
        common = n[:k] >= COMMON_SHARE * n[k]
        share = n[:k][common] / n[k]
        classes, scripts = np.split(n[k + 1 : -1], [CLASSES])
        out[lang] = (classes / classes.sum(), known[common], np.append(share, 1 - share.sum()), int(scripts.argmax()))
    return out


def judge(docs: DataFrame, references: dict | None = None) -> DataFrame:
    """``docs`` with its base counts, its distances from the nearest reference (null where the
    text is too short to compare or no reference fits it) and the verdict; columns of those names are replaced."""
    by_language = language_references(docs) if references is None else references
    refs = list(by_language.values())
    # Texts without letters of any script are compared with all.
    scripts = [0, *(r[3] for r in refs)]
    added = COUNTS + DISTANCES + VERDICTS
    carried = [c for c in docs.columns if c not in added]

    def run(batches):
        for batch in batches:
            parts = []
            langs = batch.column("lang").to_pylist() if "lang" in carried else [None] * batch.num_rows
            for t in slices(batch.column("text")):
                b = base_counts(t)
                classes = class_histograms(t)
                nearest = np.full((2, t.count), np.inf)
                for class_share, known, word_share, _ in refs:
                    at = np.searchsorted(known, b["word_hash"])
                    at[at == len(known)] = 0
                    hit = known[at] == b["word_hash"] if len(known) else np.zeros(len(at), bool)
                    slot = np.where(hit, at, len(known))
                    width = len(known) + 1
                    words = np.bincount(b["owner"] * width + slot, minlength=t.count * width).reshape(t.count, width)
                    nearest[0] = np.minimum(nearest[0], divergence(classes, class_share))
                    nearest[1] = np.minimum(nearest[1], divergence(words.astype(float), word_share))
                letters = classes[:, [0, 1, 6]].sum(1)
                compared = np.array([letters >= MIN_LETTERS_COMPARED, b["n_words"] >= MIN_WORDS_COMPARED]) & np.isfinite(nearest)
                in_script = np.isin(script_histograms(t).argmax(1), scripts)
                named = langs[t.first : t.first + t.count]
                compared &= np.array([s if lang is None else lang in by_language for lang, s in zip(named, in_script)], bool)
                failed = (b["n_words"] < MIN_WORDS) | (100 * b["n_repeat_words"] > MAX_REPEAT_PERCENT * b["n_words"])
                far = (compared & (nearest > np.array([[MAX_CLASS_DISTANCE], [MAX_WORD_DISTANCE]]))).any(0)
                columns = [pa.array(b[c].astype(np.int64)) for c in COUNTS]
                columns += [pa.array(nearest[i], mask=~compared[i]) for i in (0, 1)]
                parts.append(pa.RecordBatch.from_arrays([*columns, pa.array(failed), pa.array(~failed & ~far)], added))
            if parts:
                done = pa.Table.from_batches(parts).combine_chunks()
                own = [batch.column(c) for c in carried]
                yield pa.RecordBatch.from_arrays([*own, *(done.column(c).combine_chunks() for c in added)], carried + added)

    schema = docs.select(*carried).schema
    for names, kind in ((COUNTS, "long"), (DISTANCES, "double"), (VERDICTS, "boolean")):
        for name in names:
            schema = schema.add(name, kind)
    return docs.select(*carried).mapInArrow(run, schema)


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base counts and verdict for every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    return judge(docs).drop("text", "lang")
