"""Language of a text by n-gram filters that answer for all languages at once.

A Bloom filter is kept per language, but bit-sliced: slot ``i`` of one table holds bit ``i``
of every filter as a mask. Two lookups and one AND return the set of languages that contain
an n-gram. A text's n-grams are looked up and each language's bits counted; a filter as full
as ``f`` answers yes by mistake at a rate of about ``f**2``, which is taken off its count.
The language with the highest corrected count wins.

An n-gram (four bytes of letters and word ends, case folded) belongs to a language if it
makes up at least ``MIN_SHARE`` of the language's n-grams and at least ``1/RIVAL_RATIO`` of
its highest share in any language. So a language has at most 1/MIN_SHARE n-grams. Filters are
fitted on at most ``FIT_DOCS`` texts per language; every text is classified whole.

Defined results: null texts and texts without a letter are ``und`` with score 0; a text too
short for any n-gram gets the language with the most n-grams, score 0; without training rows
every text is ``und``; ties go to the alphabetically first language; repeated rows are judged
alike; an empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadscope.llm.sampling import id_bucket, sample_ids
from threadscope.llm.text_arrays import Texts, slices
from threadscope.sources.tables import read_table

FIT_DOCS = 2000
MIN_SHARE = 1e-5
RIVAL_RATIO = 3
SLOTS = 1 << 19
UNDETERMINED = "und"
GRAM_BYTES = 4

# Letters folded to lower case; all other ASCII characters end a word.
_LETTER = np.full(256, 32, np.uint32)
_LETTER[97:123] = np.arange(97, 123)
_LETTER[65:91] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


def grams(t: Texts) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of each text as numbers, with the text they are in."""
    code = _LETTER[t.data]
    n = len(code) - GRAM_BYTES + 1
    if n <= 0:
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    gram = code[:n].copy()
    gap = np.zeros(n, bool)
    for i in range(1, GRAM_BYTES):
        gram |= code[i : n + i] << np.uint32(8 * i)
        gap |= (code[i - 1 : n + i - 1] == 32) & (code[i : n + i] == 32)
    owner = np.repeat(np.arange(t.count), np.diff(t.bounds))
    good = ~gap & (owner[:n] == owner[GRAM_BYTES - 1 :])
    return gram[good], owner[:n][good]


def slots_of(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two slots of each n-gram."""
    h = gram.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    h ^= h >> np.uint64(29)
    return (h % np.uint64(SLOTS)).astype(np.int64), ((h * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(45)).astype(np.int64)


class LanguageFilters:
    """``masks[slot, w]`` holds the bits of languages 64*w .. 64*w+63."""

    def __init__(self, sets: dict[str, np.ndarray]):
        self.languages = sorted(sets)
        self.masks = np.zeros((SLOTS, max(1, -(-len(sets) // 64))), np.uint64)
        for i, name in enumerate(self.languages):
            for slot in slots_of(sets[name]):
                self.masks[slot, i // 64] |= np.uint64(1 << (i % 64))
        full = [((self.masks[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1)).mean() for i in range(len(sets))]
        self.mistakes = np.array(full) ** 2
        self.widest = int(np.argmax([len(sets[name]) for name in self.languages])) if sets else -1

    def classify(self, t: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Number of the best language and its corrected share of n-grams, per text."""
        gram, owner = grams(t)
        a, b = slots_of(gram)
        found = self.masks[a] & self.masks[b]
        total = np.bincount(owner, minlength=t.count)
        share = np.zeros((t.count, len(self.languages)))
        for i in range(len(self.languages)):
            bit = (found[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1)
            hits = np.bincount(owner, bit, t.count)
            share[:, i] = (hits - self.mistakes[i] * total) / (1 - self.mistakes[i]) / np.maximum(total, 1)
        best = np.where(total > 0, share.argmax(1), self.widest)
        return best, np.clip(np.where(total > 0, share.max(1), 0), 0, 1)


def has_letter(t: Texts) -> np.ndarray:
    """Whether each text has a letter of any script."""
    ascii_letter = (t.data < 128) & (_LETTER[t.data] != 32)
    out = t.per_text(ascii_letter) > 0
    for i in np.flatnonzero(~out & (t.per_text(t.data >= 128) > 0)):
        out[i] = any(c.isalpha() for c in t.data[t.bounds[i] : t.bounds[i + 1]].tobytes().decode("utf-8", "replace"))
    return out


def fit(docs: DataFrame) -> LanguageFilters:
    """Filters of every language named in ``docs`` (doc_id, text, lang)."""

    def count(batches):
        totals: Counter = Counter()
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for t in slices(batch.column("text")):
                gram, owner = grams(t)
                code = np.unique(np.array(langs[t.first : t.first + t.count]), return_inverse=True)
                for i, name in enumerate(code[0]):
                    value, n = np.unique(gram[code[1][owner] == i], return_counts=True)
                    totals.update(dict(zip(((str(name), v) for v in value.tolist()), n.tolist())))
        yield pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in totals], pa.string()), pa.array([k[1] for k in totals], pa.int64()), pa.array(list(totals.values()), pa.int64())],
            ["lang", "gram", "n"],
        )

    # At most FIT_DOCS short rows per language, so the texts needn't be shuffled to find theirs.
    chosen = F.broadcast(sample_ids(docs.select("doc_id", "lang"), "doc_id", "lang", FIT_DOCS))
    counted = (
        docs.where("text is not null and lang is not null").join(chosen, ["doc_id", "lang"], "left_semi")
        .select("lang", "text").mapInArrow(count, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n")).checkpoint()
    )
    totals = counted.groupBy("lang").agg(F.sum("n").alias("total"))
    table = counted.join(totals, "lang").select("lang", "gram", (F.col("n") / F.col("total")).alias("share"))
    rows = table.where(F.col("share") >= MIN_SHARE).toPandas()
    top = rows.groupby("gram")["share"].transform("max")
    own = rows[rows["share"] * RIVAL_RATIO >= top]
    return LanguageFilters({k: v["gram"].to_numpy(np.uint32) for k, v in own.groupby("lang")})


def predict(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """(doc_id, lang_pred, score) of every row of ``docs`` (doc_id, text, ...)."""

    def run(batches):
        names = np.array([*filters.languages, UNDETERMINED], object)
        for batch in batches:
            for t in slices(batch.column("text")):
                best, score = filters.classify(t) if filters.languages else (np.full(t.count, -1), np.zeros(t.count))
                known = has_letter(t)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(t.first, t.count),
                        pa.array(names[np.where(known, best, len(names) - 1)], pa.string()),
                        pa.array(np.where(known, score, 0.0)),
                    ],
                    ["doc_id", "lang_pred", "score"],
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double"
    )


def language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out of the fitting."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = id_bucket("doc_id", 4) == 2
    return predict(docs, fit(docs.where(~held_out))).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
