"""What each text filter removes by itself, and what it removes only because of its place in the order.

Five filters reject texts: A short ones, B repetitive ones, C ones with many capitals, D ones
with symbols, E copies of a text with a smaller id. One pass over the UTF-8 bytes of a text
gives all that A to D ask for. It is a finite-state transducer with two states, outside and
inside a word, whose table tells for each state and byte what to count. Only the last byte
decides the state, so the states of a whole slice of texts are a table lookup too. The spans of
the words go into a hash table that compares the bytes of words with equal hashes, so distinct
words are counted exactly.

A document then is five bits, one for each filter it fails. Documents are counted by these bits,
and every order of the filters follows from the 32 counts of a part.

Defined results: a null text is empty; an empty text is short (A) and may be a copy (E); rows
with the same id and text don't make each other copies; a null id is never a copy, and has no
labels; a null source is the part ''; an id with several labels counts as good or toxic if one
of them says so; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadscope.llm.text_arrays import SPACE, Texts, slices
from threadscope.sources.tables import read_table

FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 2
SYMBOLS = b"#$%&*|"

# What the transducer reports of a byte.
WORD_START, CAPITAL, CODE_POINT, SYMBOL = 1, 2, 4, 8
INSIDE = ~SPACE
REPORTS = np.zeros((2, 256), np.uint8)
REPORTS[:, 65:91] |= CAPITAL
REPORTS[:, :128] |= CODE_POINT
REPORTS[:, 192:] |= CODE_POINT  # 128 to 191 continue a character
REPORTS[:, list(SYMBOLS)] |= SYMBOL
REPORTS[0, INSIDE] |= WORD_START

FACTS = ["n_words", "n_distinct", "n_capitals", "n_code_points", "n_symbols"]


def count_bytes(t: Texts) -> list[np.ndarray]:
    """The numbers in ``FACTS`` for every text."""
    # The state before each byte; a text begins outside a word.
    state = np.zeros(len(t.data) + 1, np.uint8)
    state[1:] = INSIDE[t.data]
    after = state.copy()
    state[t.bounds] = 0
    reports = REPORTS[state[:-1], t.data]
    starts = np.flatnonzero(reports & WORD_START)
    # A word ends at the next byte outside a word, or with its text.
    stop = np.append(after[1:] == 0, True)
    stop[t.bounds] = True
    stops = np.flatnonzero(stop)
    ends = stops[np.searchsorted(stops, starts, "right")]
    data = t.data.tobytes()
    words = [data[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
    of = np.searchsorted(starts, t.bounds)
    distinct = [len(set(words[a:b])) for a, b in zip(of[:-1].tolist(), of[1:].tolist())]
    return [np.diff(of), np.array(distinct), *(t.per_text(reports & r > 0) for r in (CAPITAL, CODE_POINT, SYMBOL))]


def text_facts(docs: DataFrame) -> DataFrame:
    """(doc_id, source, text_key, n_words, n_distinct, n_capitals, n_code_points, n_symbols) of each
    row of ``docs`` (doc_id, source, text); equal texts have equal keys (SHA-256)."""

    def run(batches):
        for batch in batches:
            for t in slices(batch.column("text")):
                data, bounds = t.data.tobytes(), t.bounds.tolist()
                keys = [hashlib.sha256(data[a:b]).digest() for a, b in zip(bounds, bounds[1:])]
                own = [batch.column(c).slice(t.first, t.count) for c in ("doc_id", "source")]
                counts = [pa.array(c, pa.int64()) for c in count_bytes(t)]
                yield pa.RecordBatch.from_arrays([*own, pa.array(keys, pa.binary()), *counts], ["doc_id", "source", "text_key", *FACTS])

    columns = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), "text")
    return columns.mapInArrow(run, "doc_id long, source string, text_key binary, " + ", ".join(f"{c} long" for c in FACTS))


def failed_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, part, fails, good, toxic) per document; bit i of ``fails`` is filter i."""
    tests = [
        F.col("n_words") < MIN_WORDS,
        100 * F.col("n_distinct") < MIN_DISTINCT_PERCENT * F.col("n_words"),
        100 * F.col("n_capitals") > MAX_CAPITALS_PERCENT * F.col("n_code_points"),
        F.col("n_symbols") > 0,
    ]
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    rows = text_facts(docs).select(
        "doc_id", "text_key", F.coalesce("source", F.lit("")).alias("part"),
        sum(t.cast("int") * (1 << i) for i, t in enumerate(tests)).alias("fails"),
    ).checkpoint(eager=True)
    # Joined on key and id together, so that the copies of one text don't meet in one task.
    first = rows.groupBy("text_key").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return rows.join(first, ["text_key", "doc_id"], "left").join(marks, "doc_id", "left").select(
        "doc_id", "part", (F.col("fails") + copy.cast("int") * (1 << len(tests))).alias("fails"),
        F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"),
    )


def interactions(failed: DataFrame) -> DataFrame:
    """Counts for every part, order of the filters and step, from :func:`failed_filters`.

    ``shapley`` sums what the filter of the step removes over all orders.
    """
    sets = range(1 << len(FILTERS))
    counts = failed.groupBy("part", "fails").agg(
        F.count("*").alias("docs"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )

    def kept_by_set(count: str) -> Column:
        """For every set of filters, how many documents fail none of them."""
        return F.array(*[F.sum(F.when(F.col("fails").bitwiseAND(s) == 0, F.col(count)).otherwise(0)) for s in sets]).alias(count)

    orders = F.array(*[F.lit("".join(p)) for p in permutations(FILTERS)])
    steps = (
        counts.groupBy("part").agg(*map(kept_by_set, ("docs", "good", "toxic")))
        .withColumn("filter_order", F.explode(orders))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
    )
    bits = F.transform(F.split("filter_order", ""), lambda c: F.pow(F.lit(2), F.ascii(c) - ord(FILTERS[0])).cast("int"))
    own = F.element_at(bits, F.col("step"))
    earlier = F.aggregate(F.slice(bits, F.lit(1), F.col("step") - 1), F.lit(0), lambda a, b: a + b)

    def kept(count: str, chosen: Column) -> Column:
        return F.element_at(count, chosen + 1)

    def lost(count: str) -> Column:
        return kept(count, F.col("earlier")) - kept(count, F.col("earlier") + F.col("own"))

    fails, every = kept("docs", F.lit(0)) - kept("docs", F.col("own")), F.lit(sets[-1])
    return (
        steps.withColumns({"own": own, "earlier": earlier}).withColumns({"removed": lost("docs"), "letter": F.substring("filter_order", F.col("step"), F.lit(1))})
        .select(
            "part", "filter_order", "step", kept("docs", F.col("earlier") + F.col("own")).alias("kept"), "removed",
            (fails - F.col("removed")).alias("redundant"), (kept("docs", every - F.col("own")) - kept("docs", every)).alias("unique_fails"),
            lost("good").alias("good_lost"), lost("toxic").alias("toxic_lost"),
            F.expr("sum(removed) over (partition by part, letter)").alias("shapley"),
        )
    )


def filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of the five filters over all documents, for each source."""
    return interactions(failed_filters(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")))
