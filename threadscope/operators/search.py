"""Search over comment bodies: postings, phrase mentions and BM25 ranking.

Tokens are those of :func:`threadscope.functions.text.tokens`. Search terms are joined to the
tokens of the comments by equality, whatever their number; adaptive execution broadcasts the
terms or shuffles both sides by measured size.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadscope.functions.text import tokens
from threadscope.operators.ranking import top_k

# BM25 parameters.
K1 = 1.2
B = 0.75

MODES = ("all", "any", "phrase")


def documents(current: DataFrame, text_col: str = "body") -> DataFrame:
    """(id, tokens, dl) per comment; a null body has no tokens."""
    return current.select("id", tokens(F.col(text_col)).alias("tokens")).withColumn(
        "dl", F.size("tokens")
    )


def term_index(current: DataFrame, text_col: str = "body", keep: list[str] | None = None) -> DataFrame:
    """Postings (term, id, tf, positions): one row per term of each comment, with the columns
    ``keep`` of the comment.

    ``current`` has one row per comment. The postings of a comment come from its own row, so
    nothing is exchanged.
    """
    docs = current.select("id", *(keep or []), tokens(F.col(text_col)).alias("_tokens"))
    own = docs.columns[:-1]

    def run(batches):
        for batch in batches:
            lists = batch.column("_tokens")
            length = lists.value_lengths().to_numpy(zero_copy_only=False)
            comment = np.repeat(np.arange(len(length)), length)
            place = np.arange(len(comment)) - np.repeat(np.cumsum(length) - length, length)
            words = lists.flatten().dictionary_encode()
            code = words.indices.to_numpy(zero_copy_only=False)
            # Stable: the places of a word stay in order.
            order = np.lexsort((code, comment))
            code, comment = code[order], comment[order]
            first = np.flatnonzero(np.diff(code, prepend=-1).astype(bool) | np.diff(comment, prepend=-1).astype(bool))
            bounds = np.append(first, len(code)).astype(np.int32)
            columns = [
                words.dictionary.take(pa.array(code[first])), *(batch.column(c).take(pa.array(comment[first])) for c in own),
                pa.array(np.diff(bounds)), pa.ListArray.from_arrays(pa.array(bounds), pa.array(place[order].astype(np.int32))),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["term", *own, "tf", "positions"])

    fields = [T.StructField("term", T.StringType()), *docs.schema.fields[:-1], T.StructField("tf", T.IntegerType())]
    return docs.mapInArrow(run, T.StructType([*fields, T.StructField("positions", T.ArrayType(T.IntegerType()))]))


def query_terms(terms: DataFrame) -> DataFrame:
    """(term_id, phrase) where phrase is the term's token sequence; terms without tokens go."""
    return terms.select("term_id", tokens(F.col("term")).alias("phrase")).where(F.size("phrase") > 0)


def _runs(tok: Column, length: int) -> Column:
    """All runs of ``length`` neighbouring tokens, each joined by spaces (tokens have none)."""
    starts = F.when(F.size(tok) >= length, F.sequence(F.lit(1), F.size(tok) - length + 1)).otherwise(F.array().cast("array<int>"))
    return tok if length == 1 else F.transform(starts, lambda i: F.array_join(F.slice(tok, i, length), " "))


def mentions(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """(term_id, id) for every comment whose tokens contain a term's phrase contiguously.

    ``docs`` has (id, tokens, ...); extra columns of ``docs`` are kept. Each comment gives its
    distinct token runs of the lengths that the terms have, and an equality join finds the
    terms among them, so each (term, comment) appears once. Nothing is aggregated: ``docs``
    may be a stream. Only the distinct phrase lengths come to the driver.
    """
    keep = [c for c in docs.columns if c != "tokens"]
    phrases = query_terms(terms)
    lengths = sorted(r.n for r in phrases.select(F.size("phrase").alias("n")).distinct().collect())
    runs = F.array_distinct(F.concat(F.array().cast("array<string>"), *[_runs(F.col("tokens"), n) for n in lengths]))
    found = docs.select(*keep, F.explode(runs).alias("_run"))
    wanted = phrases.select("term_id", F.array_join("phrase", " ").alias("_run"))
    return found.join(wanted, "_run").select("term_id", *keep)


@dataclass(frozen=True)
class TokenHits:
    """Where the tokens of some search terms occur, and the size of the corpus.

    ``rows`` has (id, dl, token, positions), one row per comment and token; ``n_docs`` counts
    all comments and ``avgdl`` is their mean number of tokens.
    """

    rows: DataFrame
    n_docs: int
    avgdl: float


def token_hits(current: DataFrame, terms: DataFrame, text_col: str = "body") -> TokenHits:
    """Find the tokens of ``terms`` in one pass over the comments.

    The comments are counted and measured while the hits, small next to the corpus, are
    written as a checkpoint, so that every later step reads only these.
    """
    wanted = query_terms(terms).select(F.explode("phrase").alias("token")).distinct()
    if wanted.isEmpty():
        empty = current.sparkSession.createDataFrame([], "id string, dl int, token string, positions array<int>")
        return TokenHits(empty, 0, 0.0)
    size = Observation(f"corpus-{uuid.uuid4().hex}")
    docs = documents(current, text_col).observe(size, F.count(F.lit(1)).alias("n"), F.sum("dl").alias("length"))
    rows = (
        docs.select("id", "dl", F.posexplode("tokens").alias("pos", "token"))
        .join(wanted, "token")
        .groupBy("id", "dl", "token")
        .agg(F.collect_list("pos").alias("positions"))
        .checkpoint(eager=True)
    )
    if rows.isEmpty():
        # Spark may have skipped the comments altogether, and then measured nothing.
        return TokenHits(rows, 0, 0.0)
    return TokenHits(rows, size.get["n"], size.get["length"] / size.get["n"])


def ranked(hits: TokenHits, terms: DataFrame, k: int = 10, mode: str = "all") -> DataFrame:
    """(term_id, rank, id, score): the ``k`` best comments for each term.

    ``mode`` says what a comment must contain: ``all`` tokens of the term, ``any`` of them, or
    all of them as a ``phrase``, in order and adjacent. In every mode
    score = sum over the term's distinct tokens t of
    idf(t) * tf * (K1 + 1) / (tf + K1 * (1 - B + B * dl / avgdl)),
    idf(t) = ln(1 + (N - df + 0.5) / (df + 0.5)), N and avgdl over all comments.
    """
    if mode not in MODES:
        raise ValueError(f"mode is one of {', '.join(MODES)}, not {mode!r}")
    df = hits.rows.groupBy("token").agg(F.count(F.lit(1)).alias("df"))
    q = query_terms(terms).select("term_id", "phrase", F.posexplode("phrase").alias("at", "token"))
    q = q.select(
        "term_id", "at", "token", F.size("phrase").alias("length"),
        (F.array_position("phrase", F.col("token")) == F.col("at") + 1).alias("counts"),
    )
    tf = F.size("positions")
    idf = F.log(F.lit(1.0) + (F.lit(hits.n_docs) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    part = idf * tf * (K1 + 1) / (tf + K1 * (1 - B + B * F.col("dl") / F.lit(hits.avgdl)))
    found = hits.rows.join(df, "token").join(q, "token").groupBy("term_id", "id", "length")
    sums = [F.count(F.lit(1)).alias("present"), F.sum(F.when(F.col("counts"), part)).alias("score")]
    if mode == "phrase":
        # A phrase starts where each of its tokens stands at its own distance from the start.
        starts = F.transform("positions", lambda p: p - F.col("at"))
        found = found.agg(*sums, F.collect_list(starts).alias("starts"))
        shared = F.aggregate("starts", F.element_at("starts", 1), lambda a, b: F.array_intersect(a, b))
        found = found.where(F.size(shared) > 0)
    else:
        found = found.agg(*sums)
    if mode != "any":
        found = found.where(F.col("present") == F.col("length"))
    # Sums over tokens may differ in the last bits with summation order; scores equal to
    # 1e-9 tie and fall back to the id.
    order = [F.round("score", 9).desc(), F.col("id").asc()]
    best = top_k(found, ["term_id"], order, k, name="rank")
    return best.select("term_id", F.col("rank").cast("int").alias("rank"), "id", "score")


def bm25_search(current: DataFrame, terms: DataFrame, k: int = 10, text_col: str = "body", mode: str = "all") -> DataFrame:
    """The ``k`` best comments for each term; see :func:`ranked`."""
    return ranked(token_hits(current, terms, text_col), terms, k, mode)
