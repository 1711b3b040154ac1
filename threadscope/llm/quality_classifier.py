"""Quality of a text by the labels of its nearest neighbours in a latent-semantic space.

A text is counted as byte trigrams hashed to ``BUCKETS``, and one more term counts the words
that repeat the word before them, which single trigrams can't show. Terms are weighted by log
frequency and inverse document frequency and projected on the ``DIMENSIONS`` strongest singular vectors of
the labelled sample. At most ``FIT_PER_LABEL`` labelled texts per label are fitted, so model
and neighbours stay small enough to send to every task. There a block of texts is multiplied
with all labelled vectors: exact cosines, no index. The ``NEIGHBOURS`` nearest vote with
their similarity; the score is the share of the votes for label 1.

Defined results: null and empty texts, and texts shorter than one trigram, score 0; without
labelled rows every text scores 0.5; repeated rows score alike; labels of ids that are not in
the table are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadscope.llm.sampling import id_bucket, sample_ids
from threadscope.llm.text_arrays import Texts, slices
from threadscope.sources.tables import read_table

FIT_PER_LABEL = 1500
BUCKETS = 2048
# Weight of the term for repeated words against that of a trigram.
REPEAT_WEIGHT = 12
TERMS = BUCKETS + 1
DIMENSIONS = 48
NEIGHBOURS = 15
# Similarities are raised to this power, so that close neighbours outvote distant ones.
SHARPNESS = 8
ACCEPT = 0.3


def term_counts(t: Texts) -> np.ndarray:
    """Hashed trigrams and, last, repeated words: one row of counts per text."""
    b = t.data.astype(np.uint32)
    n = len(b) - 2
    if n <= 0:
        return np.zeros((t.count, TERMS), np.float32)
    h = (b[:n] * np.uint32(0x9E3779B1)) ^ (b[1 : n + 1] * np.uint32(0x85EBCA77)) ^ (b[2:] * np.uint32(0xC2B2AE3D))
    h = (h * np.uint32(0x27D4EB2F)) >> np.uint32(21)
    owner = np.repeat(np.arange(t.count), np.diff(t.bounds))
    inside = owner[:n] == owner[2:]
    flat = np.bincount(owner[:n][inside] * BUCKETS + h[inside], minlength=t.count * BUCKETS)
    starts, ends, of = t.words()
    word = t.span_hash(t.running(fold_case=True), starts, ends)
    again = np.bincount(of[1:], (word[1:] == word[:-1]) & (of[1:] == of[:-1]), t.count)
    return np.column_stack([flat.reshape(t.count, BUCKETS), again]).astype(np.float32)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


class NeighbourVote:
    """Labelled vectors with the projection that made them."""

    def __init__(self, counts: np.ndarray, labels: np.ndarray):
        self.labels = labels.astype(np.float32)
        self.idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 1
        self.idf[-1] *= REPEAT_WEIGHT
        weighted = _unit(np.log1p(counts) * self.idf)
        # Strongest right singular vectors by subspace iteration.
        basis = np.random.default_rng(3).standard_normal((TERMS, DIMENSIONS)).astype(np.float32)
        for _ in range(8):
            basis, _ = np.linalg.qr(weighted.T @ (weighted @ basis))
        self.basis = basis
        self.vectors = self.project(counts)

    @classmethod
    def restored(cls, arrays: dict[str, np.ndarray]) -> NeighbourVote:
        """The model with the attributes ``arrays``."""
        model = cls.__new__(cls)
        vars(model).update(arrays)
        return model

    def project(self, counts: np.ndarray) -> np.ndarray:
        return _unit(_unit(np.log1p(counts) * self.idf) @ self.basis)

    def score(self, counts: np.ndarray) -> np.ndarray:
        cosine = (self.project(counts) @ self.vectors.T).astype(float)
        k = min(NEIGHBOURS, cosine.shape[1])
        near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(cosine, near, 1), 1e-6) ** SHARPNESS
        votes = (weight * self.labels[near]).sum(1) / weight.sum(1)
        return np.where(counts.any(1), np.clip(votes, 0, 1), 0.0)


def fit(docs: DataFrame, labels: DataFrame) -> NeighbourVote | None:
    """Model of ``labels`` (doc_id, quality) over the texts of ``docs`` (doc_id, text)."""

    def count(batches):
        for batch in batches:
            for t in slices(batch.column("text")):
                rows = term_counts(t).astype(np.uint32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(t.first, t.count),
                        batch.column("quality").slice(t.first, t.count),
                        pa.array([r.tobytes() for r in rows], pa.binary()),
                    ],
                    ["doc_id", "quality", "counts"],
                )

    # At most FIT_PER_LABEL short rows per label, so the texts needn't be shuffled to find theirs.
    chosen = F.broadcast(sample_ids(labels, "doc_id", "quality", FIT_PER_LABEL))
    rows = (
        docs.where("text is not null").join(chosen, "doc_id").select("doc_id", F.col("quality").cast("int").alias("quality"), "text")
        .mapInArrow(count, "doc_id long, quality int, counts binary")
        .dropDuplicates(["doc_id"]).orderBy("doc_id").toPandas()
    )
    if rows.empty:
        return None
    return NeighbourVote(np.stack([np.frombuffer(c, np.uint32) for c in rows["counts"]]).astype(np.float32), rows["quality"].to_numpy())


def score(docs: DataFrame, model: NeighbourVote | None) -> DataFrame:
    """``docs`` with a column ``score`` added, or replaced if there is one."""
    carried = [c for c in docs.columns if c != "score"]
    # Only arrays are broadcast: executors may not have the class, which travels with ``run``.
    sent = docs.sparkSession.sparkContext.broadcast(vars(model) if model else None)

    def run(batches):
        vote = NeighbourVote.restored(sent.value) if sent.value else None
        for batch in batches:
            parts = [vote.score(term_counts(t)) if vote else np.full(t.count, 0.5) for t in slices(batch.column("text"))]
            values = pa.array(np.concatenate(parts).astype(float) if parts else [], pa.float64())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in carried), values], [*carried, "score"])

    return docs.select(*carried).mapInArrow(run, docs.select(*carried).schema.add("score", "double"))


def quality_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out of the fitting."""
    docs = read_table(spark, tables_dir, "documents").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    held_out = id_bucket("doc_id", 5) == 0
    model = fit(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted")
    )
