"""Bounded, repeatable samples of labelled rows for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def id_bucket(doc_id: str | Column, buckets: int) -> Column:
    """crc32 of the id written as text, modulo ``buckets``; null counts as an empty id."""
    text = F.coalesce((F.col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % buckets


# Parts of a label that are searched apart first, as one label may have most of the rows.
PARTS = 64


def sample_ids(labelled: DataFrame, id_col: str, label_col: str, per_label: int) -> DataFrame:
    """At most ``per_label`` rows (id, label) of each label, the same ones on every run.

    An id with several labels keeps its smallest. Only ids and labels are shuffled, and no task
    gets more than ``PARTS * per_label`` rows of a label.
    """
    one = labelled.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).groupBy(id_col).agg(
        F.min(label_col).alias(label_col)
    )
    for parts in ([label_col, F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(PARTS))], [label_col]):
        order = Window.partitionBy(*parts).orderBy(F.xxhash64(id_col), id_col)
        one = one.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= per_label).drop("_n")
    return one
