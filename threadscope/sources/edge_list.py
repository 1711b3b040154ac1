"""Text edge lists: one ``src dst`` pair of integer ids per line.

A line gives an edge when, after trimming surrounding white space, it does not start
with '#' and splits on runs of spaces or tabs into exactly two optionally signed decimal
integers that fit in 64 bits. Comment lines, blank lines and malformed lines are skipped
and counted. Parsing is per-row column expressions, so it runs inside code generation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_INTEGER = r"^[+-]?[0-9]+$"


def _trimmed(line: Column) -> Column:
    return F.regexp_replace(line, r"^\s+|\s+$", "")


def classify_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """(line, kind, src, dst) with kind 'edge', 'comment', 'blank' or 'malformed'."""
    t = _trimmed(F.col(line_col))
    fields = F.split(t, r"[ \t]+")
    a = F.try_element_at(fields, F.lit(1))
    b = F.try_element_at(fields, F.lit(2))
    src = F.when(a.rlike(_INTEGER), a.try_cast("bigint"))
    dst = F.when(b.rlike(_INTEGER), b.try_cast("bigint"))
    is_pair = (F.size(fields) == 2) & src.isNotNull() & dst.isNotNull()
    kind = (
        F.when(F.col(line_col).isNull() | (t == ""), F.lit("blank"))
        .when(t.startswith("#"), F.lit("comment"))
        .when(is_pair, F.lit("edge"))
        .otherwise(F.lit("malformed"))
    )
    return lines.select(
        F.col(line_col).alias("line"),
        kind.alias("kind"),
        F.when(kind == "edge", src).alias("src"),
        F.when(kind == "edge", dst).alias("dst"),
    )


@dataclass(frozen=True)
class EdgeList:
    """Parsed edges and the per-kind line counts of the source text."""

    edges: DataFrame
    report: DataFrame


def parse_edge_lines(lines: DataFrame, line_col: str = "line") -> EdgeList:
    """Edges (src, dst) of every valid line, repeats kept, plus counts of skipped lines."""
    classified = classify_lines(lines, line_col)
    edges = classified.where(F.col("kind") == "edge").select("src", "dst")
    report = classified.groupBy("kind").agg(F.count(F.lit(1)).alias("lines"))
    return EdgeList(edges, report)


def read_edge_list(spark: SparkSession, path: str) -> EdgeList:
    """Read a text edge-list file or folder (plain or compressed) and parse it."""
    return parse_edge_lines(spark.read.text(path).withColumnRenamed("value", "line"))

