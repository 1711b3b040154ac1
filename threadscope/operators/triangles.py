"""Triangle counts per vertex, ignoring direction, parallel edges and self-loops.

Each undirected edge is oriented from the endpoint of lower (degree, id) to the higher
one. Every triangle then appears exactly once as a path x->y->z closed by x->z, and no
vertex has more than sqrt(2m) out-neighbours, so the two-step paths that the join
enumerates number O(m^1.5) in the worst case (Schank and Wagner, 2005; Suri and
Vassilvitskii, 2011) instead of the sum of squared degrees: hubs only ever appear as the
end of a path, never as its middle with all their neighbours paired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def triangle_count(edges: DataFrame, vertices: DataFrame | None = None) -> DataFrame:
    """(id, triangles) for every vertex of ``vertices`` (default: edge endpoints)."""
    if vertices is None:
        vertices = (
            edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct()
        )
    simple = (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
        .distinct()
    )
    degree = (
        simple.select(F.explode(F.array("a", "b")).alias("id"))
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("deg"))
    )
    da = degree.select(F.col("id").alias("a"), F.col("deg").alias("da"))
    db = degree.select(F.col("id").alias("b"), F.col("deg").alias("db"))
    lower_first = (F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("a") < F.col("b")))
    oriented = (
        simple.join(da, "a")
        .join(db, "b")
        .select(
            F.when(lower_first, F.col("a")).otherwise(F.col("b")).alias("u"),
            F.when(lower_first, F.col("b")).otherwise(F.col("a")).alias("v"),
        )
        .checkpoint(eager=True)
    )
    first = oriented.select(F.col("u").alias("x"), F.col("v").alias("y"))
    second = oriented.select(F.col("u").alias("y"), F.col("v").alias("z"))
    closing = oriented.select(F.col("u").alias("x"), F.col("v").alias("z"))
    triangles = first.join(second, "y").join(closing, ["x", "z"], "left_semi")
    per_vertex = (
        triangles.select(F.explode(F.array("x", "y", "z")).alias("id"))
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("triangles"))
    )
    return vertices.select("id").distinct().join(per_vertex, "id", "left").select(
        "id", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles")
    )
