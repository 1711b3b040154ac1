"""Fixed-round PageRank on multigraphs held as DataFrames, for one graph or many at once.

Each round maps ranks r to

    r'(v) = reset + (1 - reset) * sum over edges u->v of r(u) * w(u, v) / W(u)

where W(u) is the total weight of u's out-edges (the out-degree, parallel edges counted,
when edges are unweighted). Rank held by vertices without out-edges, or with W(u) = 0,
is lost; ranks are not probabilities.

Two start/finish modes:

* ``"default"``: every vertex starts at ``reset`` and ranks are not rescaled.
* ``"normalised"``: every vertex starts at 1.0 and, after the last round, ranks are
  multiplied by (vertex count / rank sum) of their graph.

``group_cols`` ranks many independent graphs (one per community, say) in the same ten
rounds: every key is (group..., vertex). Parallel edges are collapsed to one weighted edge
first. Edge shares and the vertex list are checkpointed once; each round joins the ranks to
the shares (adaptive execution splits an author with very many edges over several tasks) and
sums what every vertex receives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pagerank(
    edges: DataFrame,
    vertices: DataFrame | None = None,
    group_cols: list[str] | None = None,
    weight_col: str | None = None,
    iterations: int = 10,
    reset: float = 0.15,
    mode: str = "default",
    checkpoint_every: int = 5,
    source_col: str | None = None,
) -> DataFrame:
    """Return (group..., id, rank) for every vertex.

    ``edges`` has (group..., src, dst[, weight_col]); ``vertices`` has (group..., id) and
    defaults to the edge endpoints. Negative or null weights count as 0. With ``source_col``, a column
    of ``vertices``, a vertex gets ``reset`` times that value instead of ``reset``, so rank starts where
    the column is above 0 and flows from there.
    """
    if mode not in ("default", "normalised"):
        raise ValueError("mode must be 'default' or 'normalised'")
    groups = list(group_cols or [])
    w = F.lit(1.0) if weight_col is None else F.greatest(F.coalesce(F.col(weight_col).cast("double"), F.lit(0.0)), F.lit(0.0))
    collapsed = edges.groupBy(*groups, "src", "dst").agg(F.sum(w).alias("_w"))
    if vertices is None:
        vertices = (
            edges.select(*groups, F.col("src").alias("id"))
            .union(edges.select(*groups, F.col("dst").alias("id")))
            .distinct()
        )
    out_total = collapsed.groupBy(*groups, "src").agg(F.sum("_w").alias("_wsum"))
    shares = (
        collapsed.join(out_total, groups + ["src"])
        .where(F.col("_wsum") > 0)
        .select(*groups, "src", "dst", (F.col("_w") / F.col("_wsum")).alias("share"))
        .checkpoint(eager=True)
    )

    verts = vertices.select(*groups, "id", *([source_col] if source_col else [])).checkpoint(eager=True)
    base = F.lit(reset) * F.col(source_col) if source_col else F.lit(reset)

    ranks = verts.select(*groups, "id", (base if mode == "default" else F.lit(1.0)).alias("rank"))
    for i in range(1, iterations + 1):
        sent = shares.join(
            ranks.select(*groups, F.col("id").alias("src"), "rank"), groups + ["src"]
        )
        received = sent.groupBy(*groups, F.col("dst").alias("id")).agg(
            F.sum(F.col("rank") * F.col("share")).alias("_in")
        )
        ranks = verts.join(received, groups + ["id"], "left").select(
            *groups,
            "id",
            (base + F.lit(1.0 - reset) * F.coalesce(F.col("_in"), F.lit(0.0))).alias("rank"),
        )
        if checkpoint_every and i % checkpoint_every == 0 and i < iterations:
            ranks = ranks.checkpoint(eager=True)

    if mode == "normalised":
        ranks = ranks.checkpoint(eager=True)
        if groups:
            totals = ranks.groupBy(*groups).agg(
                F.count(F.lit(1)).alias("_n"), F.sum("rank").alias("_s")
            )
            ranks = ranks.join(totals, groups)
            scale = F.col("_n") / F.col("_s")
        else:
            # One graph: the vertex count and rank sum are scalar subqueries.
            scale = ranks.agg(F.count(F.lit(1))).scalar() / ranks.agg(F.sum("rank")).scalar()
        ranks = ranks.select(*groups, "id", (F.col("rank") * scale).alias("rank"))

    return ranks.checkpoint(eager=True)
