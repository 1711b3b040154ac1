"""Connected and strongly connected components of graphs held as DataFrames.

Both run many graphs at once when ``group_cols`` is given: every key is (group..., id)
and ids only meet ids of the same group. Ids may be any orderable type (integers, author
names). Loop state is written as a reliable checkpoint into the shared checkpoint folder
every round and counted while it is written (:class:`threadscope.storage.LoopState`); the
only values brought to the driver are counts.

Weak components use the alternating large-star / small-star rounds of Kiveris et al.
("Connected Components in MapReduce and Beyond", 2014): O(log^2 n) rounds, no vertex
gathers its component, and the fixpoint is a star around each component's smallest id.

Strong components repeat two fixpoints over the vertices not yet labelled: forward
colouring (each vertex takes the smallest id that reaches it), then backward confirmation
from each colour's root along edges inside the colour. Confirmed vertices form the root's
strong component, whose smallest id is the root.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadscope.storage import LoopState


def _endpoints(edges: DataFrame, groups: list[str]) -> DataFrame:
    return (
        edges.select(*groups, F.col("src").alias("id"))
        .union(edges.select(*groups, F.col("dst").alias("id")))
        .distinct()
    )


def connected_components(
    edges: DataFrame,
    vertices: DataFrame | None = None,
    group_cols: list[str] | None = None,
) -> DataFrame:
    """(group..., id, component): component is the smallest id of the weak component.

    ``edges`` has (group..., src, dst); direction, parallel edges and self-loops do not
    matter. ``vertices`` (group..., id) adds isolated vertices; it defaults to endpoints.

    Both steps of a round mark the edges they re-link, and the marks are counted while the
    round's checkpoint is written: a round without marks is the fixpoint.
    """
    g = list(group_cols or [])
    if vertices is None:
        vertices = _endpoints(edges, g)
    loop = LoopState()
    # Undirected simple edges stored once as (hi, lo) with hi > lo.
    star, moved = loop.keep(
        edges.where(F.col("src") != F.col("dst"))
        .select(*g, F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo"))
        .distinct()
    )
    while moved:
        # Large star: every neighbour above x is re-linked to the smallest of x's closed
        # neighbourhood.
        both = star.select(*g, F.col("hi").alias("x"), F.col("lo").alias("y")).union(
            star.select(*g, F.col("lo").alias("x"), F.col("hi").alias("y"))
        )
        low = both.groupBy(*g, "x").agg(F.min("y").alias("m"))
        large = (
            both.join(low, g + ["x"])
            .where(F.col("y") > F.col("x"))
            .groupBy(*g, F.col("y").alias("hi"), F.least("x", "m").alias("lo"))
            .agg(F.max(F.col("m") < F.col("x")).alias("moved"))
        )
        # Small star: x and its lower neighbours are all linked to the smallest of them.
        low2 = large.groupBy(*g, "hi").agg(F.min("lo").alias("m"), F.max("moved").alias("moved"))
        small = (
            large.drop("moved").join(low2.drop("moved"), g + ["hi"])
            .where(F.col("lo") != F.col("m"))
            .select(*g, F.col("lo").alias("hi"), F.col("m").alias("lo"), F.lit(True).alias("moved"))
            .union(low2.select(*g, "hi", F.col("m").alias("lo"), "moved"))
            .groupBy(*g, "hi", "lo")
            .agg(F.max("moved").alias("moved"))
        )
        small, moved = loop.keep(small, count_where=F.col("moved"))
        star = small.drop("moved")
    labels = star.select(*g, F.col("hi").alias("id"), F.col("lo").alias("component"))
    return vertices.select(*g, "id").distinct().join(labels, g + ["id"], "left").select(
        *g, "id", F.coalesce("component", "id").alias("component")
    )


@dataclass(frozen=True)
class StrongComponents:
    """Labels (group..., id, component) and whether every vertex was labelled."""

    labels: DataFrame
    converged: bool
    rounds: int


def _trim(live: DataFrame, remaining: DataFrame, g: list[str], loop: LoopState, passes: int = 2):
    """Remove vertices without an in-arc or an out-arc inside ``remaining``: each is a strong
    component of its own. Trimming only saves propagation rounds, so it stops after a few
    passes. Returns (remaining, live arcs, removed labels)."""
    removed = []
    before = remaining.count()
    for _ in range(passes):
        has_in = live.select(*g, F.col("dst").alias("id"))
        has_out = live.select(*g, F.col("src").alias("id"))
        keep = remaining.join(has_in, g + ["id"], "left_semi").join(has_out, g + ["id"], "left_semi")
        keep, n_keep = loop.keep(keep)
        gone = remaining.join(keep, g + ["id"], "left_anti")
        if n_keep == before:
            return remaining, live, removed
        before = n_keep
        gone, _ = loop.keep(gone.select(*g, "id", F.col("id").alias("component")))
        removed.append(gone)
        remaining = keep
        live, _ = loop.keep(
            live.join(keep.withColumnRenamed("id", "src"), g + ["src"], "left_semi")
            .join(keep.withColumnRenamed("id", "dst"), g + ["dst"], "left_semi")
        )
    return remaining, live, removed


def strong_components(
    edges: DataFrame,
    vertices: DataFrame | None = None,
    group_cols: list[str] | None = None,
    max_rounds: int | None = None,
) -> StrongComponents:
    """Strongly connected components labelled by their smallest id.

    Trims, colours forward, confirms backward and repeats until every vertex is labelled.
    With ``max_rounds`` the job stops after that many propagation rounds; ``converged`` is
    then False and ``labels`` holds only the vertices already confirmed.
    """
    g = list(group_cols or [])
    if vertices is None:
        vertices = _endpoints(edges, g)
    loop = LoopState()
    arcs, _ = loop.keep(edges.where(F.col("src") != F.col("dst")).select(*g, "src", "dst").distinct())
    remaining, n_remaining = loop.keep(vertices.select(*g, "id").distinct())
    found: list[DataFrame] = []
    rounds = 0
    live = arcs
    while n_remaining > 0:
        remaining, live, trimmed = _trim(live, remaining, g, loop)
        found.extend(trimmed)
        if remaining.isEmpty():
            break
        # Forward: colour = smallest id reaching the vertex. One state table per round;
        # only vertices whose colour fell in the last round ("fresh") send.
        state, _ = loop.keep(remaining.select(*g, "id", F.col("id").alias("colour"), F.lit(True).alias("fresh")))
        while True:
            rounds += 1
            if max_rounds is not None and rounds > max_rounds:
                return _finish(found, vertices, g, False, rounds)
            offers = (
                live.join(
                    state.where("fresh").select(*g, F.col("id").alias("src"), F.col("colour").alias("c")),
                    g + ["src"],
                )
                .groupBy(*g, F.col("dst").alias("id"))
                .agg(F.min("c").alias("c"))
            )
            state, n_fresh = loop.keep(
                state.join(offers, g + ["id"], "left").select(
                    *g,
                    "id",
                    F.least("colour", F.coalesce("c", "colour")).alias("colour"),
                    F.coalesce(F.col("c") < F.col("colour"), F.lit(False)).alias("fresh"),
                ),
                count_where=F.col("fresh"),
            )
            if n_fresh == 0:
                break
        colour = state.select(*g, "id", "colour")
        # Backward: from each root, walk arcs backwards inside its colour.
        inside, _ = loop.keep(
            live.join(colour.select(*g, F.col("id").alias("src"), F.col("colour").alias("cs")), g + ["src"])
            .join(colour.select(*g, F.col("id").alias("dst"), F.col("colour").alias("cd")), g + ["dst"])
            .where(F.col("cs") == F.col("cd"))
            .select(*g, "src", "dst")
        )
        root = F.col("id") == F.col("colour")
        state, _ = loop.keep(colour.select(*g, "id", "colour", root.alias("marked"), root.alias("fresh")))
        while True:
            rounds += 1
            if max_rounds is not None and rounds > max_rounds:
                return _finish(found, vertices, g, False, rounds)
            reached = (
                inside.join(state.where("fresh").select(*g, F.col("id").alias("dst")), g + ["dst"], "left_semi")
                .select(*g, F.col("src").alias("id"), F.lit(True).alias("hit"))
                .distinct()
            )
            state, n_fresh = loop.keep(
                state.join(reached, g + ["id"], "left").select(
                    *g,
                    "id",
                    "colour",
                    (F.col("marked") | F.coalesce("hit", F.lit(False))).alias("marked"),
                    (~F.col("marked") & F.coalesce("hit", F.lit(False))).alias("fresh"),
                ),
                count_where=F.col("fresh"),
            )
            if n_fresh == 0:
                break
        marked = state.where("marked")
        done, _ = loop.keep(marked.select(*g, "id", F.col("colour").alias("component")))
        found.append(done)
        remaining, n_remaining = loop.keep(remaining.join(done.select(*g, "id"), g + ["id"], "left_anti"))
        live, _ = loop.keep(
            live.join(remaining.withColumnRenamed("id", "src"), g + ["src"], "left_semi")
            .join(remaining.withColumnRenamed("id", "dst"), g + ["dst"], "left_semi")
        )
    return _finish(found, vertices, g, True, rounds)


def _finish(
    found: list[DataFrame], vertices: DataFrame, g: list[str], converged: bool, rounds: int
) -> StrongComponents:
    labels = vertices.select(*g, "id", F.col("id").alias("component")).limit(0)
    for part in found:
        labels = labels.union(part)
    return StrongComponents(labels, converged, rounds)
