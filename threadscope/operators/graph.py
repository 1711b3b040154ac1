"""Property graphs as a pair of DataFrames, with the classic graph operators.

``vertices`` has an ``id`` column plus any attribute columns; ``edges`` has ``src`` and
``dst`` plus any attribute columns. Parallel edges and self-loops are allowed. User
functions are ``Column`` expressions (or functions returning them), so they run inside
the JVM; batch functions run on Arrow batches through ``mapInPandas``.

Degrees omit vertices without such edges; a self-loop adds one to in- and out-degree and
two to the total degree.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Graph:
    """A directed multigraph: ``vertices(id, ...)`` and ``edges(src, dst, ...)``."""

    vertices: DataFrame
    edges: DataFrame

    # --- building -----------------------------------------------------------------------

    @staticmethod
    def from_edges(edges: DataFrame, vertices: DataFrame | None = None, default: dict | None = None) -> "Graph":
        """A graph whose vertex set is ``vertices`` plus every edge endpoint.

        Endpoints without a vertex row get ``default`` attribute values (null otherwise);
        one row per id is kept.
        """
        ends = (
            edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct()
        )
        if vertices is None:
            return Graph(ends, edges)
        attrs = [c for c in vertices.columns if c != "id"]
        full = ends.union(vertices.select("id")).distinct().join(vertices, "id", "left")
        if default:
            full = full.select(
                "id",
                *[
                    F.coalesce(F.col(c), F.lit(default[c])).alias(c) if c in default else F.col(c)
                    for c in attrs
                ],
            )
        return Graph(full, edges)

    # --- sizes and degrees ----------------------------------------------------------------

    def size(self) -> DataFrame:
        """One row: (vertices, edges) counts, as two scalar subqueries of one query."""
        nv = self.vertices.select("id").distinct().agg(F.count(F.lit(1))).scalar()
        ne = self.edges.agg(F.count(F.lit(1))).scalar()
        return self.edges.sparkSession.range(1).select(
            nv.cast("bigint").alias("vertices"), ne.cast("bigint").alias("edges")
        )

    def in_degrees(self) -> DataFrame:
        """(id, in_degree) for every vertex with an incoming edge."""
        return self.edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))

    def out_degrees(self) -> DataFrame:
        """(id, out_degree) for every vertex with an outgoing edge."""
        return self.edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))

    def degrees(self) -> DataFrame:
        """(id, degree): in plus out, a self-loop counting twice."""
        ends = self.edges.select(F.explode(F.array("src", "dst")).alias("id"))
        return ends.groupBy("id").agg(F.count(F.lit(1)).alias("degree"))

    def preview_vertices(self, n: int = 20) -> DataFrame:
        """The first ``n`` vertices by id."""
        return self.vertices.orderBy("id").limit(n)

    def preview_edges(self, n: int = 20) -> DataFrame:
        """The first ``n`` edges by (src, dst)."""
        return self.edges.orderBy("src", "dst").limit(n)

    # --- triplets and maps ---------------------------------------------------------------------

    def triplets(self) -> DataFrame:
        """Each edge with ``src_attr``, ``edge`` and ``dst_attr`` structs (missing vertex: null)."""
        attrs = [c for c in self.vertices.columns if c != "id"]
        edge_attrs = [c for c in self.edges.columns if c not in ("src", "dst")]
        v = self.vertices.select("id", F.struct(*attrs).alias("_a"))
        e = self.edges.select("src", "dst", F.struct(*edge_attrs).alias("edge") if edge_attrs else F.lit(None).alias("edge"))
        return (
            e.join(v.select(F.col("id").alias("src"), F.col("_a").alias("src_attr")), "src", "left")
            .join(v.select(F.col("id").alias("dst"), F.col("_a").alias("dst_attr")), "dst", "left")
            .select("src", "dst", "src_attr", "edge", "dst_attr")
        )

    def map_vertices(self, f: Callable[[DataFrame], dict[str, Column]]) -> "Graph":
        """Rewrite vertex attributes: ``f`` maps the vertex table to {column: expression}."""
        return Graph(self.vertices.withColumns(f(self.vertices)), self.edges)

    def map_edges(self, f: Callable[[DataFrame], dict[str, Column]]) -> "Graph":
        """Rewrite edge attributes; endpoints stay as they are."""
        return Graph(self.vertices, self.edges.withColumns(f(self.edges)))

    def map_triplets(self, f: Callable[[], Column], name: str = "attr") -> "Graph":
        """New edge attribute ``name`` from each triplet (``src_attr``, ``edge``, ``dst_attr``)."""
        t = self.triplets()
        return Graph(self.vertices, t.select("src", "dst", f().alias(name)))

    def reverse(self) -> "Graph":
        """The same graph with every edge flipped."""
        return Graph(
            self.vertices,
            self.edges.select(
                F.col("dst").alias("src"),
                F.col("src").alias("dst"),
                *[c for c in self.edges.columns if c not in ("src", "dst")],
            ),
        )

    # --- filters ------------------------------------------------------------------------------

    def subgraph(self, vpred: Column | None = None, epred: Column | None = None) -> "Graph":
        """Vertices passing ``vpred``, and edges passing ``epred`` between two kept vertices."""
        kept = self.vertices if vpred is None else self.vertices.where(vpred)
        e = self.edges if epred is None else self.edges.where(epred)
        ids = kept.select("id")
        e = e.join(ids.withColumnRenamed("id", "src"), "src", "left_semi").join(
            ids.withColumnRenamed("id", "dst"), "dst", "left_semi"
        )
        return Graph(kept, e.select(*self.edges.columns))

    def filter_vertices(self, pred: Column) -> DataFrame:
        """Vertices satisfying ``pred``."""
        return self.vertices.where(pred)

    def group_edges(self, *aggs: Column) -> "Graph":
        """Merge parallel edges; default attribute is their number, ``edges``."""
        aggs = aggs or (F.count(F.lit(1)).alias("edges"),)
        return Graph(self.vertices, self.edges.groupBy("src", "dst").agg(*aggs))

    # --- joins ------------------------------------------------------------------------------------

    def join_vertices(self, other: DataFrame) -> "Graph":
        """Vertices with a row in ``other`` (same attribute columns) take its values."""
        attrs = [c for c in self.vertices.columns if c != "id"]
        o = other.select("id", *[F.col(c).alias("_o_" + c) for c in attrs], F.lit(True).alias("_hit"))
        joined = self.vertices.join(o, "id", "left")
        return Graph(
            joined.select(
                "id", *[F.when(F.col("_hit"), F.col("_o_" + c)).otherwise(F.col(c)).alias(c) for c in attrs]
            ),
            self.edges,
        )

    def outer_join_vertices(self, other: DataFrame) -> "Graph":
        """Every vertex gets ``other``'s columns, null where ``other`` has no row."""
        return Graph(self.vertices.join(other, "id", "left"), self.edges)

    # --- neighbourhoods and messages ---------------------------------------------------------------

    def neighbor_ids(self, direction: str = "either") -> DataFrame:
        """(id, neighbors) for every vertex; sorted ids with repeats, empty when none."""
        parts = []
        if direction in ("in", "either"):
            parts.append(self.edges.select(F.col("dst").alias("id"), F.col("src").alias("n")))
        if direction in ("out", "either"):
            parts.append(self.edges.select(F.col("src").alias("id"), F.col("dst").alias("n")))
        if not parts:
            raise ValueError("direction must be 'in', 'out' or 'either'")
        msgs = parts[0] if len(parts) == 1 else parts[0].union(parts[1])
        lists = msgs.groupBy("id").agg(F.sort_array(F.collect_list("n")).alias("neighbors"))
        return self.vertices.select("id").join(lists, "id", "left").select(
            "id", F.coalesce("neighbors", F.array().cast(T.ArrayType(T.LongType()))).alias("neighbors")
        )

    def neighbors(self) -> DataFrame:
        """(id, neighbors): out-neighbours as structs (id, attributes...), sorted by id."""
        attrs = [c for c in self.vertices.columns if c != "id"]
        nb = self.edges.select("src", "dst").join(
            self.vertices.select(F.col("id").alias("dst"), *attrs), "dst", "left"
        )
        lists = nb.groupBy(F.col("src").alias("id")).agg(
            F.sort_array(F.collect_list(F.struct(F.col("dst").alias("id"), *attrs))).alias("neighbors")
        )
        schema = lists.schema["neighbors"].dataType
        return self.vertices.select("id").join(lists, "id", "left").select(
            "id", F.coalesce("neighbors", F.array().cast(schema)).alias("neighbors")
        )

    def aggregate_messages(
        self,
        merge: Callable[[Column], Column],
        to_dst: Callable[[], Column] | None = None,
        to_src: Callable[[], Column] | None = None,
    ) -> DataFrame:
        """(id, msg): messages built from triplets, sent along edges, merged per receiver.

        ``to_dst`` / ``to_src`` build a message from ``src_attr``, ``edge`` and ``dst_attr``
        (return null to send nothing); ``merge`` is an aggregate, e.g. ``F.sum``.
        """
        t = self.triplets()
        parts = []
        if to_dst is not None:
            parts.append(t.select(F.col("dst").alias("id"), to_dst().alias("msg")))
        if to_src is not None:
            parts.append(t.select(F.col("src").alias("id"), to_src().alias("msg")))
        if not parts:
            raise ValueError("give to_dst, to_src or both")
        msgs = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        return msgs.where(F.col("msg").isNotNull()).groupBy("id").agg(merge(F.col("msg")).alias("msg"))

    # --- user batches and transforms ------------------------------------------------------------------

    def map_vertex_batches(self, f: Callable[[Iterator], Iterator], schema) -> DataFrame:
        """Run ``f`` over Arrow-backed pandas batches of vertex rows (``mapInPandas``)."""
        return self.vertices.mapInPandas(f, schema)

    def map_edge_batches(self, f: Callable[[Iterator], Iterator], schema) -> DataFrame:
        """Run ``f`` over Arrow-backed pandas batches of edge rows (``mapInPandas``)."""
        return self.edges.mapInPandas(f, schema)

    def apply(
        self,
        vertex_fn: Callable[[DataFrame], DataFrame] | None = None,
        edge_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> "Graph":
        """A graph whose vertex and/or edge table went through ``DataFrame.transform``."""
        v = self.vertices.transform(vertex_fn) if vertex_fn else self.vertices
        e = self.edges.transform(edge_fn) if edge_fn else self.edges
        return Graph(v, e)


def vertex_diff(first: DataFrame, second: DataFrame) -> DataFrame:
    """Ids in both vertex sets whose attributes differ (nulls equal), with ``second``'s values."""
    attrs = [c for c in second.columns if c != "id"]
    a = first.select("id", *[F.col(c).alias("_a_" + c) for c in attrs])
    joined = second.join(a, "id")
    same = None
    for c in attrs:
        eq = F.col(c).eqNullSafe(F.col("_a_" + c))
        same = eq if same is None else (same & eq)
    return joined.where(~same).select("id", *attrs)


def propagate(
    graph: Graph,
    initial: Column,
    send: Callable[[], Column],
    merge: Callable[[Column], Column],
    update: Callable[[Column, Column], Column],
) -> DataFrame:
    """Pregel-style iteration of a vertex column ``value`` until no message is sent.

    ``initial`` is the starting value (over vertex columns); ``send`` builds the message
    to ``dst`` from ``src_attr.value``, ``edge`` and ``dst_attr.value`` (null sends
    nothing); ``update(old, msg)`` gives the new value, and a vertex whose value does not
    change stops sending. Each round is checkpointed; returns (id, value).
    """
    state = graph.vertices.select("id", initial.alias("value")).checkpoint(eager=True)
    active = state
    while True:
        g = Graph(state, graph.edges)
        t = g.triplets().join(active.select(F.col("id").alias("src")), "src", "left_semi")
        msgs = (
            t.select(F.col("dst").alias("id"), send().alias("msg"))
            .where(F.col("msg").isNotNull())
            .groupBy("id")
            .agg(merge(F.col("msg")).alias("msg"))
        )
        changed = (
            state.join(msgs, "id")
            .select("id", update(F.col("value"), F.col("msg")).alias("new"), "value")
            .where(~F.col("new").eqNullSafe(F.col("value")))
            .select("id", F.col("new").alias("value"))
            .checkpoint(eager=True)
        )
        if changed.count() == 0:
            return state
        state = (
            state.join(changed.withColumnRenamed("value", "_new"), "id", "left")
            .select("id", F.coalesce("_new", "value").alias("value"))
            .checkpoint(eager=True)
        )
        active = changed
