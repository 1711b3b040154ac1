"""Jobs over the stored edge-list graph (``edge_lines``) and its vertex table (``graph_vertices``).

The graph: edges are the valid lines of the edge list, parallel edges and self-loops kept;
vertices are the ids with a version-1 row of ``graph_vertices`` plus every edge endpoint,
with the version-1 ``name`` and ``role`` as attributes (null without a row).
"""

from __future__ import annotations

import logging
import sys

from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadscope.operators.components import connected_components as _cc
from threadscope.operators.components import strong_components as _scc
from threadscope.operators.graph import Graph, vertex_diff as _vertex_diff
from threadscope.operators.pagerank import pagerank
from threadscope.operators.triangles import triangle_count as _triangles
from threadscope.sources.edge_list import parse_edge_lines
from threadscope.sources.tables import read_table

# Functions of this module run inside Python workers; they travel by value, so executors
# do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

log = logging.getLogger(__name__)

# --- loading ------------------------------------------------------------------------------


def edges_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges (src, dst) of the valid lines of the stored edge list."""
    return parse_edge_lines(read_table(spark, tables_dir, "edge_lines")).edges


def vertex_version(spark: SparkSession, tables_dir: str, version: int) -> DataFrame:
    """(id, name, role) of one version of the vertex table."""
    return (
        read_table(spark, tables_dir, "graph_vertices")
        .where(F.col("version") == version)
        .select("id", F.col("attr.name").alias("name"), F.col("attr.role").alias("role"))
    )


def load_graph(spark: SparkSession, tables_dir: str) -> Graph:
    """The edge-list graph with version-1 names and roles as vertex attributes."""
    return Graph.from_edges(edges_of(spark, tables_dir), vertex_version(spark, tables_dir, 1))


EDGES_CTE = r"""
t AS (SELECT regexp_replace(line, '^\s+|\s+$', '', 'g') AS t FROM edge_lines),
f AS (SELECT string_split_regex(t, '[ \t]+') AS f FROM t WHERE t <> '' AND NOT starts_with(t, '#')),
edges AS (
  SELECT try_cast(f[1] AS BIGINT) AS src, try_cast(f[2] AS BIGINT) AS dst FROM f
  WHERE len(f) = 2 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND regexp_full_match(f[2], '[+-]?[0-9]+')
    AND try_cast(f[1] AS BIGINT) IS NOT NULL AND try_cast(f[2] AS BIGINT) IS NOT NULL
),
v1 AS (SELECT id, attr.name AS name, attr.role AS role FROM graph_vertices WHERE version = 1),
v2 AS (SELECT id, attr.name AS name, attr.role AS role FROM graph_vertices WHERE version = 2),
verts AS (SELECT id FROM v1 UNION SELECT src FROM edges UNION SELECT dst FROM edges)"""

# --- parse_edge_list ------------------------------------------------------------------------

PARSE_EDGE_LIST_SQL = f"WITH {EDGES_CTE} SELECT src, dst FROM edges"


def parse_edge_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges of the valid lines; comment, blank and malformed lines are skipped and counted."""
    parsed = parse_edge_lines(read_table(spark, tables_dir, "edge_lines"))
    counts = {r.kind: r.lines for r in parsed.report.collect()}  # at most four kinds
    log.info("edge list lines by kind: %s", counts)
    return parsed.edges


def edge_list_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per kind ('edge', 'comment', 'blank', 'malformed') of the edge list."""
    return parse_edge_lines(read_table(spark, tables_dir, "edge_lines")).report


# --- graph_size, degrees ------------------------------------------------------------------------

GRAPH_SIZE_SQL = f"WITH {EDGES_CTE} SELECT (SELECT count(*) FROM verts) AS vertices, (SELECT count(*) FROM edges) AS edges"
IN_DEGREES_SQL = f"WITH {EDGES_CTE} SELECT dst AS id, count(*) AS in_degree FROM edges GROUP BY 1"
OUT_DEGREES_SQL = f"WITH {EDGES_CTE} SELECT src AS id, count(*) AS out_degree FROM edges GROUP BY 1"
DEGREES_SQL = f"""WITH {EDGES_CTE}
SELECT id, count(*) AS degree FROM (SELECT src AS id FROM edges UNION ALL SELECT dst FROM edges) GROUP BY 1"""


def graph_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbers of graph vertices and edges."""
    return load_graph(spark, tables_dir).size()


def in_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming edges per vertex that has any."""
    return Graph.from_edges(edges_of(spark, tables_dir)).in_degrees()


def out_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outgoing edges per vertex that has any."""
    return Graph.from_edges(edges_of(spark, tables_dir)).out_degrees()


def degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming plus outgoing edges per vertex that has any (a self-loop counts twice)."""
    return Graph.from_edges(edges_of(spark, tables_dir)).degrees()


# --- triplets, reverse, subgraph, filters --------------------------------------------------------

EDGE_TRIPLETS_SQL = f"""WITH {EDGES_CTE}
SELECT e.src, e.dst, a.name AS src_name, a.role AS src_role, b.name AS dst_name, b.role AS dst_role
FROM edges e LEFT JOIN v1 a ON a.id = e.src LEFT JOIN v1 b ON b.id = e.dst"""


def edge_triplets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each edge with the version-1 name and role of both endpoints."""
    t = load_graph(spark, tables_dir).triplets()
    return t.select(
        "src", "dst",
        F.col("src_attr.name").alias("src_name"), F.col("src_attr.role").alias("src_role"),
        F.col("dst_attr.name").alias("dst_name"), F.col("dst_attr.role").alias("dst_role"),
    )


REVERSE_EDGES_SQL = f"WITH {EDGES_CTE} SELECT dst AS src, src AS dst FROM edges"


def reverse_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every edge with its direction flipped."""
    return Graph.from_edges(edges_of(spark, tables_dir)).reverse().edges.select("src", "dst")


SUBGRAPH_SQL = f"""WITH {EDGES_CTE}, kept AS (SELECT id FROM v1 WHERE role IN ('member', 'mod'))
SELECT src, dst FROM edges WHERE src IN (SELECT id FROM kept) AND dst IN (SELECT id FROM kept)"""


def subgraph_of_roles(spark: SparkSession, tables_dir: str, roles: tuple[str, ...] = ("member", "mod")) -> Graph:
    """The subgraph of vertices whose version-1 role is in ``roles``, with their edges."""
    return load_graph(spark, tables_dir).subgraph(vpred=F.col("role").isin(list(roles)))


def subgraph(spark: SparkSession, tables_dir: str, roles: tuple[str, ...] = ("member", "mod")) -> DataFrame:
    """Edges between two vertices whose role is in ``roles`` (the kept vertices are
    available from :func:`subgraph_of_roles`)."""
    return subgraph_of_roles(spark, tables_dir, roles).edges.select("src", "dst")


FILTER_VERTICES_SQL = "SELECT id, attr.name AS name, attr.role AS role FROM graph_vertices WHERE version = 1 AND attr.role = 'mod'"


def filter_vertices(spark: SparkSession, tables_dir: str, role: str = "mod") -> DataFrame:
    """Version-1 vertices whose role equals ``role`` exactly."""
    g = Graph(vertex_version(spark, tables_dir, 1), edges_of(spark, tables_dir))
    return g.filter_vertices(F.col("role") == F.lit(role)).select("id", "name", "role")


GROUP_PARALLEL_EDGES_SQL = f"WITH {EDGES_CTE} SELECT src, dst, count(*) AS edges FROM edges GROUP BY 1, 2"


def group_parallel_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per ordered vertex pair with its number of edges."""
    return Graph.from_edges(edges_of(spark, tables_dir)).group_edges().edges.select("src", "dst", "edges")


# --- vertex joins ---------------------------------------------------------------------------------

JOIN_VERTICES_SQL = f"""WITH {EDGES_CTE}
SELECT v.id, CASE WHEN v2.id IS NOT NULL THEN v2.name ELSE v1.name END AS name,
       CASE WHEN v2.id IS NOT NULL THEN v2.role ELSE v1.role END AS role
FROM verts v LEFT JOIN v1 ON v1.id = v.id LEFT JOIN v2 ON v2.id = v.id"""


def join_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Graph vertices updated from their version-2 row where one exists."""
    g = load_graph(spark, tables_dir).join_vertices(vertex_version(spark, tables_dir, 2))
    return g.vertices.select("id", "name", "role")


OUTER_JOIN_VERTICES_SQL = f"""WITH {EDGES_CTE}, od AS (SELECT src AS id, count(*) AS out_degree FROM edges GROUP BY 1)
SELECT v.id, v1.name, v1.role, od.out_degree FROM verts v LEFT JOIN v1 ON v1.id = v.id LEFT JOIN od ON od.id = v.id"""


def outer_join_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every graph vertex with its attributes and out-degree (null without out-edges)."""
    g = load_graph(spark, tables_dir)
    return g.outer_join_vertices(g.out_degrees()).vertices.select("id", "name", "role", "out_degree")


VERTEX_INNER_JOIN_SQL = """
WITH v1 AS (SELECT id, attr.name AS name, attr.role AS role FROM graph_vertices WHERE version = 1),
v2 AS (SELECT id, attr.name AS name, attr.role AS role FROM graph_vertices WHERE version = 2)
SELECT v1.id, v1.name AS left_name, v1.role AS left_role, v2.name AS right_name, v2.role AS right_role
FROM v1 JOIN v2 ON v1.id = v2.id"""

VERTEX_LEFT_JOIN_SQL = VERTEX_INNER_JOIN_SQL.replace("FROM v1 JOIN v2", "FROM v1 LEFT JOIN v2")


def _vertex_join(spark: SparkSession, tables_dir: str, how: str) -> DataFrame:
    left = vertex_version(spark, tables_dir, 1).select(
        "id", F.col("name").alias("left_name"), F.col("role").alias("left_role")
    )
    right = vertex_version(spark, tables_dir, 2).select(
        "id", F.col("name").alias("right_name"), F.col("role").alias("right_role")
    )
    return left.join(right, "id", how)


def vertex_inner_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Version-1 and version-2 attributes of ids present in both."""
    return _vertex_join(spark, tables_dir, "inner")


def vertex_left_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version-1 vertex with its version-2 attributes, or nulls."""
    return _vertex_join(spark, tables_dir, "left")


VERTEX_DIFF_SQL = """
WITH v1 AS (SELECT id, attr.name AS name, attr.role AS role FROM graph_vertices WHERE version = 1),
v2 AS (SELECT id, attr.name AS name, attr.role AS role FROM graph_vertices WHERE version = 2)
SELECT v2.id, v2.name, v2.role FROM v2 JOIN v1 ON v1.id = v2.id
WHERE v1.name IS DISTINCT FROM v2.name OR v1.role IS DISTINCT FROM v2.role"""


def vertex_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertices in both versions whose attributes changed, with the version-2 values."""
    return _vertex_diff(vertex_version(spark, tables_dir, 1), vertex_version(spark, tables_dir, 2))


# --- edge joins -------------------------------------------------------------------------------------

EDGE_INNER_JOIN_SQL = f"""WITH {EDGES_CTE}, g AS (SELECT src, dst, count(*) AS n FROM edges GROUP BY 1, 2)
SELECT a.src, a.dst, a.n AS forward, b.n AS backward FROM g a JOIN g b ON b.src = a.dst AND b.dst = a.src"""

EDGE_LEFT_JOIN_SQL = EDGE_INNER_JOIN_SQL.replace("FROM g a JOIN g b", "FROM g a LEFT JOIN g b")


def _edge_join(spark: SparkSession, tables_dir: str, how: str) -> DataFrame:
    g = Graph.from_edges(edges_of(spark, tables_dir))
    fwd = g.group_edges(F.count(F.lit(1)).alias("forward")).edges
    back = g.reverse().group_edges(F.count(F.lit(1)).alias("backward")).edges
    return fwd.join(back, ["src", "dst"], how).select("src", "dst", "forward", "backward")


def edge_inner_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertex pairs linked in both directions, with the edge counts each way."""
    return _edge_join(spark, tables_dir, "inner")


def edge_left_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ordered vertex pair with its forward count and its backward count or null."""
    return _edge_join(spark, tables_dir, "left")


# --- neighbourhoods ------------------------------------------------------------------------------------

NEIGHBOR_IDS_SQL = f"""WITH {EDGES_CTE}, m AS (SELECT dst AS id, src AS n FROM edges UNION ALL SELECT src, dst FROM edges)
SELECT v.id, coalesce(list_sort(list(m.n) FILTER (WHERE m.n IS NOT NULL)), []::BIGINT[]) AS neighbors
FROM verts v LEFT JOIN m ON m.id = v.id GROUP BY v.id"""


def neighbor_ids(spark: SparkSession, tables_dir: str, direction: str = "either") -> DataFrame:
    """Sorted neighbour ids of every graph vertex in one direction."""
    return load_graph(spark, tables_dir).neighbor_ids(direction)


def neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vertex's out-neighbours with their version-1 name and role, sorted by id."""
    return load_graph(spark, tables_dir).neighbors()


def aggregate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vertex: number of moderators among the vertices replying to it, and how many
    messages arrived (each edge from a 'mod' sends 1, any other sender 0)."""
    g = load_graph(spark, tables_dir)
    msgs = g.aggregate_messages(
        merge=lambda m: F.struct(F.sum(m).alias("mods"), F.count(m).alias("messages")),
        to_dst=lambda: F.when(F.col("src_attr.role") == "mod", F.lit(1)).otherwise(F.lit(0)),
    )
    return msgs.select("id", F.col("msg.mods").alias("mods"), F.col("msg.messages").alias("messages"))


# --- user maps ----------------------------------------------------------------------------------------------


def map_vertex_attrs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Example vertex map: names lower-cased, missing roles filled with 'none'."""
    g = Graph(vertex_version(spark, tables_dir, 1), edges_of(spark, tables_dir))
    mapped = g.map_vertices(
        lambda v: {"name": F.lower(v["name"]), "role": F.coalesce(v["role"], F.lit("none"))}
    )
    return mapped.vertices.select("id", "name", "role")


def map_edge_attrs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Example edge map: each edge gets a weight (1.0, or 0.5 for self-loops)."""
    g = Graph.from_edges(edges_of(spark, tables_dir))
    mapped = g.map_edges(
        lambda e: {"weight": F.when(e["src"] == e["dst"], F.lit(0.5)).otherwise(F.lit(1.0))}
    )
    return mapped.edges.select("src", "dst", "weight")


def map_triplet_attrs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Example triplet map: the edge is labelled 'src_role->dst_role' ('?' for unknown)."""
    g = load_graph(spark, tables_dir)
    mapped = g.map_triplets(
        lambda: F.concat_ws(
            "->",
            F.coalesce(F.col("src_attr.role"), F.lit("?")),
            F.coalesce(F.col("dst_attr.role"), F.lit("?")),
        ),
        name="label",
    )
    return mapped.edges


_NAME_STATS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name_length", T.IntegerType()),
        T.StructField("is_mod", T.BooleanType()),
    ]
)


def _name_stats(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        yield pd.DataFrame(
            {
                "id": b["id"].astype("int64"),
                "name_length": b["name"].str.len().astype("Int32"),
                "is_mod": (b["role"] == "mod").astype("boolean"),
            }
        )


def map_vertex_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Example batch function over vertex rows: name length and a moderator flag."""
    g = Graph(vertex_version(spark, tables_dir, 1), edges_of(spark, tables_dir))
    return g.map_vertex_batches(_name_stats, _NAME_STATS)


_EDGE_SPAN = T.StructType(
    [
        T.StructField("src", T.LongType()),
        T.StructField("dst", T.LongType()),
        T.StructField("span", T.LongType()),
        T.StructField("self_loop", T.BooleanType()),
    ]
)


def _edge_span(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        yield pd.DataFrame(
            {
                "src": b["src"],
                "dst": b["dst"],
                "span": (b["dst"] - b["src"]).abs(),
                "self_loop": b["src"] == b["dst"],
            }
        )


def map_edge_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Example batch function over edge rows: id distance and a self-loop flag."""
    return Graph.from_edges(edges_of(spark, tables_dir)).map_edge_batches(_edge_span, _EDGE_SPAN)


def graph_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Example transform of both tables: drop self-loops and keep only named vertices; the
    result is the transformed edge table joined to endpoint names."""
    g = load_graph(spark, tables_dir).apply(
        vertex_fn=lambda v: v.where(F.col("name").isNotNull()),
        edge_fn=lambda e: e.where(F.col("src") != F.col("dst")),
    )
    t = g.triplets()
    return t.select("src", "dst", F.col("src_attr.name").alias("src_name"), F.col("dst_attr.name").alias("dst_name"))


# --- algorithms ------------------------------------------------------------------------------------------------

CONNECTED_COMPONENTS_SQL = f"""WITH RECURSIVE {EDGES_CTE},
und AS (SELECT src AS a, dst AS b FROM edges UNION SELECT dst, src FROM edges),
cc(id, comp) AS (SELECT id, id FROM verts UNION SELECT u.b, cc.comp FROM cc JOIN und u ON u.a = cc.id)
SELECT id, min(comp) AS component FROM cc GROUP BY id"""


def connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest id of each vertex's weakly connected component."""
    g = load_graph(spark, tables_dir)
    return _cc(g.edges, g.vertices.select("id"))


STRONG_COMPONENTS_SQL = f"""WITH RECURSIVE {EDGES_CTE},
reach(a, b) AS (SELECT id, id FROM verts UNION SELECT r.a, e.dst FROM reach r JOIN edges e ON e.src = r.b)
SELECT r.b AS id, min(r.a) AS component FROM reach r JOIN reach s ON s.a = r.b AND s.b = r.a GROUP BY r.b"""


def strong_components(spark: SparkSession, tables_dir: str, max_rounds: int | None = None) -> DataFrame:
    """Strong components labelled by their smallest id; fails rather than return partial labels."""
    g = load_graph(spark, tables_dir)
    result = _scc(g.edges, g.vertices.select("id"), max_rounds=max_rounds)
    log.info("strong components converged: %s after %d distributed rounds", result.converged, result.rounds)
    if not result.converged:
        raise RuntimeError(f"strong components did not converge in {result.rounds} rounds")
    return result.labels


TRIANGLE_COUNT_SQL = f"""WITH {EDGES_CTE},
s AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM edges WHERE src <> dst),
tri AS (SELECT x.a, x.b, y.b AS c FROM s x JOIN s y ON y.a = x.b JOIN s z ON z.a = x.a AND z.b = y.b),
per AS (SELECT id, count(*) AS n FROM (SELECT a AS id FROM tri UNION ALL SELECT b FROM tri UNION ALL SELECT c FROM tri) GROUP BY 1)
SELECT v.id, coalesce(per.n, 0)::BIGINT AS triangles FROM verts v LEFT JOIN per ON per.id = v.id"""


def triangle_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triangles through each graph vertex, direction ignored."""
    g = load_graph(spark, tables_dir)
    return _triangles(g.edges, g.vertices.select("id"))


def _edge_list_pagerank_sql(rounds: int = 10) -> str:
    ctes = [
        EDGES_CTE,
        "od AS (SELECT src, count(*)::DOUBLE AS n FROM edges GROUP BY 1)",
        "sh AS (SELECT e.src, e.dst, 1.0 / od.n AS share FROM edges e JOIN od USING (src))",
    ]
    for name, start in (("a", "0.15"), ("b", "1.0")):
        ctes.append(f"{name}0 AS MATERIALIZED (SELECT id, {start}::DOUBLE AS rank FROM verts)")
        for i in range(1, rounds + 1):
            ctes.append(
                f"{name}{i} AS MATERIALIZED (SELECT v.id, 0.15 + 0.85 * coalesce(s.x, 0) AS rank FROM verts v "
                f"LEFT JOIN (SELECT sh.dst, sum(r.rank * sh.share) AS x FROM sh JOIN {name}{i - 1} r ON r.id = sh.src "
                f"GROUP BY 1) s ON s.dst = v.id)"
            )
    return (
        "WITH " + ", ".join(ctes) + f"""
SELECT a.id, a.rank, b.rank * (SELECT count(*) FROM verts) / (SELECT sum(rank) FROM b{rounds}) AS rank_normalised
FROM a{rounds} a JOIN b{rounds} b USING (id)"""
    )


EDGE_LIST_PAGERANK_SQL = _edge_list_pagerank_sql()


def edge_list_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten rounds of PageRank in the unnormalised and the normalised mode, side by side."""
    g = load_graph(spark, tables_dir)
    verts = g.vertices.select("id")
    plain = pagerank(g.edges, verts, mode="default")
    norm = pagerank(g.edges, verts, mode="normalised").withColumnRenamed("rank", "rank_normalised")
    return plain.join(norm, "id").select("id", "rank", "rank_normalised")
