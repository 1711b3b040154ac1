"""Graph operators and algorithms on a hand-made graph and on random graphs."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from threadscope.operators.components import connected_components, strong_components
from threadscope.operators.graph import Graph, propagate
from threadscope.operators.pagerank import pagerank
from threadscope.operators.triangles import triangle_count

# A parallel edge, a cycle, sinks, a self-loop and three components.
GOLDEN_EDGES = [(1, 2), (1, 2), (1, 3), (2, 3), (3, 1), (3, 4), (5, 5), (6, 7)]
GOLDEN = {
    # id: in, out, degree, component, strong component, triangles, rank, rank normalised
    1: (1, 3, 4, 1, 1, 1, 0.393030, 0.881551),
    2: (2, 1, 3, 1, 1, 1, 0.371572, 0.830563),
    3: (2, 2, 4, 1, 1, 1, 0.575195, 1.295133),
    4: (1, None, 1, 1, 4, 0, 0.393030, 0.881551),
    5: (1, 1, 2, 5, 5, 0, 0.832657, 2.179476),
    6: (None, 1, 1, 6, 6, 0, 0.150000, 0.326921),
    7: (1, None, 1, 6, 7, 0, 0.277500, 0.604805),
}


@pytest.fixture(scope="module")
def golden(spark):
    return spark.createDataFrame(GOLDEN_EDGES, "src bigint, dst bigint")


def _as_dict(df, key="id", value=None):
    cols = df.columns
    value = value or cols[1]
    return {r[key]: r[value] for r in df.collect()}


def test_degrees(spark, golden):
    g = Graph.from_edges(golden)
    ins = _as_dict(g.in_degrees())
    outs = _as_dict(g.out_degrees())
    degs = _as_dict(g.degrees())
    for v, (i, o, d, *_rest) in GOLDEN.items():
        assert ins.get(v) == i
        assert outs.get(v) == o
        assert degs.get(v) == d


def test_components(spark, golden):
    cc = _as_dict(connected_components(golden))
    scc = strong_components(golden)
    assert scc.converged
    strong = _as_dict(scc.labels)
    for v, row in GOLDEN.items():
        assert cc[v] == row[3]
        assert strong[v] == row[4]


def test_triangles(spark, golden):
    tri = _as_dict(triangle_count(golden))
    for v, row in GOLDEN.items():
        assert tri[v] == row[5]


def test_pagerank_modes(spark, golden):
    plain = _as_dict(pagerank(golden, mode="default"), value="rank")
    norm = _as_dict(pagerank(golden, mode="normalised"), value="rank")
    for v, row in GOLDEN.items():
        assert plain[v] == pytest.approx(row[6], abs=1e-6)
        assert norm[v] == pytest.approx(row[7], abs=1e-6)


def test_grouped_pagerank_equals_separate_runs(spark, golden):
    two = golden.select(F.lit("a").alias("g"), "src", "dst").union(
        golden.where("src < 5").select(F.lit("b").alias("g"), "src", "dst")
    )
    both = {(r.g, r.id): r.rank for r in pagerank(two, group_cols=["g"]).collect()}
    alone = _as_dict(pagerank(golden.where("src < 5")), value="rank")
    for v, rank in alone.items():
        assert both[("b", v)] == pytest.approx(rank, abs=1e-12)


def test_weighted_pagerank_zero_weight_passes_nothing(spark):
    e = spark.createDataFrame([(1, 2, 0), (2, 1, 5), (3, 1, -4)], "src bigint, dst bigint, w bigint")
    r = _as_dict(pagerank(e, weight_col="w"), value="rank")
    # 1 and 3 send nothing (total weight 0), so 2 only keeps the reset value
    assert r[2] == pytest.approx(0.15)
    assert r[3] == pytest.approx(0.15)


# --- random graphs against plain Python ---------------------------------------------------------


def _random_graph(seed: int, n: int = 40, m: int = 80):
    rnd = random.Random(seed)
    return [(rnd.randrange(n), rnd.randrange(n)) for _ in range(m)]


def _py_components(edges, vertices):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in vertices:
        groups[find(v)].append(v)
    return {v: min(g) for g in groups.values() for v in g}


def _py_reach(edges, vertices):
    out = defaultdict(set)
    for a, b in edges:
        out[a].add(b)
    reach = {}
    for v in vertices:
        seen, stack = {v}, [v]
        while stack:
            x = stack.pop()
            for y in out[x]:
                if y not in seen:
                    seen.add(y)
                    stack.append(y)
        reach[v] = seen
    return reach


def _py_strong(edges, vertices):
    reach = _py_reach(edges, vertices)
    return {v: min(u for u in vertices if u in reach[v] and v in reach[u]) for v in vertices}


def _py_triangles(edges, vertices):
    adj = defaultdict(set)
    for a, b in edges:
        if a != b:
            adj[a].add(b)
            adj[b].add(a)
    count = {v: 0 for v in vertices}
    vs = sorted(vertices)
    for i, a in enumerate(vs):
        for b in adj[a]:
            if b > a:
                for c in adj[a] & adj[b]:
                    if c > b:
                        for x in (a, b, c):
                            count[x] += 1
    return count


def _py_pagerank(edges, vertices, rounds=10):
    out = defaultdict(int)
    for a, _ in edges:
        out[a] += 1
    r = {v: 0.15 for v in vertices}
    for _ in range(rounds):
        nxt = {v: 0.0 for v in vertices}
        for a, b in edges:
            nxt[b] += r[a] / out[a]
        r = {v: 0.15 + 0.85 * nxt[v] for v in vertices}
    return r


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_graphs_match_python(spark, seed):
    edges = _random_graph(seed)
    vertices = sorted({v for e in edges for v in e} | {100, 101})
    e = spark.createDataFrame(edges, "src bigint, dst bigint")
    v = spark.createDataFrame([(x,) for x in vertices], "id bigint")
    assert _as_dict(connected_components(e, v)) == _py_components(edges, vertices)
    scc = strong_components(e, v)
    assert scc.converged
    assert _as_dict(scc.labels) == _py_strong(edges, vertices)
    assert _as_dict(triangle_count(e, v)) == _py_triangles(edges, vertices)
    got = _as_dict(pagerank(e, v), value="rank")
    want = _py_pagerank(edges, vertices)
    assert got == pytest.approx(want, abs=1e-9)


def test_string_ids_and_groups(spark):
    e = spark.createDataFrame(
        [("x", "b", "a"), ("x", "c", "d"), ("x", "d", "c"), ("y", "b", "z")], "g string, src string, dst string"
    )
    labels = {(r.g, r.id): r.component for r in connected_components(e, group_cols=["g"]).collect()}
    assert labels == {("x", "a"): "a", ("x", "b"): "a", ("x", "c"): "c", ("x", "d"): "c", ("y", "b"): "b", ("y", "z"): "b"}


def test_strong_components_reports_a_stop(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(20)], "src bigint, dst bigint")
    result = strong_components(chain, max_rounds=3)
    assert not result.converged


# --- property-graph operators ------------------------------------------------------------------


@pytest.fixture(scope="module")
def people(spark, golden):
    v = spark.createDataFrame(
        [(1, "ann", "mod"), (2, "bob", "member"), (3, "cy", None), (8, "dee", "member")],
        "id bigint, name string, role string",
    )
    return Graph.from_edges(golden, v)


def test_vertex_set_includes_endpoints_and_isolated(people):
    ids = sorted(r.id for r in people.vertices.collect())
    assert ids == [1, 2, 3, 4, 5, 6, 7, 8]


def test_triplets_and_maps(people):
    t = people.triplets().where("src = 1 AND dst = 3").collect()
    assert len(t) == 1 and t[0].src_attr.name == "ann" and t[0].dst_attr.role is None
    mapped = people.map_triplets(lambda: F.concat_ws(">", "src_attr.name", "dst_attr.name"), "label")
    labels = sorted(r.label for r in mapped.edges.where("src = 1").collect())
    assert labels == ["ann>bob", "ann>bob", "ann>cy"]
    assert people.reverse().reverse().edges.exceptAll(people.edges).count() == 0


def test_subgraph_and_joins(spark, people):
    sub = people.subgraph(vpred=F.col("role").isin("mod", "member"))
    assert sorted((r.src, r.dst) for r in sub.edges.collect()) == [(1, 2), (1, 2)]
    newer = spark.createDataFrame([(2, "BOB", "mod")], "id bigint, name string, role string")
    joined = {r.id: (r.name, r.role) for r in people.join_vertices(newer).vertices.collect()}
    assert joined[2] == ("BOB", "mod") and joined[1] == ("ann", "mod")


def test_neighbours_and_messages(people):
    either = _as_dict(people.neighbor_ids("either"), value="neighbors")
    assert either[5] == [5, 5]
    assert either[1] == [2, 2, 3, 3]
    assert either[8] == []
    got = _as_dict(people.aggregate_messages(F.sum, to_dst=lambda: F.lit(1)), value="msg")
    assert got == {2: 2, 3: 2, 1: 1, 4: 1, 5: 1, 7: 1}


def test_propagate_reaches_fixpoint(spark):
    # smallest reachable-from id, pushed along edges until nothing changes
    e = spark.createDataFrame([(3, 2), (2, 1), (1, 0)], "src bigint, dst bigint")
    g = Graph.from_edges(e)
    out = propagate(
        g,
        initial=F.col("id"),
        send=lambda: F.col("src_attr.value"),
        merge=F.min,
        update=lambda old, msg: F.least(old, msg),
    )
    assert _as_dict(out, value="value") == {0: 0, 1: 1, 2: 2, 3: 3}
    out = propagate(
        g,
        initial=F.col("id"),
        send=lambda: F.col("src_attr.value"),
        merge=F.max,
        update=lambda old, msg: F.greatest(old, msg),
    )
    assert _as_dict(out, value="value") == {0: 3, 1: 3, 2: 3, 3: 3}


def test_encode_edges_drops_unknown_authors(spark):
    from threadscope.operators.replies import encode_edges

    edges = spark.createDataFrame([("s", "ann", "bob", 1), ("s", "ann", "[deleted]", 2)], "subreddit string, src string, dst string, ups bigint")
    ids = spark.createDataFrame([("ann", 0), ("bob", 1)], "author string, id bigint")
    assert [tuple(r) for r in encode_edges(edges, ids).collect()] == [("s", 0, 1, 1)]


def test_reply_depth_chains_cycles_and_dead_ends(spark):
    from threadscope.operators.propagate import reply_depth

    # made-up comments: a deep chain, a cycle with a tail, a missing parent, odd prefixes
    rows = [("a", "t3_x"), ("b", "t1_a"), ("c", "t1_b"), ("d", "t1_c"), ("e", "t1_d"), ("f", "t1_e"),
            ("p", "t1_q"), ("q", "t1_p"), ("r", "t1_p"),
            ("m", "t1_gone"), ("n", "t1_m"), ("o", "t7_a"), ("z", None)]
    df = spark.createDataFrame(
        [(i, "t1_" + i, parent, "t3_x") for i, parent in rows], "id string, name string, parent_id string, link_id string"
    )
    got = {r.id: (r.depth, r.top_name) for r in reply_depth(df).collect()}
    assert got == {
        "a": (0, "t1_a"), "b": (1, "t1_a"), "c": (2, "t1_a"), "d": (3, "t1_a"), "e": (4, "t1_a"), "f": (5, "t1_a"),
        "p": (None, None), "q": (None, None), "r": (None, None),
        "m": (None, None), "n": (None, None), "o": (None, None), "z": (None, None),
    }


def _py_edge(line):
    t = (line or "").strip(" \t\n\r\x0b\x0c")
    if t == "" or t.startswith("#"):
        return None
    fields = re.split(r"[ \t]+", t)
    if len(fields) != 2 or not all(re.fullmatch(r"[+-]?[0-9]+", f) for f in fields):
        return None
    a, b = (int(f) for f in fields)
    if not all(-(2**63) <= x < 2**63 for x in (a, b)):
        return None
    return (a, b)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet=" \t#-+0123456789x", max_size=24), min_size=1, max_size=40))
def test_edge_lines_parse_like_python(spark, lines):
    from threadscope.sources.edge_list import parse_edge_lines

    lines = lines + ["9223372036854775807 -9223372036854775808", "9223372036854775808 1"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = sorted((r.src, r.dst) for r in parse_edge_lines(df).edges.collect())
    want = sorted(e for e in map(_py_edge, lines) if e is not None)
    assert got == want


# --- maps, batches and neighbour lists on a small graph -------------------------------------------


@pytest.fixture(scope="module")
def trio(spark):
    vertices = spark.createDataFrame([(1, "ann"), (2, "bob"), (3, None)], "id bigint, name string")
    edges = spark.createDataFrame([(1, 2, 5), (1, 3, 7), (2, 3, 1), (1, 2, 5)], "src bigint, dst bigint, w int")
    return Graph(vertices, edges)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_neighbors_carry_attributes(trio):
    got = {r.id: [tuple(n) for n in r.neighbors] for r in trio.neighbors().collect()}
    assert got == {1: [(2, "bob"), (2, "bob"), (3, None)], 2: [(3, None)], 3: []}


def test_vertex_and_edge_maps_keep_ids(trio):
    mapped = trio.map_vertices(lambda v: {"name": F.upper("name")}).map_edges(lambda e: {"w": e["w"] * 2})
    assert _rows(mapped.vertices) == [(1, "ANN"), (2, "BOB"), (3, None)]
    assert _rows(mapped.edges) == [(1, 2, 10), (1, 2, 10), (1, 3, 14), (2, 3, 2)]


def test_batch_functions_see_every_row_once(trio):
    def ids(frames):
        for frame in frames:
            yield frame[["id"]] + 10

    def ends(frames):
        for frame in frames:
            yield frame[["dst", "w"]]

    assert _rows(trio.map_vertex_batches(ids, "id bigint")) == [(11,), (12,), (13,)]
    assert _rows(trio.map_edge_batches(ends, "dst bigint, w int")) == [(2, 5), (2, 5), (3, 1), (3, 7)]


def test_apply_transforms_one_table_and_leaves_the_other(trio):
    out = trio.apply(edge_fn=lambda e: e.where("w > 1").distinct())
    assert _rows(out.edges) == [(1, 2, 5), (1, 3, 7)] and _rows(out.vertices) == _rows(trio.vertices)
