"""Nearest vectors by shifted space-filling curves.

Vectors are projected on a few random axes and put in order along several Hilbert curves, each
with its own shift and axis order, so that neighbours cut apart by one curve stay together on
another. Spark range-partitions every ordering. Each query is compared with its window of
vectors on every curve; the merged windows give ten good candidates and with them a radius.

The windows are then widened as far as that radius demands: the first curve's order is packed
in blocks with a centre and a radius, and every block that could hold something nearer is
searched as well. Data with clusters skips most blocks; data without any skips few, and no
result is lost on either. A task compares a bounded number of queries with a bounded number of
blocks, so it needs the same memory however many vectors there are.

Defined results: vectors that are null, zero, hold null or non-finite components or differ in
length from most others take no part, as query or candidate; copies of a query's row are
candidates like any others; with fewer than ten candidates all are returned; ties go to the
smaller id; an empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadscope.sources.tables import read_table
from threadscope.storage import materialize

NEAREST = 10
QUERY_EVERY = 100
CURVES = 4
AXES = 8
BITS = 7
# Vectors in a block, and queries in a tile, which are compared at once.
BLOCK = 4096
TILE = 1024
# Blocks and queries that one task compares, about.
TASK_BLOCKS = 64
TASK_QUERIES = 65536
# Pairs whose exact distance is computed at once.
PAIRS = 65536


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place along the Hilbert curve of each row of integer coordinates under 2**bits
    (Skilling, 2004)."""
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    q = 1 << (bits - 1)
    while q > 1:
        for i in range(n):
            high = (x[i] & q) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(high, q - 1, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    q = 1 << (bits - 1)
    while q > 1:
        flip ^= np.where(x[n - 1] & q, q - 1, 0)
        q >>= 1
    x ^= flip
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            key = (key << 1) | ((x[i] >> b) & 1)
    return key


def tenth_distance(x: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """A bound of the distance of the tenth neighbour in ``x`` of each of its rows ``asked``."""
    out = np.full(len(asked), np.inf)
    square = (x**2).sum(1)
    for i in range(0, len(asked) if len(x) > NEAREST else 0, TILE):
        rows = asked[i : i + TILE]
        rough = square[rows][:, None] - 2 * x[rows] @ x.T + square
        rough[np.arange(len(rows)), rows] = np.inf
        tenth = np.partition(rough, NEAREST - 1, axis=1)[:, NEAREST - 1]
        # Rounding of the fast product must not make the bound too small.
        out[i : i + TILE] = np.sqrt(np.maximum(tenth, 0) + 1e-9 * (square[rows] + square.max()))
    return out


def pairs_within(a: np.ndarray, b: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of all vectors of ``a`` and ``b`` that are at most ``reach`` (one for each of ``a``) apart.

    Single precision is fast, and its rounding is allowed for: some pairs may be a little further apart.
    """
    square_a, square_b = (a**2).sum(1), (b**2).sum(1)
    reach = np.minimum(reach, np.sqrt(square_a) + np.sqrt(square_b.max()))
    scale = 1 / np.sqrt(max(square_a.max(), square_b.max()))
    slack = 2.4e-7 * (a.shape[1] + 8)
    # |a - b| <= reach where a * b - |b|**2 / 2 + (reach**2 - |a|**2) / 2 >= 0: one product of longer vectors.
    own = ((1 + slack) * reach**2 - (1 - slack) * square_a) / 2 * scale**2
    left = np.column_stack([a * scale, np.ones(len(a)), own]).astype(np.float32)
    right = np.column_stack([b * scale, (slack - 1) * square_b / 2 * scale**2, np.ones(len(b))]).astype(np.float32)
    return np.divmod(np.flatnonzero(left @ right.T >= 0), len(b))


def nearest_of(found: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """The ten nearest for each query among the parts ``found`` of (query, distance, id, row)."""
    columns = [np.concatenate(c) for c in zip(*found)]
    order = np.lexsort(columns[::-1])
    query = columns[0][order]
    order = order[np.arange(len(query)) - np.searchsorted(query, query) < NEAREST]
    return tuple(c[order] for c in columns)


class Tile:
    """Some queries, with the nearest vectors found for them so far."""

    def __init__(self, x: np.ndarray, rows: np.ndarray, reach: np.ndarray):
        self.x, self.rows, self.reach = x, rows, reach * (1 + 1e-9)
        self.found: list[tuple[np.ndarray, ...]] = []
        self.new = 0

    def search(self, x: np.ndarray, ids: np.ndarray, rows: np.ndarray, centre: np.ndarray, radius: float) -> None:
        """Look through a block, for the queries for which it may hold something nearer."""
        near = np.flatnonzero(np.sqrt(((self.x - centre) ** 2).sum(1)) - radius * (1 + 1e-9) <= self.reach)
        if not len(near):
            return
        query, other = pairs_within(self.x[near], x, self.reach[near])
        query = near[query]
        for i in range(0, len(query), PAIRS):
            q, o = query[i : i + PAIRS], other[i : i + PAIRS]
            exact = np.sqrt(((x[o] - self.x[q]) ** 2).sum(1))
            keep = (exact <= self.reach[q]) & (rows[o] != self.rows[q])
            self.found.append((q[keep], exact[keep], ids[o[keep]], rows[o[keep]]))
            self.new += int(keep.sum())
            if self.new > NEAREST * len(self.x):
                self.settle()

    def settle(self) -> None:
        """Keep the ten nearest of each query; nothing further away than these is looked for again."""
        if self.found:
            self.found, self.new = [nearest_of(self.found)], 0
            query, exact = self.found[0][:2]
            last = np.flatnonzero(np.bincount(query, minlength=len(self.x)) == NEAREST)
            self.reach[last] = np.minimum(self.reach[last], exact[np.searchsorted(query, last, "right") - 1])


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> tuple[DataFrame, int]:
    """(row, id, vector) of the vectors that take part, and their length."""
    v = F.col(vector_col)
    kind = "array<float>" if isinstance(vectors.schema[vector_col].dataType.elementType, T.FloatType) else "array<double>"
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    good = vectors.where(v.isNotNull() & ~bad & F.exists(v, lambda x: x != 0)).select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"), v.cast(kind).alias("vector")
    )
    common = good.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = common["size"] if common else 1
    return good.where(F.size("vector") == size), size


def on_curves(vectors: DataFrame, size: int) -> DataFrame:
    """(curve, place, row, id, vector): every vector on every curve, packed as bytes."""
    rng = np.random.default_rng(5)
    axes = np.linalg.qr(rng.standard_normal((size, size)))[0][:, :AXES]
    shifts, orders = rng.random((CURVES, axes.shape[1])) / 2, [rng.permutation(axes.shape[1]) for _ in range(CURVES)]
    square = F.aggregate("vector", F.lit(0.0), lambda a, v: a + v.cast("double") * v.cast("double"))
    scale = 6 * np.sqrt((vectors.agg(F.avg(square)).first()[0] or 1.0) / size)

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            x = batch.column("vector").flatten().to_numpy().reshape(-1, size)
            unit = np.clip(x @ axes / scale + 0.5, 0, 1)
            packed = pa.array([v.tobytes() for v in x], pa.binary())
            for c in range(CURVES):
                cells = np.minimum((unit + shifts[c]) / 1.5 * (1 << BITS), (1 << BITS) - 1)[:, orders[c]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(x), c, np.int32)), pa.array(hilbert_keys(cells, BITS)), batch.column("row"), batch.column("id"), packed],
                    ["curve", "place", "row", "id", "vector"],
                )

    return vectors.mapInArrow(run, "curve int, place long, row long, id long, vector binary")


def nearest_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", every: int = QUERY_EVERY) -> DataFrame:
    """(query_id, rank, vec_id, score): nearest vectors of every row whose id ``every`` divides."""
    spark = vectors.sparkSession
    good, size = usable(vectors, id_col, vector_col)
    kind = np.float32 if isinstance(good.schema["vector"].dataType.elementType, T.FloatType) else np.float64
    good = materialize(good, spark, "vectors")
    order = ["curve", "place", "row"]

    def matrix(packed: bytes) -> np.ndarray:
        return np.frombuffer(packed, kind).reshape(-1, size).astype(np.float64)

    def pack(batches):
        """Neighbours on a curve as blocks. Each has the distance of the tenth neighbour in the
        window for the queries among them; those of the first curve also have the packed rows,
        with centre and radius."""
        waiting: list[dict] = []

        def block(rows):
            x = matrix(b"".join(r["vector"] for r in rows))
            ids, numbers = (np.array([r[c] for r in rows], np.int64) for c in ("id", "row"))
            asked = np.flatnonzero(ids % every == 0)
            out = {"curve": rows[0]["curve"], "asked": numbers[asked].tolist(), "reach": tenth_distance(x, asked).tolist()}
            if out["curve"]:
                return out
            # Of equal vectors only the first few can be among the ten nearest of any query.
            seen, kept = Counter(), []
            for i in np.lexsort((numbers, ids)):
                seen[rows[i]["vector"]] += 1
                if seen[rows[i]["vector"]] <= NEAREST + 1:
                    kept.append(i)
            centre = x.mean(0)
            return out | {
                "rows": numbers[kept].tobytes(), "ids": ids[kept].tobytes(), "vectors": x[kept].astype(kind).tobytes(),
                "centre": centre.tobytes(), "radius": float(np.sqrt(((x - centre) ** 2).sum(1).max())),
            }

        def blocks(last):
            while waiting and (last or len(waiting) >= 2 * BLOCK):
                same = [r for r in waiting[:BLOCK] if r["curve"] == waiting[0]["curve"]]
                del waiting[: len(same)]
                yield pa.RecordBatch.from_pylist([block(same)], schema=packed_schema)

        for batch in batches:
            waiting.extend(batch.to_pylist())
            yield from blocks(False)
        yield from blocks(True)

    packed_schema = pa.schema([
        ("curve", pa.int32()), ("rows", pa.binary()), ("ids", pa.binary()), ("vectors", pa.binary()), ("centre", pa.binary()),
        ("radius", pa.float64()), ("asked", pa.list_(pa.int64())), ("reach", pa.list_(pa.float64())),
    ])
    blocks = (
        on_curves(good, size).repartitionByRange(*order).sortWithinPartitions(*order)
        .mapInArrow(pack, "curve int, rows binary, ids binary, vectors binary, centre binary, radius double, asked array<long>, reach array<double>")
        .withColumn("block", F.monotonically_increasing_id()).checkpoint()
    )
    reach = (
        blocks.select(F.explode(F.arrays_zip("asked", "reach")).alias("a")).groupBy(F.col("a.asked").alias("row"))
        .agg(F.min("a.reach").alias("reach"))
    )

    def tile(batches):
        for batch in batches:
            for i in range(0, batch.num_rows, TILE):
                part = batch.slice(i, TILE)
                row, query, bound = (part.column(c).to_numpy(zero_copy_only=False) for c in ("row", "id", "reach"))
                packed = [row.tobytes(), query.tobytes(), part.column("vector").flatten().to_numpy(zero_copy_only=False).astype(kind).tobytes(), bound.tobytes()]
                yield pa.RecordBatch.from_arrays([pa.array([c], pa.binary()) for c in packed], ["rows", "ids", "vectors", "reach"])

    # Every part of the queries meets every part of the blocks. Queries are few next to the vectors, so the
    # blocks are divided into as many parts as keep all cores busy, the queries only as memory demands.
    queries = good.where(F.col("id") % every == 0)
    n_blocks = max(1, blocks.where("curve = 0").count())
    block_parts = min(n_blocks, max(-(-n_blocks // TASK_BLOCKS), 4 * spark.sparkContext.defaultParallelism))
    query_parts = max(1, -(-queries.count() // TASK_QUERIES))
    tiles = (
        queries.join(reach, "row").mapInArrow(tile, "rows binary, ids binary, vectors binary, reach binary")
        .withColumn("query_part", F.pmod(F.hash("rows"), F.lit(query_parts))).withColumn("block_part", F.explode(F.sequence(F.lit(0), F.lit(block_parts - 1))))
    )
    searched = (
        blocks.where("curve = 0").select("rows", "ids", "vectors", "centre", "radius", F.pmod(F.hash("block"), F.lit(block_parts)).alias("block_part"))
        .withColumn("query_part", F.explode(F.sequence(F.lit(0), F.lit(query_parts - 1))))
    )

    def search(asked: pa.Table, among: pa.Table) -> pa.Table:
        names = ["query_row", "query_id", "vec_id", "row", "score"]
        asked = [{c: asked.column(c)[i].as_py() for c in ("rows", "ids", "vectors", "reach")} for i in range(asked.num_rows)]
        tiles = [Tile(matrix(t["vectors"]), np.frombuffer(t["rows"], np.int64), np.frombuffer(t["reach"], np.float64)) for t in asked]
        for i in range(among.num_rows):
            b = {c: among.column(c)[i].as_py() for c in ("rows", "ids", "vectors", "centre", "radius")}
            x, ids, rows = matrix(b["vectors"]), np.frombuffer(b["ids"], np.int64), np.frombuffer(b["rows"], np.int64)
            for t in tiles:
                t.search(x, ids, rows, np.frombuffer(b["centre"], np.float64), b["radius"])
        out = [pa.table([pa.array([], pa.int64())] * 4 + [pa.array([], pa.float64())], names)]
        for t, packed in zip(tiles, asked):
            t.settle()
            for query, exact, ids, rows in t.found:
                out.append(pa.table([t.rows[query], np.frombuffer(packed["ids"], np.int64)[query], ids, rows, exact], names))
        return pa.concat_tables(out)

    parts = ["query_part", "block_part"]
    first = Window.partitionBy("query_row").orderBy("score", "vec_id", "row")
    return (
        tiles.groupBy(*parts).cogroup(searched.groupBy(*parts))
        .applyInArrow(search, "query_row long, query_id long, vec_id long, row long, score double")
        .withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= NEAREST)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest_vectors(read_table(spark, tables_dir, "embeddings"))
