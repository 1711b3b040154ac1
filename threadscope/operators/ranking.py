"""Row numbers, dense ids and top-k that never send a whole group to one task.

``Window.partitionBy(g).orderBy(...)`` puts every row of a group into one task. One
community can hold a third of an archive, so full rankings are computed instead by
range-partitioning on (group, order) across all tasks, numbering rows inside each task,
and adding per-task offsets that come from a small table of (task, group) counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _as_columns(cols: list) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def positions(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list,
    name: str = "position",
) -> DataFrame:
    """Add ``name``: 1, 2, 3 ... within each group in ``order_cols`` order, with no gaps.

    ``order_cols`` must make the order total within a group (end it with a key). The rows are
    range-partitioned on (group, order) over all tasks and checkpointed once, so both uses of
    the per-task numbering see the same partitioning even after an executor is lost. Adaptive
    execution chooses the number of tasks.
    """
    keys = [F.col(g).asc_nulls_first() for g in group_cols] + _as_columns(order_cols)
    tagged = (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_task", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    stats = tagged.groupBy("_task", *group_cols).agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy(*group_cols).orderBy("_task").rowsBetween(
        Window.unboundedPreceding, -1
    )
    renamed = {g: f"_g{i}" for i, g in enumerate(group_cols)}
    offsets = stats.select(
        F.col("_task").alias("_otask"),
        *[F.col(g).alias(renamed[g]) for g in group_cols],
        "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
    )
    cond = [F.col("_task") == F.col("_otask")] + [
        F.col(g).eqNullSafe(F.col(renamed[g])) for g in group_cols
    ]
    joined = tagged.join(offsets, cond, "inner")
    return joined.select(
        *df.columns,
        (F.col("_before") + (F.col("_row") - F.col("_first")) + 1).cast("bigint").alias(name),
    )


def top_k(df: DataFrame, group_cols: list[str], order_cols: list, k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows per group, numbered 1..k.

    A row-number filter lets Spark insert a partial group limit before the shuffle, so each
    task sends at most ``k`` rows per group and a hot group never lands whole in one task.
    """
    w = Window.partitionBy(*group_cols).orderBy(*_as_columns(order_cols))
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)


def assign_ids(df: DataFrame, key_cols: list[str], name: str = "id") -> DataFrame:
    """Dense ids 0..n-1 for the distinct values of ``key_cols``, in key order (stable)."""
    keys = df.select(*key_cols).distinct()
    numbered = positions(keys, [], [F.col(c).asc_nulls_first() for c in key_cols], name="_pos")
    return numbered.select(*key_cols, (F.col("_pos") - 1).cast("bigint").alias(name))


def preview(df: DataFrame, key_cols: list[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows in key order (a top-n: each task keeps at most n rows)."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in key_cols]).limit(n)
