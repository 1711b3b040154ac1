"""Following parent links to a fixpoint: reply depth and top-level ancestor.

Pointer jumping (list ranking): every unresolved comment points at an ancestor and
remembers its distance to it; each round it jumps to its ancestor's ancestor, doubling the
distance covered. A chain of length d resolves in about log2(d) rounds, instead of d
rounds of one-step propagation. Each round is one join on the ancestor's name and a
reliable checkpoint that also counts the comments still walking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadscope.operators.replies import COMMENT_PREFIX
from threadscope.storage import LoopState

THREAD_PREFIX = "t3_"


def reply_depth(current: DataFrame) -> DataFrame:
    """(id, link_id, depth, top_name) for every current comment.

    A comment whose parent is a thread has depth 0 and is its own top. A reply to a
    current comment C has depth(C) + 1 and C's top. A null parent, a parent that is not in
    the table, any other prefix, or a chain that reaches such a comment or a cycle gives
    null depth and top.
    """
    nodes = current.select("id", "link_id", "name", "parent_id")
    names = nodes.select(F.col("name").alias("parent_id")).distinct()
    state = (
        nodes.join(names.withColumn("_known", F.lit(True)), "parent_id", "left")
        .select(
            "id",
            "link_id",
            "name",
            # status: 'top' resolved (depth, top known), 'dead' never resolves, 'walk' pending.
            F.when(F.col("parent_id").startswith(THREAD_PREFIX), F.lit("top"))
            .when(F.col("parent_id").startswith(COMMENT_PREFIX) & F.col("_known"), F.lit("walk"))
            .otherwise(F.lit("dead"))
            .alias("status"),
            F.when(F.col("parent_id").startswith(THREAD_PREFIX), F.col("name"))
            .otherwise(F.col("parent_id"))
            .alias("ptr"),
            F.when(F.col("parent_id").startswith(THREAD_PREFIX), F.lit(0)).otherwise(F.lit(1)).alias("dist"),
        )
    )
    # The state is hash-partitioned by name and each round only the walking comments are
    # looked up and merged back. With adaptive execution off a checkpoint keeps that
    # partitioning, so a round shuffles only the walkers; with it on, Spark re-shuffles
    # the state for the merge as well.
    n = int(current.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    loop = LoopState()
    is_walking = F.col("status") == "walk"
    state, pending = loop.keep(state.repartition(n, "name"), count_where=is_walking)
    while pending:
        target = state.select(
            F.col("name").alias("ptr"),
            F.col("status").alias("t_status"),
            F.col("ptr").alias("t_ptr"),
            F.col("dist").alias("t_dist"),
        )
        moves = (
            state.where(is_walking)
            .select("name", "ptr", "dist")
            .join(target, "ptr", "left")
            .select(
                F.col("name").alias("_name"),
                F.coalesce("t_status", F.lit("dead")).alias("_status"),
                F.coalesce("t_ptr", "ptr").alias("_ptr"),
                (F.col("dist") + F.coalesce("t_dist", F.lit(0))).alias("_dist"),
            )
        )
        moved = F.col("_name").isNotNull()
        state, still = loop.keep(
            state.join(moves, F.col("name") == F.col("_name"), "left").select(
                "id",
                "link_id",
                "name",
                F.when(moved, F.col("_status")).otherwise(F.col("status")).alias("status"),
                F.when(moved, F.col("_ptr")).otherwise(F.col("ptr")).alias("ptr"),
                F.when(moved, F.col("_dist")).otherwise(F.col("dist")).alias("dist"),
            ),
            count_where=is_walking,
        )
        if still == pending and still > 0 and _only_cycles(state):
            break
        pending = still
    resolved = F.col("status") == "top"
    return state.select(
        "id",
        "link_id",
        F.when(resolved, F.col("dist")).cast("int").alias("depth"),
        F.when(resolved, F.col("ptr")).alias("top_name"),
    )


def _only_cycles(state: DataFrame) -> bool:
    """True when every pending comment points at another pending comment (a cycle or a
    chain into one), so no further round can resolve anything."""
    walking = state.where(F.col("status") == "walk")
    targets = state.select(F.col("name").alias("ptr"), F.col("status").alias("t_status"))
    return walking.join(targets, "ptr", "left").where(
        F.col("t_status").isNull() | (F.col("t_status") != "walk")
    ).count() == 0
