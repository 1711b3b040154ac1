"""Comments of a thread in reading order: each followed by its replies, and theirs.

A reply tree is walked once around: down to a comment, through its replies, and up again. This
tour is a linked list of two steps per comment, and the place before each step follows from
siblings and parents alone. Going down counts one comment and one level, going up takes the
level back, so the sums over all steps before a comment are its position and its indent. They
are found by pointer doubling: in every round each step adds the sums of the step it points to,
and then points twice as far back. A thread of n comments takes log2(2n) rounds, however deep it
is nested, and leaves the loop when these are done. Steps that point somewhere even then belong
to a cycle of parents, which has no beginning.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadscope.functions.times import epoch_seconds
from threadscope.operators.ranking import positions
from threadscope.storage import LoopState


def _family(current: DataFrame) -> DataFrame:
    """(link_id, id, parent, previous, last_child): ids of a comment's parent, of the sibling before
    it and of its last reply."""
    rows = current.select("link_id", "id", "name", "parent_id", epoch_seconds(F.col("created_utc")).alias("at"))
    parents = rows.select(F.col("link_id").alias("thread"), F.col("name").alias("parent_name"), F.col("id").alias("parent"))
    known = rows.join(
        parents.where("parent_name is not null"), F.col("link_id").eqNullSafe(F.col("thread")) & (F.col("parent_id") == F.col("parent_name")), "left"
    ).select("link_id", "id", "parent", "at")
    # Numbered without gathering the replies of one comment, which may be very many.
    siblings = positions(known, ["link_id", "parent"], [F.col("at").asc_nulls_first(), F.col("id")], name="place")
    siblings = siblings.select("link_id", "id", "parent", "place").checkpoint(eager=True)
    before = siblings.select(
        F.col("link_id").alias("thread"), F.col("parent").alias("same_parent"), (F.col("place") + 1).alias("next_place"), F.col("id").alias("previous")
    )
    last = siblings.where("parent is not null").groupBy("parent").agg(F.max_by("id", "place").alias("last_child"))
    adjacent = (
        F.col("link_id").eqNullSafe(F.col("thread")) & F.col("parent").eqNullSafe(F.col("same_parent")) & (F.col("place") == F.col("next_place"))
    )
    joined = siblings.join(before, adjacent, "left").select("link_id", "id", "parent", "previous")
    return joined.join(last.withColumnRenamed("parent", "own"), F.col("id") == F.col("own"), "left").drop("own")


def _down(comment_id: Column) -> Column:
    return F.concat(comment_id, F.lit(">"))


def _up(comment_id: Column) -> Column:
    return F.concat(comment_id, F.lit("<"))


def reading_order(current: DataFrame) -> DataFrame:
    """(link_id, id, position, indent) for each row of ``current``, which has one row per id.

    Comments without a parent in their thread are its roots. Roots, and replies to the same
    comment, stand in order of creation, then id. Comments in or below a cycle of parents have
    null position and indent.
    """
    family = _family(current)
    sizes = current.groupBy(F.col("link_id").alias("thread")).agg((2 * F.count("*")).alias("steps"))
    steps = family.select(
        "link_id", "id",
        F.explode(F.array(
            F.struct(_down(F.col("id")).alias("step"), F.coalesce(_up(F.col("previous")), _down(F.col("parent"))).alias("before"), F.lit(1).alias("n"), F.lit(1).alias("level")),
            F.struct(_up(F.col("id")).alias("step"), F.coalesce(_up(F.col("last_child")), _down(F.col("id"))).alias("before"), F.lit(0).alias("n"), F.lit(-1).alias("level")),
        )).alias("s"),
    ).select("link_id", "id", "s.step", "s.before", F.col("s.n").cast("long").alias("n"), "s.level")
    state = steps.join(sizes, F.col("link_id").eqNullSafe(F.col("thread"))).drop("thread")
    loop, finished, reach = LoopState(), [], 1
    while True:
        state, more = loop.keep(state, count_where=F.col("steps") > reach)
        finished.append(state.where((F.col("steps") <= reach) & F.endswith("step", F.lit(">"))))
        if not more:
            break
        left = state.where(F.col("steps") > reach)
        target = left.select(F.col("step").alias("at"), F.col("before").alias("further"), F.col("n").alias("more_n"), F.col("level").alias("more_level"))
        jumped = left.where("before is not null").join(target, F.col("before") == F.col("at")).select(
            "link_id", "id", "step", F.col("further").alias("before"), (F.col("n") + F.col("more_n")).alias("n"),
            (F.col("level") + F.col("more_level")).alias("level"), "steps",
        )
        state, reach = left.where("before is null").unionByName(jumped), 2 * reach
    placed = F.col("before").isNull()
    return reduce(DataFrame.unionByName, finished).select(
        "link_id", "id", F.when(placed, F.col("n")).alias("position"), F.when(placed, F.col("level") - 1).cast("int").alias("indent")
    )
