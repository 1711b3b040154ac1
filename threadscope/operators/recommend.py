"""Community recommendation from implicit feedback (comment counts).

The model is implicit-feedback alternating least squares (Hu, Koren and Volinsky, 2008)
from ``pyspark.ml``: confidence 1 + alpha * count, rank 10, 10 iterations, alpha 0.01,
regularisation 0.01, seed 5. ALS needs 32-bit ids, so users and communities get dense,
stable ids from :func:`threadscope.operators.ranking.assign_ids` instead of hashes that
can collide.

Users are scored against items in blocks: both tables are cut into blocks of bounded size, and
tasks multiply a block of users with a block of items and pass on only what the caller wants
of it, such as each user's best items. No factors go through the driver, and no table of users
by items is ever written.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from threadscope.operators.corpus import community_counts, live_author, popular_communities
from threadscope.operators.ranking import assign_ids, positions, top_k
from threadscope.sources.tables import DELETED

# Functions of this module run inside Python workers; they travel by value, so executors
# do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RANK = 10
ITERATIONS = 10
ALPHA = 0.01
REG = 0.01
SEED = 5
FAVOURITE_RATING = 100.0

# Item factors attached to a user row at once; larger catalogues are processed in blocks.
MAX_SHIPPED_ITEMS = 200_000
# Users and items that are multiplied at a time.
USER_BLOCK, ITEM_BLOCK = 512, 4096


def interactions(current: DataFrame, min_comments: float = 10_000) -> DataFrame:
    """(user, subreddit, count double): comments per author in each popular community.

    Popularity counts every author; the counted comments exclude null and deleted
    authors and the deleted community name.
    """
    popular = popular_communities(current, min_comments).select("subreddit")
    rows = current.join(popular, "subreddit", "left_semi").where(
        live_author() & (F.col("subreddit") != F.lit(DELETED))
    )
    return rows.groupBy(F.col("author").alias("user"), "subreddit").agg(
        F.count(F.lit(1)).cast("double").alias("count")
    )


def mean_comments(current: DataFrame) -> float:
    """Comments of the mean community: a threshold of popularity that suits any size of archive."""
    return community_counts(current).agg(F.avg("comments")).first()[0] or 0.0


def item_dictionary(current: DataFrame, min_comments: int = 10_000) -> DataFrame:
    """(subreddit, id int): dense ids for popular communities with a live author."""
    popular = popular_communities(current, min_comments).select("subreddit")
    lively = current.where(live_author()).select("subreddit")
    items = popular.join(lively, "subreddit", "left_semi")
    return assign_ids(items, ["subreddit"], name="id").select("subreddit", F.col("id").cast("int"))


def dot(a: Column, b: Column) -> Column:
    """Dot product of two equal-length numeric arrays, as double, in the JVM."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")), F.lit(0.0), lambda s, v: s + v)


@dataclass(frozen=True)
class Factors:
    """Trained factors keyed by name: users(name, features), items(name, features)."""

    users: DataFrame
    items: DataFrame


def _als() -> ALS:
    return ALS(
        rank=RANK,
        maxIter=ITERATIONS,
        regParam=REG,
        alpha=ALPHA,
        implicitPrefs=True,
        seed=SEED,
        userCol="uid",
        itemCol="iid",
        ratingCol="count",
        intermediateStorageLevel="MEMORY_AND_DISK",
        finalStorageLevel="MEMORY_AND_DISK",
        checkpointInterval=5,
    )


def train(ratings: DataFrame) -> Factors | None:
    """Fit implicit ALS on (user, subreddit, count); None when there is nothing to fit."""
    # checkpointed: the id assignments and every ALS pass read the ratings
    ratings = ratings.checkpoint(eager=True)
    if ratings.isEmpty():
        return None
    users = assign_ids(ratings.select("user"), ["user"], name="uid")
    items = assign_ids(ratings.select("subreddit"), ["subreddit"], name="iid")
    coded = (
        ratings.join(users, "user")
        .join(items, "subreddit")
        .select(F.col("uid").cast("int"), F.col("iid").cast("int"), F.col("count").cast("float"))
    )
    model = _als().fit(coded)
    uf = model.userFactors.join(users.select(F.col("uid").cast("int").alias("id"), "user"), "id")
    itf = model.itemFactors.join(items.select(F.col("iid").cast("int").alias("id"), "subreddit"), "id")
    return Factors(
        uf.select(F.col("user").alias("name"), "features"),
        itf.select(F.col("subreddit").alias("name"), "features"),
    )


def factor_table(f: Factors) -> DataFrame:
    """(kind, name, features) with kind 'user' or 'item'."""
    return f.users.select(F.lit("user").alias("kind"), "name", "features").unionByName(
        f.items.select(F.lit("item").alias("kind"), "name", "features")
    )


def item_blocks(items: DataFrame, block_rows: int = MAX_SHIPPED_ITEMS) -> list[DataFrame]:
    """The item factor table cut into blocks of at most ``block_rows`` items (dense ids in
    name order, block = id // block_rows); one block for any realistic catalogue."""
    n = items.count()
    if n <= block_rows:
        return [items]
    numbered = items.join(assign_ids(items.select("name"), ["name"], name="_iid"), "name").checkpoint(eager=True)
    blocks = (n + block_rows - 1) // block_rows
    return [numbered.where(F.floor(F.col("_iid") / block_rows) == b).drop("_iid") for b in range(blocks)]


def score_unseen(f: Factors, ratings: DataFrame, users: DataFrame, block_rows: int = MAX_SHIPPED_ITEMS) -> DataFrame:
    """(user, subreddit, score) for each given user with factors and every community with
    factors that the user has no interaction with.

    The output is, by definition, users x communities. Item factors are attached to each
    user row one block at a time (each block at most ``block_rows`` items, as one array from
    a scalar subquery), scored with JVM array functions and exploded; seen pairs are removed
    with an anti-join.
    """
    u = users.select(F.col(users.columns[0]).alias("user")).distinct().join(
        f.users.withColumnRenamed("name", "user"), "user"
    )

    def score(it: Column) -> Column:
        return F.struct(it["name"].alias("subreddit"), dot(F.col("features"), it["features"]).alias("score"))

    parts = []
    for block in item_blocks(f.items, block_rows):
        catalog = block.agg(F.collect_list(F.struct("name", "features")).alias("c")).scalar()
        parts.append(
            u.withColumn("_catalog", catalog)
            .select("user", F.explode(F.transform(F.col("_catalog"), score)).alias("_s"))
            .select("user", F.col("_s.subreddit").alias("subreddit"), F.col("_s.score").alias("score"))
        )
    scored = parts[0]
    for p in parts[1:]:
        scored = scored.unionByName(p)
    return scored.join(ratings.select("user", "subreddit"), ["user", "subreddit"], "left_anti")


# --- fold-in of new profiles -----------------------------------------------------------------------


def gram(items: DataFrame) -> np.ndarray:
    """Y'Y over all item factors, summed in parallel; only the rank x rank result returns."""
    outer = F.flatten(F.transform(F.col("features"), lambda a: F.transform(F.col("features"), lambda b: a.cast("double") * b.cast("double"))))
    total = items.select(outer.alias("o")).agg(
        F.array(*[F.sum(F.col("o")[i]) for i in range(RANK * RANK)]).alias("g")
    ).first()["g"]
    if total is None or total[0] is None:
        return np.zeros((RANK, RANK))
    return np.array(total, dtype=float).reshape(RANK, RANK)


def _in_blocks(rows: DataFrame, key: str, size: int, name: str) -> tuple[DataFrame, int]:
    """``rows`` as one list per block of about ``size`` rows, and the number of blocks."""
    blocks = max(1, -(-rows.count() // size))
    block = F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int").alias("block")
    return rows.groupBy(block).agg(F.collect_list(F.struct(*rows.columns)).alias(name)), blocks


def score_in_blocks(users: DataFrame, items: DataFrame, each: Callable, schema: str, user_block: int = USER_BLOCK, item_block: int = ITEM_BLOCK) -> DataFrame:
    """Score every row of ``users`` (key, x, ...) against all ``items`` (name, features) and keep what
    ``each`` returns.

    ``each(user, names, scores)`` gets a row of ``users``, the names of a block of items in order and
    their scores, and returns a list of rows in ``schema``. It runs once per user and item block.
    """
    people, _ = _in_blocks(users, users.columns[0], user_block, "people")
    catalogue, blocks = _in_blocks(items.select("name", "features"), "name", item_block, "items")
    pairs = people.select("people", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")).join(catalogue, "block")
    fields = [f.split()[0] for f in schema.split(", ")]

    def run(batches):
        for batch in batches:
            for people_, items_ in zip(batch.column("people"), batch.column("items")):
                ordered = sorted((i["name"], i["features"]) for i in items_.as_py())
                names = np.array([n for n, _ in ordered], dtype=object)
                y = np.array([f for _, f in ordered], dtype=float)
                out = []
                for user in people_.as_py():
                    # Summed item by item, so that a score doesn't depend on the block.
                    out.extend(each(user, names, (y * np.asarray(user["x"], dtype=float)).sum(1)))
                yield pa.RecordBatch.from_pandas(pd.DataFrame(out, columns=fields), preserve_index=False).cast(arrow_schema)

    arrow_schema = to_arrow_schema(T._parse_datatype_string(schema))
    return pairs.select("people", "items").mapInArrow(run, schema)


def fold_in_top_k(
    f: Factors,
    profiles: DataFrame,
    k: int = 30,
    alpha: float = ALPHA,
    reg: float = REG,
    rating: float = FAVOURITE_RATING,
    block_rows: int = ITEM_BLOCK,
) -> DataFrame:
    """Top-``k`` unseen communities per profile, folding each profile into trained factors.

    For a profile with n matched favourites y_i (rating r), its vector x solves
    (Y'Y + sum_i alpha r y_i y_i' + reg n I) x = sum_i (1 + alpha r) y_i. The favourites'
    factors reach each profile through a join, and only the rank x rank Gram matrix is
    shipped. Each block of items yields every profile's best ``k`` outside its favourites, and
    the best ``k`` over all blocks is the answer (ties by name).
    """
    g = gram(f.items)
    matched = (
        profiles.select("profile_id", "favourite").distinct()
        .join(f.items.select(F.col("name").alias("favourite"), "features"), "favourite")
        .groupBy("profile_id").agg(F.collect_list("favourite").alias("favourites"), F.collect_list("features").alias("features"))
    )

    def solve(batches):
        for pdf in batches:
            x = []
            for features in pdf["features"]:
                yi = np.array([list(v) for v in features], dtype=float)
                a = g + alpha * rating * yi.T @ yi + reg * len(yi) * np.eye(RANK)
                x.append(np.linalg.solve(a, (1.0 + alpha * rating) * yi.sum(axis=0)).tolist())
            yield pd.DataFrame({"profile_id": pdf["profile_id"], "x": x, "favourites": pdf["favourites"]})

    solved = matched.mapInPandas(solve, "profile_id long, x array<double>, favourites array<string>").checkpoint(eager=True)

    def best(user, names, scores):
        kept = np.flatnonzero(~np.isin(names, user["favourites"]))
        # Names are in order, so a stable sort breaks ties by name.
        top = kept[np.argsort(-scores[kept], kind="stable")][:k]
        return [(user["profile_id"], names[i], scores[i]) for i in top]

    found = score_in_blocks(solved, f.items, best, "profile_id long, subreddit string, score double", item_block=block_rows)
    ranked = top_k(found, ["profile_id"], [F.col("score").desc(), F.col("subreddit").asc()], k, name="rank")
    return ranked.select("profile_id", F.col("rank").cast("int").alias("rank"), "subreddit", "score")


# --- evaluation --------------------------------------------------------------------------------------


def hold_out_last(current: DataFrame, min_comments: float) -> tuple[DataFrame, DataFrame]:
    """(user, held_out) and the remaining interactions (user, subreddit, count).

    Of each user with two or more popular communities, the one joined last is hidden: latest
    first comment, ties by greatest name.
    """
    popular = popular_communities(current, min_comments).select("subreddit")
    rows = current.join(popular, "subreddit", "left_semi").where(live_author()).groupBy(F.col("author").alias("user"), "subreddit").agg(
        F.count("*").cast("double").alias("count"), F.min(F.col("created_utc").try_cast("bigint")).alias("joined")
    ).checkpoint(eager=True)
    last = rows.groupBy("user").agg(F.max(F.struct("joined", "subreddit")).alias("last"), F.count("*").alias("n")).where("n > 1")
    held = last.select("user", F.col("last.subreddit").alias("held_out"))
    hidden = held.withColumnRenamed("held_out", "subreddit")
    return held, rows.select("user", "subreddit", "count").join(hidden, ["user", "subreddit"], "left_anti")


def held_out_ranks(current: DataFrame, min_comments: float) -> DataFrame:
    """(author, held_out, candidates, popular_rank, model_rank) for every user with a hidden community.

    The candidates are the popular communities that are new to the user without the hidden
    interaction. ``popular_rank`` is the hidden one's place among them by number of users,
    ``model_rank`` by predicted score; communities that nobody is left in come last, by name.
    """
    held, rest = hold_out_last(current, min_comments)
    rest = rest.checkpoint(eager=True)
    popular = popular_communities(current, min_comments).select("subreddit")
    size = rest.groupBy("subreddit").agg(F.count("*").alias("users"))
    items = positions(popular.join(size, "subreddit", "left").fillna(0, ["users"]), [], [F.col("users").desc(), F.col("subreddit").asc()], name="place")
    items = items.select("subreddit", "users", "place").checkpoint(eager=True)
    own = rest.join(items, "subreddit").groupBy("user").agg(
        F.collect_list("subreddit").alias("own"), F.collect_list("place").alias("places")
    )
    tested = held.join(own, "user").join(items.withColumnRenamed("subreddit", "held_out"), "held_out")
    ahead = F.size(F.filter("places", lambda p: p < F.col("place")))
    tested = tested.select(
        "user", "held_out", "own", (F.lit(items.count()) - F.size("own")).cast("long").alias("candidates"),
        (F.col("place") - ahead).cast("long").alias("popular_rank"), "users",
    ).checkpoint(eager=True)
    f = train(rest)
    if f is None:
        return tested.select(F.col("user").alias("author"), "held_out", "candidates", "popular_rank", F.col("popular_rank").alias("model_rank"))
    users = (
        tested.where("users > 0").join(f.users.select(F.col("name").alias("user"), F.col("features").alias("x")), "user")
        .join(f.items.select(F.col("name").alias("held_out"), F.col("features").alias("held")), "held_out").select("user", "x", "held", "held_out", "own")
    )

    def better(user, names, scores):
        # The hidden one's score is computed like the others, and compared with them.
        score = (np.array([user["held"]], dtype=float) * np.asarray(user["x"], dtype=float)).sum(1)[0]
        ahead = (scores > score) | ((scores == score) & (names < user["held_out"]))
        return [(user["user"], int((ahead & ~np.isin(names, [*user["own"], user["held_out"]])).sum()))]

    ahead = score_in_blocks(users, f.items, better, "user string, ahead long").groupBy("user").agg(F.sum("ahead").alias("ahead"))
    # Communities without a user left have the last places by popularity too, in the same order.
    model_rank = F.when(F.col("users") > 0, F.col("ahead") + 1).otherwise(F.col("popular_rank"))
    return tested.join(ahead, "user", "left").select(
        F.col("user").alias("author"), "held_out", "candidates", "popular_rank", model_rank.alias("model_rank")
    )
