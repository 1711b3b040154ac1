"""Recommendation jobs: interaction table, factors, candidate scores and top-30 lists."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadscope.operators import recommend as R
from threadscope.operators.corpus import popular_communities
from threadscope.plans.corpus import CURRENT_COMMENTS_CTE, current
from threadscope.sources.sinks import write_interactions
from threadscope.sources.tables import read_table
from threadscope.storage import fresh_dir, read_back

log = logging.getLogger(__name__)

_EMPTY_FACTORS = "kind string, name string, features array<float>"

# --- build_interactions -----------------------------------------------------------------

BUILD_INTERACTIONS_SQL = f"""WITH {CURRENT_COMMENTS_CTE},
pop AS (SELECT subreddit FROM cur GROUP BY 1 HAVING count(*) > 10000)
SELECT author AS user, subreddit, count(*)::DOUBLE AS count FROM cur
WHERE subreddit IN (SELECT subreddit FROM pop) AND author IS NOT NULL AND author <> '[deleted]'
  AND subreddit <> '[deleted]'
GROUP BY 1, 2"""


def build_interactions(
    spark: SparkSession, tables_dir: str, min_comments: int = 10_000, out_dir: str | None = None
) -> DataFrame:
    """Implicit ratings (user, subreddit, count) stored as typed Parquet and read back."""
    ratings = R.interactions(current(spark, tables_dir), min_comments)
    path = out_dir or fresh_dir(spark, "interactions")
    write_interactions(ratings, path)
    return read_back(spark, path, ratings)


# --- item_dictionary -----------------------------------------------------------------------


def item_dictionary(spark: SparkSession, tables_dir: str, min_comments: int = 10_000) -> DataFrame:
    """Dense int ids for the communities the recommender trains on."""
    return R.item_dictionary(current(spark, tables_dir), min_comments)


# --- train_implicit_factors ------------------------------------------------------------------


def train_implicit_factors(spark: SparkSession, tables_dir: str, min_comments: int = 10_000) -> DataFrame:
    """Rank-10 user and community factors of the implicit comment counts."""
    ratings = R.interactions(current(spark, tables_dir), min_comments)
    f = R.train(ratings)
    if f is None:
        return spark.createDataFrame([], _EMPTY_FACTORS)
    return R.factor_table(f)


# --- score_candidate_pairs ---------------------------------------------------------------------


def score_candidate_pairs(
    spark: SparkSession, tables_dir: str, users: list[str] | None = None, min_comments: int = 10_000
) -> DataFrame:
    """Scores of given users (default: every user with factors) for unseen communities."""
    ratings = R.interactions(current(spark, tables_dir), min_comments)
    f = R.train(ratings)
    if f is None:
        return spark.createDataFrame([], "user string, subreddit string, score double")
    chosen = f.users.select("name") if users is None else spark.createDataFrame([(u,) for u in users], "name string")
    return R.score_unseen(f, ratings, chosen)


# --- recommend_for_favourites ----------------------------------------------------------------------


def recommend_new_user(
    ratings: DataFrame, favourites: list[str], k: int = 30
) -> tuple[DataFrame, list[str]]:
    """Retrain with a new user who rates each distinct favourite 100; top ``k`` unseen.

    Favourites match community names exactly; one that matches nothing becomes an extra
    item and is reported. The new user is named by a value no author can have (a null
    author is never rated), so it cannot collide with a real user.
    """
    spark = ratings.sparkSession
    favs = sorted(set(favourites))
    fav_df = spark.createDataFrame([(x,) for x in favs], "subreddit string")
    known = {r.subreddit for r in ratings.select("subreddit").distinct().join(fav_df, "subreddit", "left_semi").collect()}
    unknown = [x for x in favs if x not in known]
    if unknown:
        log.warning("favourites that match no community: %s", unknown)
    empty = spark.createDataFrame([], "rank int, subreddit string, score double")
    if ratings.isEmpty():
        return empty, unknown
    newcomer = "\u0000new-user"
    seed = fav_df.select(
        F.lit(newcomer).alias("user"), "subreddit", F.lit(R.FAVOURITE_RATING).alias("count")
    )
    f = R.train(ratings.unionByName(seed))
    me = f.users.where(F.col("name") == newcomer).select("features").scalar()
    candidates = (
        ratings.select(F.col("subreddit").alias("name")).distinct()
        .join(fav_df.withColumnRenamed("subreddit", "name"), "name", "left_anti")
    )
    scored = (
        f.items.join(candidates, "name", "left_semi")
        .withColumn("_me", me)
        .select(F.col("name").alias("subreddit"), R.dot(F.col("features"), F.col("_me")).alias("score"))
    )
    top = scored.orderBy(F.col("score").desc(), F.col("subreddit").asc()).limit(k)
    # at most k rows remain, so one window over them is bounded by k
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("score").desc(), F.col("subreddit").asc()))
    )
    return ranked.select(F.col("rank").cast("int"), "subreddit", "score"), unknown


def recommend_for_favourites(
    spark: SparkSession,
    tables_dir: str,
    favourites: list[str] | None = None,
    min_comments: int = 10_000,
    k: int = 30,
) -> DataFrame:
    """Top ``k`` communities for a new user's favourites, retraining with them added.

    Default favourites: the entries, as typed, of the first profile of the favourites
    table.
    """
    if favourites is None:
        favs = read_table(spark, tables_dir, "favourites")
        first = favs.agg(F.min("profile_id")).first()[0]
        favourites = [r.favourite for r in favs.where(F.col("profile_id") == first).collect()]
    ratings = R.interactions(current(spark, tables_dir), min_comments)
    top, _ = recommend_new_user(ratings, favourites, k)
    return top


# --- recommend_for_profiles ------------------------------------------------------------------------


def recommend_for_profiles(
    spark: SparkSession, tables_dir: str, min_comments: int = 10_000, k: int = 30
) -> DataFrame:
    """Top ``k`` unseen communities for every favourites profile: train once, fold in."""
    empty = spark.createDataFrame([], "profile_id bigint, rank int, subreddit string, score double")
    ratings = R.interactions(current(spark, tables_dir), min_comments)
    f = R.train(ratings)
    if f is None:
        return empty
    favs = read_table(spark, tables_dir, "favourites").select(
        "profile_id", F.regexp_replace("favourite", r"^\s+|\s+$", "").alias("favourite")
    )
    return R.fold_in_top_k(f, favs, k)


# --- recommend_scaled -----------------------------------------------------------------------------------


def recommend_scaled(spark: SparkSession, tables_dir: str, k: int = 30, out_dir: str | None = None) -> DataFrame:
    """Top ``k`` unseen communities for every favourites profile, at any size of archive.

    Popular are the communities with more comments than the mean one. The interactions are
    stored for reuse, and favourites that match none of them are logged.
    """
    cur = current(spark, tables_dir)
    ratings = R.interactions(cur, R.mean_comments(cur))
    path = out_dir or fresh_dir(spark, "interactions")
    write_interactions(ratings, path)
    ratings = read_back(spark, path, ratings)
    favs = read_table(spark, tables_dir, "favourites").select("profile_id", F.regexp_replace("favourite", r"^\s+|\s+$", "").alias("favourite"))
    unknown = favs.join(ratings.select(F.col("subreddit").alias("favourite")), "favourite", "left_anti").groupBy("favourite").count()
    log.warning("favourites that match no popular community: %d, such as %s", unknown.count(), [r.favourite for r in unknown.orderBy("favourite").limit(20).collect()])
    f = R.train(ratings)
    if f is None:
        return spark.createDataFrame([], "profile_id bigint, rank int, subreddit string, score double")
    return R.fold_in_top_k(f, favs, k)


# --- evaluate_recommender -------------------------------------------------------------------------------


def evaluate_recommender(spark: SparkSession, tables_dir: str, k: int = 30) -> DataFrame:
    """Where the recommender, and plain popularity, rank a community hidden from each author.

    How often each has it among its first ``k`` is logged.
    """
    cur = current(spark, tables_dir)
    ranks = R.held_out_ranks(cur, R.mean_comments(cur)).checkpoint(eager=True)
    hit = ranks.agg(F.count("*").alias("n"), *[F.avg((F.col(c) <= k).cast("int")).alias(c) for c in ("popular_rank", "model_rank")]).first()
    log.info("%d authors; in the first %d: %s by popularity, %s by the model", hit.n, k, hit.popular_rank, hit.model_rank)
    return ranks


# --- favourite_check ---------------------------------------------------------------------------------

FAVOURITE_CHECK_SQL = rf"""WITH {CURRENT_COMMENTS_CTE},
acc AS (SELECT subreddit FROM cur GROUP BY 1 HAVING count(*) > 10000),
low AS (SELECT lower(subreddit) AS l, count(*) AS n, min(subreddit) AS s FROM acc GROUP BY 1),
f AS (SELECT *, regexp_replace(favourite, '^\s+|\s+$', '', 'g') AS trimmed FROM favourites)
SELECT f.profile_id, f.position, f.favourite, f.trimmed,
       CASE WHEN a.subreddit IS NOT NULL THEN 'ok' WHEN low.n = 1 THEN 'case' ELSE 'unknown' END AS status,
       CASE WHEN a.subreddit IS NULL AND low.n = 1 THEN low.s END AS suggestion
FROM f LEFT JOIN acc a ON a.subreddit = f.trimmed LEFT JOIN low ON low.l = lower(f.trimmed)"""


def check_favourites(favourites: DataFrame, accepted: DataFrame) -> DataFrame:
    """Check each favourites row: 'ok', 'case' (one accepted name differs only in case,
    given as suggestion) or 'unknown'."""
    trimmed = favourites.withColumn("trimmed", F.regexp_replace("favourite", r"^\s+|\s+$", ""))
    names = accepted.select("subreddit").distinct()
    exact = names.select(F.col("subreddit").alias("trimmed"), F.lit(True).alias("_ok"))
    folded = names.groupBy(F.lower("subreddit").alias("_l")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("subreddit").alias("_s")
    )
    j = trimmed.join(exact, "trimmed", "left").join(folded, F.lower(F.col("trimmed")) == F.col("_l"), "left")
    status = (
        F.when(F.col("_ok"), F.lit("ok")).when(F.col("_n") == 1, F.lit("case")).otherwise(F.lit("unknown"))
    )
    return j.select(
        "profile_id", "position", "favourite", "trimmed", status.alias("status"),
        F.when(F.col("_ok").isNull() & (F.col("_n") == 1), F.col("_s")).alias("suggestion"),
    )


def favourite_check(spark: SparkSession, tables_dir: str, min_comments: int = 10_000) -> DataFrame:
    """Every favourites row checked against the accepted (popular) community names."""
    accepted = popular_communities(current(spark, tables_dir), min_comments)
    return check_favourites(read_table(spark, tables_dir, "favourites"), accepted)

