"""Corpus exploration jobs: table profiles, community sizes and quick looks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadscope.functions.ids import hash_id, kind_code, kind_name
from threadscope.functions.times import epoch_seconds, event_time
from threadscope.operators import corpus as C
from threadscope.operators.ranking import positions
from threadscope.operators.replies import PAIR_COLUMNS, reply_pairs
from threadscope.operators.sketches import approx_authors
from threadscope.operators.sketches import approx_score_quantiles as approx_quantiles
from threadscope.sources.tables import (
    COMMENT_COLUMNS,
    SUBMISSION_COLUMNS,
    read_comments,
    read_table,
)
from threadscope.storage import fresh_dir, read_back, write_parquet

# SQL text shared by the statements below: the newest crawl of every comment.
CURRENT_COMMENTS_CTE = """
cur AS (
  SELECT * FROM comments
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) = 1
)"""

REPLY_PAIRS_CTE = """
pairs AS (
  SELECT p.subreddit AS Subreddit, p.name AS OrigId, r.name AS RespId,
         p.author AS OrigAuth, r.author AS RespAuth, p.score AS OrigScore, r.score AS RespScore,
         p.likes AS OrigLikes, r.likes AS RespLikes, p.num_reports AS OrigReports,
         r.num_reports AS RespReports, p.ups AS OrigUps, r.ups AS RespUps,
         p.downs AS OrigDowns, r.downs AS RespDowns,
         p.controversiality AS OrigControv, r.controversiality AS RespControv
  FROM cur p JOIN cur r ON r.parent_id = p.name
)"""


def current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest crawl of every stored comment."""
    return C.current_comments(read_comments(spark, tables_dir))


TABLES = [
    "comments", "dump_lines", "dump_manifest", "upload_progress", "submissions", "favourites",
    "sentiment_responses", "lexicon", "watch_terms", "edge_lines", "graph_vertices",
]


def register_views(spark: SparkSession, tables_dir: str, names: list[str] | None = None) -> list[str]:
    """Expose stored tables to ad-hoc SQL as temporary views named after them; the
    current comments are exposed as ``current_comments``."""
    registered = []
    for name in names or TABLES:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)
        registered.append(name)
    current(spark, tables_dir).createOrReplaceTempView("current_comments")
    return registered + ["current_comments"]


def comments_in(spark: SparkSession, tables_dir: str, subreddit: str) -> DataFrame:
    """Ad-hoc SQL with a bound parameter (never a name spliced into the text): the
    current comments of one community."""
    register_views(spark, tables_dir, ["comments"])
    return spark.sql(
        "SELECT id, author, score, created_utc FROM current_comments WHERE subreddit = :name",
        args={"name": subreddit},
    )


# --- corpus_profile -------------------------------------------------------------------

CORPUS_PROFILE_SQL = f"""
WITH {CURRENT_COMMENTS_CTE}, {REPLY_PAIRS_CTE}
SELECT 'comments' AS table_name, (SELECT count(*) FROM comments) AS rows, 23 AS columns
UNION ALL SELECT 'current_comments', (SELECT count(*) FROM cur), 23
UNION ALL SELECT 'reply_pairs', (SELECT count(*) FROM pairs), 17
"""


def corpus_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and columns of the stored comments, the current comments and the reply pairs."""
    stored = read_comments(spark, tables_dir)
    cur = C.current_comments(stored)
    pairs = reply_pairs(cur)

    def profile(name: str, df: DataFrame, ncols: int) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", F.lit(ncols).cast("int").alias("columns")
        )

    # One current row per distinct id (a null id is one row too): a distinct count of the
    # stored ids gives it without reducing whole rows to their newest crawl.
    current_rows = stored.agg(
        (
            F.count_distinct("id")
            + F.coalesce(F.max(F.when(F.col("id").isNull(), 1).otherwise(0)), F.lit(0))
        ).cast("bigint").alias("rows")
    ).select(F.lit("current_comments").alias("table_name"), "rows", F.lit(len(COMMENT_COLUMNS)).alias("columns"))
    return (
        profile("comments", stored.select("id"), len(COMMENT_COLUMNS))
        .unionByName(current_rows)
        .unionByName(profile("reply_pairs", pairs.select("RespId"), len(PAIR_COLUMNS)))
    )


# --- community_counts ---------------------------------------------------------------

COMMUNITY_COUNTS_SQL = f"""
WITH {CURRENT_COMMENTS_CTE}
SELECT subreddit, count(*) AS comments,
       CAST(row_number() OVER (ORDER BY count(*) DESC, subreddit) AS INTEGER) AS position
FROM cur GROUP BY subreddit
"""


def community_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current comments per community; position 1 is the largest, ties by name."""
    counts = C.community_counts(current(spark, tables_dir))
    ranked = positions(counts, [], [F.col("comments").desc(), F.col("subreddit").asc_nulls_first()])
    return ranked.withColumn("position", F.col("position").cast("int"))


# --- distinct_communities ---------------------------------------------------------------

DISTINCT_COMMUNITIES_SQL = """
SELECT (SELECT count(*) FROM (SELECT DISTINCT subreddit_id FROM comments)) AS community_ids,
       (SELECT count(*) FROM (SELECT DISTINCT subreddit FROM comments)) AS names
"""


def distinct_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact numbers of distinct community ids (null counts once) and names."""
    return C.distinct_communities(read_comments(spark, tables_dir))


# --- popular_communities -----------------------------------------------------------------

POPULAR_COMMUNITIES_SQL = f"""
WITH {CURRENT_COMMENTS_CTE}
SELECT subreddit, count(*) AS comments FROM cur GROUP BY subreddit HAVING count(*) > 10000
"""


def popular_communities(spark: SparkSession, tables_dir: str, min_comments: int = 10_000) -> DataFrame:
    """Communities with more than ``min_comments`` current comments (the recommender's scope)."""
    return C.popular_communities(current(spark, tables_dir), min_comments)


# --- current_comments ---------------------------------------------------------------------

CURRENT_COMMENTS_SQL = f"""
WITH {CURRENT_COMMENTS_CTE}
SELECT *, to_timestamp(try_cast(created_utc AS BIGINT)) AS created_ts,
       strftime(to_timestamp(try_cast(created_utc AS BIGINT)) AT TIME ZONE 'UTC', '%Y-%m') AS month
FROM cur
"""


def current_comments(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The newest version of each comment, written partitioned by month to a new folder."""
    merged = C.with_event_time(current(spark, tables_dir))
    path = out_dir or fresh_dir(spark, "current_comments")
    write_parquet(merged, path, partition_by=["month"], sort_within=["subreddit", "id"])
    return read_back(spark, path, merged)


# --- community_profile --------------------------------------------------------------------

COMMUNITY_PROFILE_SQL = f"""
WITH {CURRENT_COMMENTS_CTE}, {REPLY_PAIRS_CTE},
base AS (
  SELECT subreddit, count(*) AS comments,
         count(DISTINCT CASE WHEN author IS NOT NULL AND author <> '[deleted]' THEN author END) AS live_authors,
         avg(CASE WHEN author = '[deleted]' THEN 1.0 ELSE 0.0 END)::DOUBLE AS deleted_share,
         count(*) FILTER (WHERE parent_id LIKE 't3\\_%' ESCAPE '\\') AS top_level,
         avg(score)::DOUBLE AS mean_score
  FROM cur GROUP BY subreddit
), pc AS (SELECT Subreddit AS subreddit, count(*) AS n FROM pairs GROUP BY 1)
SELECT b.subreddit, b.comments, b.live_authors, b.deleted_share, b.top_level,
       coalesce(pc.n, 0)::BIGINT AS reply_pairs, b.mean_score
FROM base b LEFT JOIN pc ON pc.subreddit IS NOT DISTINCT FROM b.subreddit
"""


def community_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, live authors, deleted share, top-level comments, reply pairs, mean score."""
    cur = current(spark, tables_dir)
    return C.community_profile(cur, reply_pairs(cur))


# --- preview_rows ---------------------------------------------------------------------------

PREVIEW_ROWS_SQL = f"""
WITH {CURRENT_COMMENTS_CTE}
SELECT CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS position, id, link_id, subreddit,
       author, created_utc, score
FROM cur ORDER BY id LIMIT 20
"""


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` current comments in id order (a top-n, so Spark keeps n rows per task)."""
    cur = current(spark, tables_dir).select(
        "id", "link_id", "subreddit", "author", "created_utc", "score"
    )
    first = cur.orderBy(F.col("id").asc_nulls_first()).limit(n)
    # At most n rows remain, so numbering them in one task is bounded by the parameter.
    numbered = first.withColumn(
        "position", F.row_number().over(Window.orderBy(F.col("id").asc_nulls_first()))
    )
    return numbered.select("position", "id", "link_id", "subreddit", "author", "created_utc", "score")


# --- entity_kind ---------------------------------------------------------------------------

ENTITY_KIND_SQL = """
WITH v AS (
  SELECT name AS value FROM comments UNION SELECT parent_id FROM comments
  UNION SELECT link_id FROM comments UNION SELECT subreddit_id FROM comments
), k AS (
  SELECT value, CASE WHEN regexp_matches(value, '^t[0-9]_') THEN CAST(substr(value, 2, 1) AS INTEGER)
                     ELSE 0 END AS kind_code FROM v
)
SELECT value, kind_code,
       CASE kind_code WHEN 1 THEN 'Comment' WHEN 2 THEN 'Account' WHEN 3 THEN 'Link'
                      WHEN 4 THEN 'Message' WHEN 5 THEN 'Subreddit' WHEN 6 THEN 'Award'
                      WHEN 8 THEN 'PromoCampaign' ELSE 'Unknown' END AS kind
FROM k
"""


def entity_kind(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kind code and kind name of every distinct id-like value of the comment table."""
    comments = read_table(spark, tables_dir, "comments")
    values = comments.select(
        F.explode(F.array("name", "parent_id", "link_id", "subreddit_id")).alias("value")
    ).distinct()
    code = kind_code(F.col("value"))
    return values.select("value", code.alias("kind_code"), kind_name(code).alias("kind"))


# --- hash_ids ---------------------------------------------------------------------------------

HASH_IDS_SQL = """
WITH v AS (
  SELECT DISTINCT 'user' AS kind, author AS value FROM comments WHERE author IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'community', subreddit FROM comments WHERE subreddit IS NOT NULL
), h AS (
  SELECT kind, value,
         CAST(CAST(('0x' || substr(md5(value), 1, 15)) AS UBIGINT) % 1000000000 AS BIGINT) AS hash
  FROM v
)
SELECT kind, value, hash, count(*) OVER (PARTITION BY kind, hash) > 1 AS collides FROM h
"""


def hash_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nine-digit hash of every distinct author and community name, with collision flags.

    Collisions are found by counting values per (kind, hash) and joining the count back,
    so no hash bucket is gathered into a window.
    """
    comments = read_table(spark, tables_dir, "comments")
    values = (
        comments.select(F.lit("user").alias("kind"), F.col("author").alias("value"))
        .union(comments.select(F.lit("community").alias("kind"), F.col("subreddit").alias("value")))
        .where(F.col("value").isNotNull())
        .distinct()
        .withColumn("hash", hash_id(F.col("value")))
    )
    shared = values.groupBy("kind", "hash").agg(F.count(F.lit(1)).alias("_n"))
    return values.join(shared, ["kind", "hash"]).select(
        "kind", "value", "hash", (F.col("_n") > 1).alias("collides")
    )


# --- thread_summary ------------------------------------------------------------------------------

THREAD_SUMMARY_SQL = f"""
WITH {CURRENT_COMMENTS_CTE},
subs AS (
  SELECT * FROM submissions
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) = 1
), agg AS (
  SELECT link_id, count(*) AS comments,
         count(DISTINCT CASE WHEN author IS NOT NULL AND author <> '[deleted]' THEN author END) AS authors,
         to_timestamp(min(try_cast(created_utc AS BIGINT))) AS first_comment_ts,
         to_timestamp(max(try_cast(created_utc AS BIGINT))) AS last_comment_ts
  FROM cur GROUP BY link_id
)
SELECT 't3_' || s.id AS link_id, s.subreddit, s.title, coalesce(a.comments, 0) AS comments,
       coalesce(a.authors, 0) AS authors, a.first_comment_ts, a.last_comment_ts
FROM subs s LEFT JOIN agg a ON a.link_id = 't3_' || s.id
"""


def thread_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each submitted thread with its title, comment count, author count and time range.

    Comments are aggregated per thread before the join, so a very large thread becomes
    one row before it meets the submissions.
    """
    subs = read_table(spark, tables_dir, "submissions").select(*SUBMISSION_COLUMNS)
    subs = C.current_comments(subs).select(
        F.concat(F.lit("t3_"), F.col("id")).alias("link_id"), "subreddit", "title"
    )
    secs = epoch_seconds(F.col("created_utc"))
    per_thread = (
        current(spark, tables_dir)
        .groupBy("link_id")
        .agg(
            F.count(F.lit(1)).alias("comments"),
            F.count_distinct(F.when(C.live_author(), F.col("author"))).alias("authors"),
            event_time(F.min(secs)).alias("first_comment_ts"),
            event_time(F.max(secs)).alias("last_comment_ts"),
        )
    )
    return subs.join(per_thread, "link_id", "left").select(
        "link_id",
        "subreddit",
        "title",
        F.coalesce("comments", F.lit(0)).cast("bigint").alias("comments"),
        F.coalesce("authors", F.lit(0)).cast("bigint").alias("authors"),
        "first_comment_ts",
        "last_comment_ts",
    )


# --- approx_authors_per_community, approx_score_quantiles -------------------------------------------


def approx_authors_per_community(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct live authors per community, estimated within about 1% (HyperLogLog++)."""
    return approx_authors(current(spark, tables_dir))


def approx_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th percentile score per community (Greenwald-Khanna, rank error 1e-4 n)."""
    return approx_quantiles(current(spark, tables_dir))
