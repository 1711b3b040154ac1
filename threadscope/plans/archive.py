"""Jobs on the stored archive: apply the crawls that arrive, and search what is stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadscope.functions.times import utc_month
from threadscope.operators.search import MODES, ranked
from threadscope.plans.text import SEARCH_MODES_SQL, TOKENS_SQL
from threadscope.sources.archive import Archive
from threadscope.sources.tables import read_comments, read_table
from threadscope.storage import fresh_dir

# --- apply_new_crawls -------------------------------------------------------------------------------

APPLY_NEW_CRAWLS_SQL = f"""WITH
crawls AS (SELECT id, body, retrieved_on, strftime(to_timestamp(retrieved_on) AT TIME ZONE 'UTC', '%Y-%m') AS month FROM comments),
months AS (SELECT month, row_number() OVER (ORDER BY month) AS k FROM (SELECT DISTINCT month FROM crawls)),
state AS (
  SELECT m.k, c.id, c.body FROM months m JOIN crawls c ON c.month <= m.month
  QUALIFY row_number() OVER (PARTITION BY m.k, c.id ORDER BY c.retrieved_on DESC) = 1
), post AS (
  SELECT *, lag(k) OVER w AS before, lead(k) OVER w AS after
  FROM (SELECT k, id, unnest(list_distinct({TOKENS_SQL})) AS term FROM state) WINDOW w AS (PARTITION BY id, term ORDER BY k)
), seen AS (
  SELECT k, count(*) AS ids, count(*) FILTER (WHERE first) AS fresh FROM (
    SELECT DISTINCT m.k, c.id, m.k = min(m.k) OVER (PARTITION BY c.id) AS first FROM crawls c JOIN months m USING (month)) GROUP BY k
), added AS (SELECT k, count(*) AS n FROM post WHERE before IS DISTINCT FROM k - 1 GROUP BY k),
gone AS (SELECT k + 1 AS k, count(*) AS n FROM post WHERE after IS DISTINCT FROM k + 1 GROUP BY k)
SELECT m.month AS crawl_month, s.fresh AS new_comments, s.ids - s.fresh AS replaced_comments,
       (SELECT count(*) FROM state WHERE k = m.k) AS comments_total, coalesce(a.n, 0) AS postings_added,
       coalesce(g.n, 0) AS postings_removed, (SELECT count(*) FROM post WHERE k = m.k) AS postings_total
FROM months m JOIN seen s USING (k) LEFT JOIN added a USING (k) LEFT JOIN gone g USING (k)"""

REPORT_COLUMNS = [
    "new_comments", "replaced_comments", "comments_total", "postings_added", "postings_removed", "postings_total",
]


def apply_new_crawls(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply each month's crawl to the stored archive in ``out_dir``, and report what it changed.

    The archive may hold earlier crawls; what it has seen already changes nothing. Crawls of
    several months are applied together, in one pass over the archive, and reported one by one.
    """
    archive = Archive(spark, out_dir or fresh_dir(spark, "archive"))
    version = archive.apply(read_comments(spark, tables_dir), utc_month(F.col("retrieved_on")))
    entries = archive.log().where((F.col("version") == version) & (F.col("new_comments") + F.col("replaced_comments") > 0))
    return entries.select(F.col("crawl").alias("crawl_month"), *REPORT_COLUMNS)


# --- search_archive -----------------------------------------------------------------------------------

SEARCH_ARCHIVE_SQL = SEARCH_MODES_SQL


def search_archive(spark: SparkSession, tables_dir: str, archive_dir: str | None = None, k: int = 10) -> DataFrame:
    """The ``k`` best comments for each watch term in every search mode, from stored postings.

    A search reads the postings of its own words and no comment. Without ``archive_dir`` the
    comments of ``tables_dir`` are stored and indexed first.
    """
    archive = Archive(spark, archive_dir or fresh_dir(spark, "archive"))
    if archive_dir is None:
        archive.apply(read_comments(spark, tables_dir), F.lit(None).cast("string"))
    terms = read_table(spark, tables_dir, "watch_terms")
    hits = archive.hits(terms)
    found = [ranked(hits, terms, k, mode).withColumn("mode", F.lit(mode)) for mode in MODES]
    return found[0].unionByName(found[1]).unionByName(found[2]).select("mode", "term_id", "rank", "id", "score")
