"""Influence jobs: reply pairs, who-replies-to-whom graphs and author rankings per community."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadscope.functions.times import epoch_seconds, event_time
from threadscope.operators.components import connected_components
from threadscope.operators.corpus import live_author
from threadscope.operators.pagerank import pagerank
from threadscope.operators.propagate import reply_depth
from threadscope.operators.ranking import assign_ids, positions, top_k
from threadscope.operators.replies import (
    PAIR_COLUMNS,
    active_reply_communities as _active,
    author_edges,
    comment_graph_edges as _comment_edges,
    distinct_pair_authors,
    mutual_repliers as _mutual,
    reply_pairs,
)
from threadscope.plans.corpus import CURRENT_COMMENTS_CTE, REPLY_PAIRS_CTE, current
from threadscope.sources.sinks import write_rankings
from threadscope.storage import fresh_dir, read_back, write_parquet

# --- build_reply_pairs ------------------------------------------------------------------

BUILD_REPLY_PAIRS_SQL = f"WITH {CURRENT_COMMENTS_CTE}, {REPLY_PAIRS_CTE} SELECT * FROM pairs"


def build_reply_pairs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pair every reply with its parent and store the 17-column table as Parquet for reuse."""
    pairs = reply_pairs(current(spark, tables_dir))
    path = out_dir or fresh_dir(spark, "reply_pairs")
    write_parquet(pairs, path, sort_within=["Subreddit", "OrigId"])
    return read_back(spark, path, pairs)


def pairs_of(spark: SparkSession, tables_dir: str, pairs_path: str | None = None) -> DataFrame:
    """The reply pairs: read from a table stored by :func:`build_reply_pairs` when
    ``pairs_path`` is given (computed once, reused by every influence job), else computed
    from the comments."""
    if pairs_path:
        return spark.read.parquet(pairs_path).select(*PAIR_COLUMNS)
    return reply_pairs(current(spark, tables_dir))


# --- active_reply_communities --------------------------------------------------------------

ACTIVE_REPLY_COMMUNITIES_SQL = f"""
WITH {CURRENT_COMMENTS_CTE}, {REPLY_PAIRS_CTE}
SELECT Subreddit AS subreddit, count(*) AS pairs FROM pairs GROUP BY 1 HAVING count(*) > 1000
"""


def active_reply_communities(
    spark: SparkSession, tables_dir: str, min_pairs: int = 1_000, pairs_path: str | None = None
) -> DataFrame:
    """Communities with more than ``min_pairs`` reply pairs (all authors count)."""
    return _active(pairs_of(spark, tables_dir, pairs_path), min_pairs)


def active_author_edges(pairs: DataFrame, min_pairs: float) -> DataFrame:
    """Live-author reply edges of the communities with more than ``min_pairs`` pairs.

    The threshold is counted on all pairs before deleted or null authors are dropped. The
    list of qualifying communities holds at most pairs / min_pairs names; adaptive
    execution broadcasts it when its measured size is small and splits a hot community's
    partition otherwise.
    """
    active = _active(pairs, min_pairs).select("subreddit")
    return author_edges(pairs).join(active, "subreddit", "left_semi")


# --- author_pagerank_by_community ------------------------------------------------------------

def unrolled_pagerank_sql(edges_sql: str, rounds: int = 10) -> str:
    """SQL for grouped PageRank with the rounds unrolled into materialised CTEs.

    ``edges_sql`` defines a CTE ``e(subreddit, src, dst, w)`` after the comment CTEs.
    """
    ctes = [
        edges_sql,
        "od AS (SELECT subreddit, src, sum(w) AS W FROM e GROUP BY 1, 2)",
        "sh AS (SELECT e.subreddit, e.src, e.dst, e.w / od.W AS share FROM e JOIN od USING (subreddit, src) WHERE od.W > 0)",
        "v AS (SELECT subreddit, src AS author FROM e UNION SELECT subreddit, dst FROM e)",
        "r0 AS MATERIALIZED (SELECT subreddit, author, 0.15::DOUBLE AS rank FROM v)",
    ]
    for i in range(1, rounds + 1):
        ctes.append(
            f"r{i} AS MATERIALIZED (SELECT v.subreddit, v.author, 0.15 + 0.85 * coalesce(s.x, 0) AS rank "
            f"FROM v LEFT JOIN (SELECT sh.subreddit, sh.dst, sum(r.rank * sh.share) AS x FROM sh "
            f"JOIN r{i - 1} r ON r.subreddit = sh.subreddit AND r.author = sh.src GROUP BY 1, 2) s "
            f"ON s.subreddit = v.subreddit AND s.dst = v.author)"
        )
    return (
        f"WITH {CURRENT_COMMENTS_CTE}, {REPLY_PAIRS_CTE}, " + ", ".join(ctes) + f"""
SELECT subreddit, author, rank,
       CAST(row_number() OVER (PARTITION BY subreddit ORDER BY round(rank, 6) DESC, author) AS INTEGER) AS position
FROM r{rounds}
"""
    )


_ACTIVE_EDGES = """
active AS (SELECT Subreddit FROM pairs GROUP BY 1 HAVING count(*) > 1000),
e AS (
  SELECT p.Subreddit AS subreddit, RespAuth AS src, OrigAuth AS dst, {weight} AS w
  FROM pairs p JOIN active a USING (Subreddit)
  WHERE RespAuth IS NOT NULL AND RespAuth <> '[deleted]' AND OrigAuth IS NOT NULL AND OrigAuth <> '[deleted]'
  GROUP BY 1, 2, 3
)"""

AUTHOR_PAGERANK_SQL = unrolled_pagerank_sql(_ACTIVE_EDGES.format(weight="count(*)::DOUBLE"))
WEIGHTED_AUTHOR_PAGERANK_SQL = unrolled_pagerank_sql(
    _ACTIVE_EDGES.format(weight="sum(greatest(coalesce(RespUps, 0), 0))::DOUBLE")
)


def rank_authors(edges: DataFrame, weight_col: str | None = None, iterations: int = 10, same_rank: Column | None = None) -> DataFrame:
    """PageRank of authors within each community, then positions by rank and name.

    Ranks tie where ``same_rank`` is equal, by default the rank to six decimals.

    The edge table and the ranks are each checkpointed once: the size checks, the ranking
    and the numbering are separate Spark jobs, and none of them should repeat the
    reply-pair self-join or the ranking.
    """
    edges = edges.checkpoint(eager=True)
    ranks = pagerank(edges, group_cols=["subreddit"], weight_col=weight_col, iterations=iterations)
    ranks = ranks.select("subreddit", F.col("id").alias("author"), "rank").checkpoint(eager=True)
    return positions(
        ranks,
        ["subreddit"],
        [(F.round("rank", 6) if same_rank is None else same_rank).desc(), F.col("author").asc_nulls_first()],
    ).select("subreddit", "author", "rank", F.col("position").cast("int").alias("position"))


def author_pagerank_by_community(
    spark: SparkSession,
    tables_dir: str,
    min_pairs: int = 1_000,
    out_dir: str | None = None,
    top: int = 20,
    pairs_path: str | None = None,
) -> DataFrame:
    """Ten rounds of PageRank on who-replies-to-whom in every active community.

    Writes one sorted ranking per community (``<out>/ranking/subreddit=...``) and the
    top ``top`` authors per community (``<out>/top``); returns the full ranking.
    """
    pairs = pairs_of(spark, tables_dir, pairs_path)
    ranking = rank_authors(active_author_edges(pairs, min_pairs))
    path = out_dir or fresh_dir(spark, "author_pagerank")
    return write_rankings(spark, ranking, path, top=top)


COMMUNITY_PAGERANK_SCALED_SQL = unrolled_pagerank_sql(
    _ACTIVE_EDGES.format(weight="count(*)::DOUBLE").replace(
        "count(*) > 1000", "count(*) > (SELECT count(*) / count(DISTINCT Subreddit) FROM pairs)"
    )
).replace("round(rank, 6)", "round(ln(rank), 11)")

# --- community_pagerank_scaled -------------------------------------------------------------------


def community_pagerank_scaled(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, top: int = 20, pairs_path: str | None = None
) -> DataFrame:
    """PageRank in every community with more reply pairs than the mean community has.

    The threshold follows the archive, so small archives have active communities too, and
    doubling an archive leaves them the same. Writes what
    :func:`author_pagerank_by_community` writes.
    """
    pairs = pairs_of(spark, tables_dir, pairs_path).checkpoint(eager=True)
    per_community = _active(pairs, 0)
    mean = per_community.agg(F.avg("pairs")).first()[0] or 0.0
    ranking = rank_authors(active_author_edges(pairs, mean), same_rank=F.round(F.log("rank"), 11))
    return write_rankings(spark, ranking, out_dir or fresh_dir(spark, "scaled_pagerank"), top=top)


# --- archive_influence ---------------------------------------------------------------------------

_ALL_EDGES = """e AS (
  SELECT '' AS subreddit, RespAuth AS src, OrigAuth AS dst, {weight} AS w FROM pairs
  WHERE RespAuth IS NOT NULL AND RespAuth <> '[deleted]' AND OrigAuth IS NOT NULL AND OrigAuth <> '[deleted]'
  GROUP BY 1, 2, 3
)"""

ARCHIVE_INFLUENCE_SQL = f"""
SELECT a.author, a.rank, b.rank AS score_rank
FROM ({unrolled_pagerank_sql(_ALL_EDGES.format(weight="count(*)::DOUBLE"))}) a
JOIN ({unrolled_pagerank_sql(_ALL_EDGES.format(weight="sum(greatest(coalesce(RespScore, 0), 0))::DOUBLE"))}) b USING (author)"""


def archive_influence(spark: SparkSession, tables_dir: str, pairs_path: str | None = None) -> DataFrame:
    """PageRank of all authors over the replies of the whole archive: ``rank`` counts every
    reply alike, ``score_rank`` weights it by its score (negative scores count as 0)."""
    pairs = pairs_of(spark, tables_dir, pairs_path)
    edges = author_edges(pairs, weight="RespScore").drop("subreddit").checkpoint(eager=True)
    plain = pagerank(edges).select(F.col("id").alias("author"), "rank")
    by_score = pagerank(edges, weight_col="weight").select(F.col("id").alias("author"), F.col("rank").alias("score_rank"))
    return plain.join(by_score, "author")


# --- gold_pagerank ---------------------------------------------------------------------------------

GOLD_PAGERANK_SQL = f"""
WITH {CURRENT_COMMENTS_CTE}, {REPLY_PAIRS_CTE}, {_ALL_EDGES.format(weight="count(*)::DOUBLE")},
sh AS (SELECT src, dst, w / sum(w) OVER (PARTITION BY src) AS share FROM e),
given AS (SELECT author, sum(greatest(coalesce(gilded, 0), 0))::BIGINT AS gold FROM cur GROUP BY 1),
a AS (SELECT author, coalesce(gold, 0) AS gold FROM (SELECT src AS author FROM e UNION SELECT dst FROM e) LEFT JOIN given USING (author)),
v AS MATERIALIZED (
  SELECT author, gold, 0.15 * CASE WHEN sum(gold) OVER () = 0 THEN 1 ELSE count(*) OVER () * gold::DOUBLE / sum(gold) OVER () END AS base FROM a
),
r0 AS MATERIALIZED (SELECT author, base AS rank FROM v), """ + ", ".join(
    f"""
r{i} AS MATERIALIZED (
  SELECT author, base + 0.85 * coalesce(x, 0) AS rank
  FROM v LEFT JOIN (SELECT dst AS author, sum(rank * share) AS x FROM sh JOIN r{i - 1} r ON r.author = sh.src GROUP BY 1) USING (author)
)"""
    for i in range(1, 11)
) + """
SELECT author, gold, rank FROM v JOIN r10 USING (author)"""


def gold_pagerank(spark: SparkSession, tables_dir: str, pairs_path: str | None = None) -> DataFrame:
    """PageRank of all authors with gold as its source: rank starts at authors whose comments were
    given gold, in proportion to it, and flows to those they reply to.

    Gold counts over all current comments of an author, negative and missing values as 0. Ranks of n authors start from
    0.15 x n in all; without any gold, every author is an equal source.
    """
    edges = author_edges(pairs_of(spark, tables_dir, pairs_path)).select("src", "dst").checkpoint(eager=True)
    given = (
        current(spark, tables_dir).where(live_author("author")).groupBy("author")
        .agg(F.sum(F.greatest(F.coalesce("gilded", F.lit(0)), F.lit(0))).alias("gold"))
    )
    authors = edges.select(F.explode(F.array("src", "dst")).alias("author")).distinct().join(given, "author", "left")
    authors = authors.select("author", F.coalesce("gold", F.lit(0)).cast("long").alias("gold")).checkpoint(eager=True)
    total, n = authors.agg(F.sum("gold")).scalar(), authors.agg(F.count(F.lit(1))).scalar()
    source = F.when(total > 0, n * F.col("gold").cast("double") / total).otherwise(1.0)
    ranks = pagerank(edges, authors.select(F.col("author").alias("id"), source.alias("source")), source_col="source")
    return authors.join(ranks.withColumnRenamed("id", "author"), "author").select("author", "gold", "rank")


# --- weighted_author_pagerank --------------------------------------------------------------------


def weighted_author_pagerank(
    spark: SparkSession, tables_dir: str, min_pairs: int = 1_000, pairs_path: str | None = None
) -> DataFrame:
    """PageRank per active community with each reply edge weighted by the reply's upvotes."""
    pairs = pairs_of(spark, tables_dir, pairs_path)
    return rank_authors(active_author_edges(pairs, min_pairs), weight_col="weight")


# --- author_dictionary ---------------------------------------------------------------------------


def author_dictionary(spark: SparkSession, tables_dir: str, pairs_path: str | None = None) -> DataFrame:
    """Dense, stable ids 0..n-1 for the live authors on either side of a reply pair."""
    authors = distinct_pair_authors(pairs_of(spark, tables_dir, pairs_path))
    return assign_ids(authors, ["author"], name="id")


# --- reply_graph_components ------------------------------------------------------------------------


REPLY_GRAPH_COMPONENTS_SQL = f"""WITH RECURSIVE {CURRENT_COMMENTS_CTE}, {REPLY_PAIRS_CTE},
active AS (SELECT Subreddit FROM pairs GROUP BY 1 HAVING count(*) > 1000),
e AS (
  SELECT p.Subreddit AS subreddit, RespAuth AS src, OrigAuth AS dst FROM pairs p JOIN active a USING (Subreddit)
  WHERE RespAuth IS NOT NULL AND RespAuth <> '[deleted]' AND OrigAuth IS NOT NULL AND OrigAuth <> '[deleted]'
),
und AS (SELECT subreddit, src AS a, dst AS b FROM e UNION SELECT subreddit, dst, src FROM e),
cc(subreddit, author, comp) AS (
  SELECT DISTINCT subreddit, a, a FROM und
  UNION SELECT u.subreddit, u.b, cc.comp FROM cc JOIN und u ON u.subreddit = cc.subreddit AND u.a = cc.author
)
SELECT subreddit, author, min(comp) AS component FROM cc GROUP BY 1, 2"""


def reply_graph_components(
    spark: SparkSession, tables_dir: str, min_pairs: int = 1_000, pairs_path: str | None = None
) -> DataFrame:
    """Weakly connected author groups of each active community's reply graph.

    Components are labelled by their smallest author name; all communities converge in
    the same rounds, keyed by (subreddit, author).
    """
    pairs = pairs_of(spark, tables_dir, pairs_path)
    # checkpointed: the size check and the solve are separate jobs over these edges
    edges = active_author_edges(pairs, min_pairs).select("subreddit", "src", "dst").checkpoint(eager=True)
    labels = connected_components(edges, group_cols=["subreddit"])
    return labels.select("subreddit", F.col("id").alias("author"), "component")


# --- mutual_repliers -----------------------------------------------------------------------------

MUTUAL_REPLIERS_SQL = f"""
WITH {CURRENT_COMMENTS_CTE}, {REPLY_PAIRS_CTE},
e AS (
  SELECT Subreddit AS subreddit, RespAuth AS src, OrigAuth AS dst, count(*) AS n FROM pairs
  WHERE RespAuth IS NOT NULL AND RespAuth <> '[deleted]' AND OrigAuth IS NOT NULL
    AND OrigAuth <> '[deleted]' AND RespAuth <> OrigAuth
  GROUP BY 1, 2, 3
)
SELECT a.subreddit, a.src AS author_a, a.dst AS author_b, a.n AS a_to_b, b.n AS b_to_a
FROM e a JOIN e b ON a.subreddit = b.subreddit AND a.src = b.dst AND a.dst = b.src
WHERE a.src < a.dst
"""


def mutual_repliers(spark: SparkSession, tables_dir: str, pairs_path: str | None = None) -> DataFrame:
    """Author pairs in one community who replied to each other in both directions."""
    pairs = pairs_of(spark, tables_dir, pairs_path)
    return _mutual(author_edges(pairs)).select("subreddit", "author_a", "author_b", "a_to_b", "b_to_a")


# --- comment_graph_edges ---------------------------------------------------------------------------

COMMENT_GRAPH_EDGES_SQL = f"""
WITH {CURRENT_COMMENTS_CTE}
SELECT name AS src, parent_id AS dst, 1.0::DOUBLE AS weight FROM cur WHERE parent_id IS NOT NULL
"""


def comment_graph_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The comment graph: each comment to its parent comment or thread, weight 1.0."""
    return _comment_edges(current(spark, tables_dir))


# --- thread_reply_depth ------------------------------------------------------------------------------

THREAD_REPLY_DEPTH_SQL = f"""
WITH RECURSIVE {CURRENT_COMMENTS_CTE},
walk(id, name, depth, top_name) AS (
  SELECT id, name, 0, name FROM cur WHERE parent_id LIKE 't3\\_%' ESCAPE '\\'
  UNION ALL
  SELECT c.id, c.name, w.depth + 1, w.top_name FROM cur c JOIN walk w ON c.parent_id = w.name
)
SELECT c.id, c.link_id, w.depth::INTEGER AS depth, w.top_name
FROM cur c LEFT JOIN walk w ON w.id = c.id
"""


def thread_reply_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Depth and top-level ancestor of every comment, by pointer jumping to a fixpoint."""
    return reply_depth(current(spark, tables_dir))


def top_authors(ranking: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best-ranked authors of every community."""
    return top_k(ranking, ["subreddit"], [F.col("position")], k, name="_top").drop("_top")


# --- author_activity ----------------------------------------------------------------------------

AUTHOR_ACTIVITY_SQL = f"""WITH {CURRENT_COMMENTS_CTE}, {REPLY_PAIRS_CTE},
live AS (SELECT * FROM cur WHERE author IS NOT NULL AND author <> '[deleted]'),
got AS (SELECT OrigAuth AS author, count(*) AS n FROM pairs GROUP BY 1)
SELECT l.author, count(*) AS comments, count(DISTINCT l.subreddit) AS communities,
       to_timestamp(min(try_cast(l.created_utc AS BIGINT))) AS first_ts,
       to_timestamp(max(try_cast(l.created_utc AS BIGINT))) AS last_ts,
       coalesce(any_value(got.n), 0)::BIGINT AS replies_received
FROM live l LEFT JOIN got USING (author) GROUP BY l.author"""


def author_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per live author: current comments, communities, first and last comment time, and
    replies received (reply pairs whose parent is theirs).

    The replies are counted per author before the join, so a prolific author is one row
    on each side of it.
    """
    cur = current(spark, tables_dir)
    secs = epoch_seconds(F.col("created_utc"))
    own = (
        cur.where(live_author())
        .groupBy("author")
        .agg(
            F.count(F.lit(1)).alias("comments"),
            F.count_distinct("subreddit").alias("communities"),
            event_time(F.min(secs)).alias("first_ts"),
            event_time(F.max(secs)).alias("last_ts"),
        )
    )
    received = reply_pairs(cur).groupBy(F.col("OrigAuth").alias("author")).agg(
        F.count(F.lit(1)).alias("replies_received")
    )
    return own.join(received, "author", "left").select(
        "author", "comments", "communities", "first_ts", "last_ts",
        F.coalesce("replies_received", F.lit(0)).cast("bigint").alias("replies_received"),
    )


# --- reply_depth_histogram ------------------------------------------------------------------------

REPLY_DEPTH_HISTOGRAM_SQL = f"""WITH RECURSIVE {CURRENT_COMMENTS_CTE},
walk(id, name, depth) AS (
  SELECT id, name, 0 FROM cur WHERE parent_id LIKE 't3\\_%' ESCAPE '\\'
  UNION ALL
  SELECT c.id, c.name, w.depth + 1 FROM cur c JOIN walk w ON c.parent_id = w.name
)
SELECT c.subreddit, w.depth::INTEGER AS depth, count(*) AS comments
FROM cur c LEFT JOIN walk w USING (id) GROUP BY 1, 2"""


def reply_depth_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comments per community and reply depth (null depth: not reachable from a thread)."""
    cur = current(spark, tables_dir)
    depth = reply_depth(cur).select("id", "depth")
    return (
        cur.select("id", "subreddit")
        .join(depth, "id")
        .groupBy("subreddit", "depth")
        .agg(F.count(F.lit(1)).alias("comments"))
    )


# --- newcomer_return -----------------------------------------------------------------------------

NEWCOMER_RETURN_SQL = f"""WITH {CURRENT_COMMENTS_CTE},
own AS (
  SELECT *, row_number() OVER (PARTITION BY subreddit, author ORDER BY CAST(created_utc AS BIGINT), id) AS k,
         count(*) OVER (PARTITION BY subreddit, author) AS n
  FROM cur WHERE author IS NOT NULL AND author <> '[deleted]'
)
SELECT subreddit, got_reply, count(*) AS newcomers, count(*) FILTER (WHERE n > 1) AS returned
FROM (SELECT subreddit, n, EXISTS (SELECT 1 FROM cur r WHERE r.parent_id = own.name AND r.author IS DISTINCT FROM own.author) AS got_reply
      FROM own WHERE k = 1)
GROUP BY 1, 2"""


def newcomer_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newcomers per community and how many came back, apart for those whose first comment
    drew a reply from somebody else and those who got none."""
    cur = current(spark, tables_dir).select("id", "name", "parent_id", "subreddit", "author", "created_utc")
    first = F.min(F.struct(epoch_seconds(F.col("created_utc")).alias("at"), "id", "name")).alias("first")
    newcomers = (
        cur.where(live_author("author"))
        .groupBy("subreddit", "author")
        .agg(first, F.count(F.lit(1)).alias("n"))
        .select("subreddit", "author", "n", F.col("first.name").alias("name"))
    )
    # A comment may have any number of replies: two names tell whether one is from another author.
    deleted = F.coalesce(F.col("author"), F.lit("[deleted]"))
    replies = cur.where("parent_id is not null").groupBy(F.col("parent_id").alias("name")).agg(
        F.min(deleted).alias("least"), F.max(deleted).alias("greatest")
    )
    got_reply = F.coalesce((F.col("least") != F.col("author")) | (F.col("greatest") != F.col("author")), F.lit(False))
    return (
        newcomers.join(replies, "name", "left")
        .groupBy("subreddit", got_reply.alias("got_reply"))
        .agg(F.count(F.lit(1)).alias("newcomers"), F.count(F.when(F.col("n") > 1, 1)).alias("returned"))
    )
