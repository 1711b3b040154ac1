"""Jobs on whole discussions, and on the communities that share their commenters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadscope.operators import overlap
from threadscope.operators.reading_order import reading_order
from threadscope.plans.corpus import CURRENT_COMMENTS_CTE, current

# --- thread_reading_order -----------------------------------------------------------------------------

THREAD_READING_ORDER_SQL = f"""WITH RECURSIVE {CURRENT_COMMENTS_CTE},
known AS (
  SELECT c.link_id, c.id, p.id AS parent, {{'at': try_cast(c.created_utc AS BIGINT), 'id': c.id}} AS k
  FROM cur c LEFT JOIN cur p ON p.name = c.parent_id AND p.link_id = c.link_id
), tree AS (
  SELECT link_id, id, [k] AS path FROM known WHERE parent IS NULL
  UNION ALL SELECT n.link_id, n.id, list_append(t.path, n.k) FROM known n JOIN tree t ON n.parent = t.id
), placed AS (SELECT id, row_number() OVER (PARTITION BY link_id ORDER BY path) AS position, (len(path) - 1)::INTEGER AS indent FROM tree)
SELECT link_id, id, position, indent FROM cur LEFT JOIN placed USING (id)"""


def thread_reading_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position and indent of every current comment in its discussion, ready to print."""
    return reading_order(current(spark, tables_dir))


# --- related_communities ------------------------------------------------------------------------------

RELATED_COMMUNITIES_SQL = f"""WITH {CURRENT_COMMENTS_CTE},
m AS (SELECT DISTINCT author, subreddit FROM cur WHERE author IS NOT NULL AND author <> '[deleted]'),
n AS (SELECT subreddit, count(*) AS authors FROM m GROUP BY 1),
p AS (SELECT a.subreddit, b.subreddit AS related, count(*) AS shared FROM m a JOIN m b USING (author) WHERE a.subreddit <> b.subreddit GROUP BY 1, 2),
s AS (SELECT p.*, shared / (a.authors + b.authors - shared) AS similarity FROM p JOIN n a ON a.subreddit = p.subreddit JOIN n b ON b.subreddit = p.related)
SELECT subreddit, row_number() OVER (PARTITION BY subreddit ORDER BY similarity DESC, related)::INTEGER AS rank, related, shared, similarity
FROM s QUALIFY rank <= 10"""


def related_communities(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For every community the ``k`` others whose commenters overlap most with its own."""
    return overlap.related_communities(current(spark, tables_dir), k)
