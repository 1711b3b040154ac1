"""Typed tables of the archive and how to load them.

A tables folder holds one Parquet table per name (``<dir>/<name>.parquet``). The comment
schema is declared here once; readers select these columns so that Parquet scans are
pruned to what a job needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 23 stored comment columns, in table order.
COMMENT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("parent_id", T.StringType()),
        T.StructField("link_id", T.StringType()),
        T.StructField("subreddit", T.StringType()),
        T.StructField("subreddit_id", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("created_utc", T.StringType()),
        T.StructField("retrieved_on", T.LongType()),
        T.StructField("score", T.LongType()),
        T.StructField("ups", T.LongType()),
        T.StructField("downs", T.LongType()),
        T.StructField("gilded", T.LongType()),
        T.StructField("controversiality", T.LongType()),
        T.StructField("archived", T.BooleanType()),
        T.StructField("score_hidden", T.BooleanType()),
        T.StructField("edited", T.StringType()),
        T.StructField("distinguished", T.StringType()),
        T.StructField("author_flair_text", T.StringType()),
        T.StructField("author_flair_css_class", T.StringType()),
        T.StructField("likes", T.BooleanType()),
        T.StructField("num_reports", T.LongType()),
    ]
)
COMMENT_COLUMNS = [f.name for f in COMMENT_SCHEMA.fields]

SUBMISSION_COLUMNS = [
    "id", "name", "subreddit", "subreddit_id", "author", "title", "selftext", "url",
    "domain", "is_self", "over_18", "score", "created_utc", "retrieved_on", "edited",
]

DUMP_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

DELETED = "[deleted]"


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Columnar scan of one stored table (filters and projections push down to Parquet)."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored comment rows, re-crawls and repeats included."""
    return read_table(spark, tables_dir, "comments").select(*COMMENT_COLUMNS)
