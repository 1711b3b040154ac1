"""The current comments and their search postings, kept up to date crawl by crawl.

Crawls that arrive, one or several at a time, give a version of the store. A version is written
into folders of its own, and holds only what they changed:

    <root>/comments/version=<n>/...           comments that are new, or newer than stored
    <root>/postings/version=<n>/bucket=<b>/   their postings, and markers for postings that go
    <root>/log/version=<n>/                   what each crawl changed, and the totals after it

The log entry is written last, and readers go by it: a stopped load leaves nothing they can see,
and is simply repeated. Folders of a logged version are never written again, so whoever reads a
version can go on while newer ones arrive. A comment is replaced only by a later crawl of it, so
the store doesn't depend on the order of the crawls, and one that comes again changes nothing.
:meth:`Archive.compact` writes a version that holds everything, for readers to start from.

Postings are divided by a hash of the term and sorted by term, so a search reads the parts of
its own terms. Each posting carries the length of its comment, and the log has the number of
comments and tokens, which is all that a ranking needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadscope.functions.text import tokens
from threadscope.operators.corpus import current_comments
from threadscope.operators.search import TokenHits, query_terms, term_index
from threadscope.sources.tables import COMMENT_COLUMNS, COMMENT_SCHEMA
from threadscope.storage import read_parquet_if_exists

# Parts that the postings are divided into.
BUCKETS = 16
# So many search terms are looked up by a filter that reaches the scan; more are joined.
PUSHED_TERMS = 200

# One row for every comment of every crawl. Only the newest row of a comment is ``current`` and
# carries the comment; the others are there to be counted.
CHANGE_SCHEMA = T.StructType(
    [
        *COMMENT_SCHEMA.fields,
        T.StructField("crawl", T.StringType()),
        T.StructField("current", T.BooleanType()),
        T.StructField("is_new", T.BooleanType()),
        T.StructField("terms_added", T.IntegerType()),
        T.StructField("terms_removed", T.IntegerType()),
        T.StructField("more_tokens", T.IntegerType()),
        T.StructField("gone_terms", T.ArrayType(T.StringType())),
        T.StructField("version", T.IntegerType()),
    ]
)
POSTING_SCHEMA = "term string, id string, tf int, positions array<int>, dl int, retrieved_on long, version int, bucket int"
LOG_SCHEMA = (
    "crawl string, new_comments long, replaced_comments long, comments_total long, postings_added long, "
    "postings_removed long, postings_total long, tokens_total long, step int, base int, version int"
)


def _bucket(term: Column) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(BUCKETS)).cast("int")


def _age(crawled: Column) -> Column:
    """Crawl time to compare by; null is before all others."""
    return F.coalesce(crawled, F.lit(-(2**63)))


class Archive:
    """The store under ``root``; an empty one needs no preparation."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def log(self) -> DataFrame:
        """One row per version and crawl, in the columns of ``LOG_SCHEMA``."""
        if read_parquet_if_exists(self.spark, f"{self.root}/log") is None:
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.root}/log")

    def latest(self, version: int | None = None) -> Row:
        """Log entry of ``version``, or of the newest one; of an empty store if there is none."""
        entries = self.log() if version is None else self.log().where(F.col("version") == version)
        found = entries.orderBy(F.col("version").desc(), F.col("step").desc()).first()
        if found is None and version:
            raise ValueError(f"{self.root} has no version {version}")
        return found or Row(comments_total=0, postings_total=0, tokens_total=0, base=0, version=0)

    def _stored(self, table: str, schema: str | T.StructType, at: Row) -> DataFrame:
        """All rows of ``table`` that version ``at`` is made of."""
        if not at.version:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{table}").where(F.col("version").between(at.base, at.version))

    def comments(self, version: int | None = None) -> DataFrame:
        """The newest crawl of every comment, as of ``version``."""
        rows = self._stored("comments", CHANGE_SCHEMA, self.latest(version)).where("current")
        return current_comments(rows.select(*COMMENT_COLUMNS))

    def postings(self, version: int | None = None, terms: DataFrame | None = None) -> DataFrame:
        """(term, id, tf, positions, dl) as of ``version``: all, or those of ``terms`` (term)."""
        at = self.latest(version)
        rows = self._stored("postings", POSTING_SCHEMA, at)
        if terms is not None:
            # Few values come to the driver: the buckets, and the terms if they are few.
            buckets = [r.b for r in terms.select(_bucket(F.col("term")).alias("b")).distinct().collect()]
            few = [r.term for r in terms.select("term").distinct().limit(PUSHED_TERMS + 1).collect()]
            rows = rows.where(F.col("bucket").isin(buckets))
            rows = rows.where(F.col("term").isin(few)) if len(few) <= PUSHED_TERMS else rows.join(terms.select("term").distinct(), "term", "left_semi")
        if at.base == at.version:
            # One version holds each posting once, so there is nothing to merge.
            return rows.where("tf > 0").select("term", "id", "tf", "positions", "dl")
        newest = rows.groupBy("term", "id").agg(F.max(F.struct(_age(F.col("retrieved_on")), "tf", "positions", "dl")).alias("p"))
        return newest.where("p.tf > 0").select("term", "id", "p.tf", "p.positions", "p.dl")

    def hits(self, terms: DataFrame, version: int | None = None) -> TokenHits:
        """Where the words of ``terms`` (term_id, term) occur, for :func:`threadscope.operators.search.ranked`."""
        at = self.latest(version)
        words = query_terms(terms).select(F.explode("phrase").alias("term")).distinct()
        # Checkpointed, as a ranking goes over them several times.
        rows = self.postings(at.version, words).select("id", "dl", F.col("term").alias("token"), "positions").checkpoint(eager=True)
        return TokenHits(rows, at.comments_total, at.tokens_total / max(1, at.comments_total))

    def apply(self, crawled: DataFrame, crawl: Column) -> int:
        """Bring the store up to date with crawled comments; returns the new version.

        ``crawl`` names the crawl of each row. Crawls count as arriving in the order of their
        names, and each has its own entry in the log.
        """
        at = self.latest()
        version = at.version + 1
        same_id = F.col("id").eqNullSafe(F.col("old_id"))
        old = (
            self._stored("comments", CHANGE_SCHEMA, at).where("current")
            .select(F.col("id").alias("old_id"), F.struct(_age(F.col("retrieved_on")).alias("age"), "body").alias("old"))
            .join(crawled.select("id"), same_id, "left_semi")
            .groupBy("old_id").agg(F.max("old").alias("old"))
        )
        own = F.struct(_age(F.col("retrieved_on")).alias("age"), "body")
        one_crawl = Window.partitionBy("id", "crawl").orderBy(F.col("own.age").desc())
        earlier = Window.partitionBy("id").orderBy("crawl").rowsBetween(Window.unboundedPreceding, -1)
        rows = (
            # The body goes along once, in ``own``.
            crawled.select(*[c for c in COMMENT_COLUMNS if c != "body"], crawl.alias("crawl"), own.alias("own")).repartition("id")
            .withColumn("n", F.row_number().over(one_crawl)).where("n = 1")
            .join(old, same_id, "left")
            .withColumn("before", F.greatest(F.max("own").over(earlier), F.col("old")))
            .withColumn("last", F.max("own.age").over(Window.partitionBy("id")))
        )
        counts = F.col("before").isNull() | (F.col("own.age") > F.col("before.age"))
        words, before = tokens(F.col("own.body")), tokens(F.col("before.body"))
        rows = rows.withColumns({"counts": counts, "words": words, "words_before": before, "body": F.col("own.body")})
        changes = rows.withColumn("current", F.col("counts") & (F.col("own.age") == F.col("last"))).select(
            *[F.when(F.col("current"), F.col(c)).alias(c) for c in COMMENT_COLUMNS], "crawl", "current", F.col("before").isNull().alias("is_new"),
            F.when(F.col("counts"), F.size(F.array_except("words", "words_before"))).alias("terms_added"),
            F.when(F.col("counts"), F.size(F.array_except("words_before", "words"))).alias("terms_removed"),
            F.when(F.col("counts"), F.size("words") - F.size("words_before")).alias("more_tokens"),
            F.when(F.col("current"), F.array_except(tokens(F.col("old.body")), "words")).alias("gone_terms"),
        )
        stored = self._write(changes, version)
        sums = {"added": "terms_added", "removed": "terms_removed", "tokens": "more_tokens"}
        found = stored.groupBy("crawl").agg(
            F.count_if("is_new").alias("new"), F.count_if(~F.col("is_new")).alias("again"),
            *[F.coalesce(F.sum(c), F.lit(0)).alias(k) for k, c in sums.items()],
        ).collect()  # one row per crawl
        entries, comments, postings, total = [], at.comments_total, at.postings_total, at.tokens_total
        for step, n in enumerate(sorted(found, key=lambda r: (r.crawl is not None, r.crawl))):
            comments, postings, total = comments + n.new, postings + n.added - n.removed, total + n.tokens
            entries.append((n.crawl, n.new, n.again, comments, n.added, n.removed, postings, total, step, at.base or version, version))
        self._log(entries or [(None, 0, 0, comments, 0, 0, postings, total, 0, at.base or version, version)])
        return version

    def compact(self) -> int:
        """Write the whole store as one version, so that readers needn't merge earlier ones."""
        at = self.latest()
        version = at.version + 1
        self._write(self.comments(at.version).withColumns({"current": F.lit(True), "gone_terms": F.array().cast("array<string>")}), version)
        self._log([(None, 0, 0, at.comments_total, 0, 0, at.postings_total, at.tokens_total, 0, version, version)])
        return version

    def _write(self, changes: DataFrame, version: int) -> DataFrame:
        """Store changed comments with their postings as ``version``; returns the changes as stored.

        No log entry names this version yet, so nobody reads what a stopped load may have left.
        """
        changes.write.mode("overwrite").parquet(f"{self.root}/comments/version={version}")
        stored = self.spark.read.schema(CHANGE_SCHEMA).parquet(f"{self.root}/comments").where(F.col("version") == version)
        rows = stored.where("current").withColumn("dl", F.size(tokens(F.col("body"))))
        gone = rows.select(
            F.explode("gone_terms").alias("term"), "id", F.lit(0).alias("tf"), F.lit(None).cast("array<int>").alias("positions"), "dl", "retrieved_on"
        )
        (
            term_index(rows, keep=["retrieved_on", "dl"]).unionByName(gone)
            .withColumn("bucket", _bucket(F.col("term"))).hint("rebalance", "bucket").sortWithinPartitions("bucket", "term", "id")
            .write.mode("overwrite").partitionBy("bucket").parquet(f"{self.root}/postings/version={version}")
        )
        return stored

    def _log(self, entries: list[tuple]) -> None:
        """Make a version visible. Fails if another load has logged the same version meanwhile."""
        self.spark.createDataFrame(entries, LOG_SCHEMA).drop("version").coalesce(1).write.mode("errorifexists").parquet(
            f"{self.root}/log/version={entries[0][-1]}"
        )
