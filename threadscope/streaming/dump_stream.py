"""Structured Streaming over arriving dump files.

Arriving dump files are landed as Parquet parts of their lines, (line_no, value), under
``<landing>/file_name=<name>/`` (:func:`land_lines`); the streams read that folder with a
file source (the file name comes back as a partition column), ``maxFilesPerTrigger``
parts per micro-batch. Every query keeps a checkpoint, so
a restart resumes after the last committed batch.

* :func:`ingest_stream` upserts each micro-batch into the keyed comment table through
  ``foreachBatch``. A batch writes only folders named by its batch id, so a replayed
  batch (after a failure, or a file landed twice) rewrites the same rows; the keyed
  winner does not depend on arrival order.
* :func:`community_activity_stream` and :func:`term_trend_stream` keep exact distinct
  counts with streaming deduplication followed by an aggregation in update mode. There
  is no watermark: late comments count in their own day or hour however late they
  arrive, which means the deduplication state holds every id seen. For large archives
  run these queries with the RocksDB state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadscope.functions.text import tokens
from threadscope.functions.times import epoch_seconds, utc_day, utc_hour
from threadscope.operators import search as S
from threadscope.sources import dump as D
from threadscope.sources.keyed import KeyedTable, not_loaded
from threadscope.sources.tables import DUMP_LINE_SCHEMA
from threadscope.storage import read_parquet_if_exists


def land_lines(lines: DataFrame, landing_dir: str) -> None:
    """Land dump lines under ``<landing>/file_name=<name>/``, appending (a file that arrives
    later is landed by another call). Range partitioning on (file, line) spreads a large
    dump file over several tasks, each writing one sorted part. Adaptive execution sizes the
    parts by their bytes, so a stream that takes some parts at a time needs few batches."""
    (
        lines.select("file_name", "line_no", "value")
        .repartitionByRange("file_name", "line_no")
        .sortWithinPartitions("file_name", "line_no")
        .write.mode("append")
        .partitionBy("file_name")
        .parquet(landing_dir)
    )


def line_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """The landed dump lines as a stream, with the declared line schema."""
    return (
        spark.readStream.schema(DUMP_LINE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing_dir)
    )


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- keyed ingest ---------------------------------------------------------------------------


def ingest_stream(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int = 1,
    available_now: bool = True,
    compact_every: int = 100,
) -> StreamingQuery:
    """Start the keyed-table load. Per micro-batch b:

    ``<out>/table/kind=batch/batch=b`` keyed rows, ``<out>/rejected/batch=b`` rejected
    lines, ``<out>/loaded/batch=b`` records loaded per file. Every ``compact_every``
    batches the table is compacted into a snapshot (a new folder), so readers merge at
    most that many batch folders on top of the latest snapshot.
    """
    table = KeyedTable(spark, f"{out_dir}/table")

    def load(batch: DataFrame, batch_id: int) -> None:
        parsed = D.parse_lines(batch).persist()
        table.upsert(D.accepted_records(parsed), batch_id)
        not_loaded(parsed).write.mode("overwrite").parquet(f"{out_dir}/rejected/batch={batch_id}")
        D.file_stats(parsed).write.mode("overwrite").parquet(f"{out_dir}/loaded/batch={batch_id}")
        parsed.unpersist()
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            table.compact(batch_id)

    writer = (
        line_stream(spark, landing_dir, files_per_trigger)
        .writeStream.foreachBatch(load)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_ingest_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, files_per_trigger: int = 1) -> KeyedTable:
    """Consume every landed file, then return the keyed table."""
    _run(ingest_stream(spark, landing_dir, out_dir, checkpoint_dir, files_per_trigger))
    return KeyedTable(spark, f"{out_dir}/table")


# --- exact distinct counts per key ----------------------------------------------------------------


def _dated(lines: DataFrame) -> DataFrame:
    """Accepted lines with an integer created time, parsed once."""
    parsed = D.parse_lines(lines)
    secs = epoch_seconds(F.col("created_utc"))
    return parsed.where(F.col("accepted") & secs.isNotNull()).withColumn("_secs", secs)


def _distinct_counts(keyed: DataFrame, keys: list[str], out_dir: str, checkpoint_dir: str) -> StreamingQuery:
    counts = keyed.dropDuplicates(keys + ["id"]).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))

    def save(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/updates/batch={batch_id}")

    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(save)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def _quarantine(lines: DataFrame, out_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Set rejected lines aside under ``<out>/rejected``, each exactly once."""
    return (
        D.rejected_lines(D.parse_lines(lines))
        .writeStream.format("parquet")
        .option("path", f"{out_dir}/rejected")
        .option("checkpointLocation", f"{checkpoint_dir}/rejected")
        .trigger(availableNow=True)
        .start()
    )


def latest_counts(spark: SparkSession, out_dir: str, keys: list[str], name: str) -> DataFrame | None:
    """Current value per key of an update-mode count stream (counts only grow)."""
    updates = read_parquet_if_exists(spark, f"{out_dir}/updates")
    if updates is None:
        return None
    return updates.groupBy(*keys).agg(F.max("n").alias(name))


def community_activity_stream(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, files_per_trigger: int = 1
) -> DataFrame:
    """Distinct comments per (subreddit, UTC day), late comments included; runs the stream
    over every landed file and returns the counts. Rejected lines go to ``<out>/rejected``."""
    _run(_quarantine(line_stream(spark, landing_dir, files_per_trigger), out_dir, checkpoint_dir))
    dated = _dated(line_stream(spark, landing_dir, files_per_trigger))
    keyed = dated.select("subreddit", utc_day(F.col("_secs")).alias("day"), "id")
    _run(_distinct_counts(keyed, ["subreddit", "day"], out_dir, checkpoint_dir))
    out = latest_counts(spark, out_dir, ["subreddit", "day"], "comments")
    if out is None:
        return spark.createDataFrame([], "subreddit string, day date, comments bigint")
    return out


def term_trend_stream(
    spark: SparkSession,
    landing_dir: str,
    terms: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int = 1,
) -> DataFrame:
    """Distinct mentioning comments per (watch term, UTC hour); returns the counts after
    every landed file is consumed. The watch list is joined to each batch."""
    dated = _dated(line_stream(spark, landing_dir, files_per_trigger))
    docs = dated.select("id", utc_hour(F.col("_secs")).alias("hour"), tokens(F.col("body")).alias("tokens"))
    hits = S.mentions(docs, terms)
    _run(_distinct_counts(hits.select("term_id", "hour", "id"), ["term_id", "hour"], out_dir, checkpoint_dir))
    out = latest_counts(spark, out_dir, ["term_id", "hour"], "mentions")
    if out is None:
        return spark.createDataFrame([], "term_id int, hour timestamp, mentions bigint")
    return out
