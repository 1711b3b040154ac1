"""Sinks: rankings per community, interaction tables and bulk-index export files."""

from __future__ import annotations

import json
import sys
import uuid
from urllib.parse import quote

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadscope.operators.ranking import positions
from threadscope.storage import file_store, read_back, write_parquet

# Functions of this module run inside tasks, and travel there by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def write_rankings(
    spark: SparkSession,
    ranking: DataFrame,
    path: str,
    top: int = 20,
    text_copy: bool = False,
) -> DataFrame:
    """Store a (subreddit, author, rank, position) ranking, one sorted folder per community.

    ``<path>/ranking`` is Parquet partitioned by community and sorted by position inside
    each file; ``<path>/top`` holds the best ``top`` rows per community as a small report.
    With ``text_copy`` a bzip2 CSV copy is written to ``<path>/text`` as well. Returns the
    stored ranking, read back.
    """
    ranking_path = f"{path}/ranking"
    # Range partitioning on (community, position) splits a large community over several
    # tasks, each writing a file that covers a consecutive run of positions.
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    write_parquet(
        ranking.repartitionByRange(n, "subreddit", "position"),
        ranking_path,
        partition_by=["subreddit"],
        sort_within=["position"],
    )
    stored = read_back(spark, ranking_path, ranking.select("subreddit", "author", "rank", "position"))
    report = stored.where(F.col("position") <= top)
    write_parquet(report.repartition("subreddit"), f"{path}/top", sort_within=["subreddit", "position"])
    if text_copy:
        (
            stored.repartitionByRange(n, "subreddit", "position")
            .sortWithinPartitions("subreddit", "position")
            .write.mode("errorifexists")
            .option("compression", "bzip2")
            .partitionBy("subreddit")
            .csv(f"{path}/text")
        )
    return stored


def write_interactions(df: DataFrame, path: str) -> None:
    """Store the (user, subreddit, count) interaction table as typed Parquet."""
    write_parquet(
        df.select(F.col("user").cast("string"), F.col("subreddit").cast("string"), F.col("count").cast("double")),
        path,
        sort_within=["subreddit", "user"],
    )


def json_string(col) -> "F.Column":
    """``col`` written as a JSON string literal, quotes and escapes included."""
    return F.regexp_extract(F.to_json(F.array(col)), r"^\[(.*)\]$", 1)


def bulk_index_frames(
    accepted: DataFrame, index: str = "comments", doc_type: str = "posts", batch_size: int = 5000
) -> DataFrame:
    """Bulk-index framing of accepted dump lines: an action line, the document, a batch number.

    ``batch_no`` is floor(k / batch_size), k numbering a file's accepted lines in line
    order from 0. The numbering is spread over all tasks (a monthly file can hold tens of
    millions of lines), not done in one window per file.
    """
    action = F.concat(
        F.lit('{"index": {"_index": '),
        json_string(F.lit(index)),
        F.lit(', "_type": '),
        json_string(F.lit(doc_type)),
        F.lit(', "_id": '),
        json_string(F.col("id")),
        F.lit("}}"),
    )
    # Only the keys are numbered, so the documents aren't stored once more.
    numbered = positions(accepted.select("file_name", "line_no"), ["file_name"], [F.col("line_no")], name="_k")
    numbered = accepted.select("file_name", "line_no", "id", "value").join(numbered, ["file_name", "line_no"])
    return numbered.select(
        "file_name",
        "line_no",
        F.floor((F.col("_k") - 1) / F.lit(batch_size)).cast("bigint").alias("batch_no"),
        action.alias("action"),
        F.col("value").alias("document"),
    )


def finished_batches(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, batch_no, records) of every batch that :func:`write_bulk_requests` has finished."""
    schema = "file_name string, batch_no long, records long"
    try:
        return spark.read.schema(schema).json(f"{path}/progress")
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def write_bulk_requests(frames: DataFrame, path: str) -> DataFrame:
    """Write each batch of ``frames`` as one request file; returns all batches finished so far.

    A record is two lines, action and document. As soon as the file of a batch is complete, its
    entry is written under ``<path>/progress``, and a later run into the same ``path`` leaves out
    the batches that have one.
    """
    left = frames.join(finished_batches(frames.sparkSession, path).select("file_name", "batch_no"), ["file_name", "batch_no"], "left_anti")
    rows = left.repartition("file_name", "batch_no").sortWithinPartitions("file_name", "batch_no", "line_no")

    def write(batches):
        store, root = file_store(path)

        def put(name: str, text: str) -> None:
            # Under another name first: a file that has its own name is complete.
            store.create_dir(f"{root}/{name.rpartition('/')[0]}", recursive=True)
            folder, _, last = name.rpartition("/")
            part = f"{root}/{folder}/_{last}.{uuid.uuid4().hex}"
            with store.open_output_stream(part, compression=None) as out:
                out.write(text.encode())
            store.move(part, f"{root}/{name}")

        def finish(key: tuple[str, int], lines: list[str]) -> None:
            place = f"file_name={quote(key[0], safe='')}/batch_no={key[1]}"
            put(f"requests/{place}/request.ndjson", "".join(lines))
            entry = {"file_name": key[0], "batch_no": key[1], "records": len(lines)}
            put(f"progress/{quote(key[0], safe='')}-{key[1]}.json", json.dumps(entry) + "\n")

        key, lines = None, []
        for batch in batches:
            for file_name, batch_no, action, document in zip(*(c.to_pylist() for c in batch.columns)):
                if (file_name, batch_no) != key and lines:
                    finish(key, lines)
                    lines = []
                key = file_name, batch_no
                lines.append(f"{action}\n{document}\n")
        if lines:
            finish(key, lines)
        yield pa.RecordBatch.from_arrays([pa.array([], pa.int64())], ["none"])

    rows.select("file_name", "batch_no", "action", "document").mapInArrow(write, "none long").write.format("noop").mode("overwrite").save()
    return finished_batches(frames.sparkSession, path)
