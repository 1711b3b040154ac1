"""Where jobs keep what they write, and how they cut long lineages.

Every written intermediate lives under the shared folder that the cluster names in
``spark.checkpoint.dir``. Jobs never invent a machine-local folder: on a cluster a
local path would be different on every executor and lost with it.
"""

from __future__ import annotations

import re
import sys
import uuid

from pyarrow import fs
from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# ``file_store`` is used inside tasks, on executors that don't have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def file_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder or file, and its path there, for tasks that write or read
    files that Spark has no format for."""
    return fs.FileSystem.from_uri(re.sub(r"^(file:)?/+", "file:///", uri))


def storage_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of the job ``name``."""
    return f"{storage_root(spark)}/threadscope/{name}/{uuid.uuid4().hex}"


def read_parquet_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    overwrite: bool = False,
    sort_within: list[str] | None = None,
) -> None:
    """Write ``df`` as Parquet; refuses to replace an existing table unless ``overwrite``."""
    out = df
    keys = (partition_by or []) + (sort_within or [])
    if keys:
        # Rebalancing puts a folder's rows together, and adaptive execution splits large folders
        # over several tasks. Unlike range partitioning it doesn't run the input twice.
        out = out.hint("rebalance", *(partition_by or [])).sortWithinPartitions(*keys)
    writer = out.write.mode("overwrite" if overwrite else "errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_back(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a table written from ``like``, with its schema (an empty table has no footer to infer from)."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def materialize(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder and read it back: a durable cut of the lineage."""
    path = fresh_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return read_back(spark, path, df)


class LoopState:
    """Materialises the state of an iterative job round by round.

    Every round is written as a reliable checkpoint into the shared checkpoint folder and
    counted. A checkpoint is the only thing that truncates the logical plan: a cached
    round still carries its whole history, and rounds that refer to earlier state twice
    would make that history grow exponentially. It also bounds what a lost executor makes
    Spark replay to a single round.
    """

    def __init__(self):
        self.rounds = 0

    def keep(self, df: DataFrame, count_where: Column | None = None) -> tuple[DataFrame, int]:
        """``df`` materialised, with its number of rows (of rows meeting ``count_where``
        when given). The count is observed while the checkpoint is written, so each
        round costs one job."""
        self.rounds += 1
        obs = Observation(f"loop-{uuid.uuid4().hex}")
        cond = F.lit(True) if count_where is None else count_where
        out = df.observe(obs, F.count(F.when(cond, F.lit(1))).alias("rows")).checkpoint(eager=True)
        return out, int(obs.get["rows"])
