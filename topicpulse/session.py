"""Session helpers: table loading, the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Default upper bound on the rows of a side that may be broadcast.
DEFAULT_BROADCAST_ROWS = 2_000_000


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the SparkContext checkpoint
    folder); jobs never fall back to a machine-local temporary folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return base.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/topicpulse/{name}-{uuid.uuid4().hex}"


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows; stops counting past the limit."""
    return df.limit(limit + 1).count() <= limit


def checked_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only if it is proven small; otherwise leave it to a shuffle join.

    The check runs a bounded count, so an oversized side costs at most
    ``max_rows + 1`` rows of work before the planner falls back to a
    sort-merge or shuffled hash join (with AQE skew splitting).
    """
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df


def ensure_partitions(df: DataFrame, key: str, min_partitions: int | None = None) -> DataFrame:
    """Spread ``df`` over at least ``min_partitions`` tasks before heavy per-row work.

    A Parquet row group is read by one task, however many splits its file has,
    so the rows of each task are counted (from the files' footers). Hashing on
    a unique key spreads them without skew. Inputs whose largest task has at
    most twice its even share are left alone, so no shuffle is added on a real
    cluster layout.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    splits = df.rdd.getNumPartitions()
    if splits >= target:
        tasks = df.groupBy(F.spark_partition_id()).count()
        largest, total = tasks.agg(F.max("count"), F.sum("count")).first()
        if not total or largest * target <= 2 * total:
            return df
    return df.repartition(max(target, splits), key)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under a new folder in the shared folder and read it back.

    Used where one expensive result (such as parsed pages) feeds several
    outputs: it is computed once, survives executor loss, and the reader's
    plan starts from the written files.
    """
    spark = df.sparkSession
    path = f"{new_work_dir(spark, name)}/{name}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
