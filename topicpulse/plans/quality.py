"""Data-quality report over every input that can be malformed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicpulse.plans import collection, score_stream, snapshots, training


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected inputs counted by table and reason: ``input, reason, n``.

    Inputs are ``corpus_lines``, ``list_pages``, ``search_pages``,
    ``wire_records`` and ``snapshot_files``; snapshot files have the one
    reason ``incomplete``. Each part is a small grouped count of that
    table's rejects job.
    """
    corpus = training.corpus_rejects(spark, data_dir).select(
        F.lit("corpus_lines").alias("input"), "reason"
    )
    pages = collection.page_rejects(spark, data_dir).select(
        F.when(F.col("source") == "list", "list_pages").otherwise("search_pages").alias("input"), "reason"
    )
    records = score_stream.score_event_rejects(spark, data_dir).select(
        F.lit("wire_records").alias("input"), "reason"
    )
    files = snapshots.snapshot_rejects(spark, data_dir).select(
        F.lit("snapshot_files").alias("input"), F.lit("incomplete").alias("reason")
    )
    rows = corpus.unionByName(pages).unionByName(records).unionByName(files)
    return rows.groupBy("input", "reason").agg(F.count(F.lit(1)).alias("n"))
