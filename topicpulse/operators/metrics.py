"""Evaluation of predictions: confusion counts, per-class report, accuracy.

Each starts from ``label, prediction`` rows and reduces them with one
partial aggregate to the confusion counts (at most classes^2 rows); the
rest is arithmetic on that small table, with no collect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def confusion_counts(pred: DataFrame) -> DataFrame:
    """``label, prediction, n`` for every pair that occurs."""
    return pred.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n"))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def classification_report(pred: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per label, plus ``macro avg`` and ``weighted avg`` rows.

    A label appears when it is a true label or a prediction. Any ratio with
    a zero denominator is 0. Both mean rows carry the number of lines as
    their support.
    """
    cm = confusion_counts(pred)
    per_true = cm.groupBy(F.col("label").alias("c")).agg(
        F.sum("n").alias("support"),
        F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0)).alias("tp"),
    )
    per_pred = cm.groupBy(F.col("prediction").alias("c")).agg(F.sum("n").alias("predicted"))
    per = per_true.join(per_pred, "c", "full").select(
        "c",
        F.coalesce("support", F.lit(0)).cast("long").alias("support"),
        F.coalesce("tp", F.lit(0)).alias("tp"),
        F.coalesce("predicted", F.lit(0)).alias("predicted"),
    )
    p = _ratio(F.col("tp"), F.col("predicted"))
    r = _ratio(F.col("tp"), F.col("support"))
    rows = per.select(
        F.col("c").cast("string").alias("row"),
        p.alias("precision"),
        r.alias("recall"),
        F.when(p + r == 0, F.lit(0.0)).otherwise(2 * p * r / (p + r)).alias("f1"),
        "support",
    )
    means = rows.agg(
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.sum("support").alias("n"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"),
    )
    macro = means.select(
        F.lit("macro avg").alias("row"), F.col("mp").alias("precision"),
        F.col("mr").alias("recall"), F.col("mf").alias("f1"), F.col("n").cast("long").alias("support"),
    )
    weighted = means.select(
        F.lit("weighted avg").alias("row"), _ratio(F.col("wp"), F.col("n")).alias("precision"),
        _ratio(F.col("wr"), F.col("n")).alias("recall"), _ratio(F.col("wf"), F.col("n")).alias("f1"),
        F.col("n").cast("long").alias("support"),
    )
    # An empty prediction table gives no class rows and no mean rows.
    return rows.unionByName(macro.where(F.col("support").isNotNull())).unionByName(
        weighted.where(F.col("support").isNotNull())
    )


def accuracy(pred: DataFrame) -> DataFrame:
    """``n_test, n_correct, accuracy`` in one row; accuracy is null with no lines."""
    return pred.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count(F.when(F.col("label") == F.col("prediction"), 1)).alias("n_correct"),
    ).select(
        "n_test", "n_correct",
        F.when(F.col("n_test") > 0, F.col("n_correct") / F.col("n_test")).alias("accuracy"),
    )


def accuracy_report_row(pred: DataFrame) -> DataFrame:
    """The ``accuracy`` row of an evaluation report: f1 holds the accuracy, support the line count."""
    return accuracy(pred).select(
        F.lit("accuracy").alias("row"), F.lit(None).cast("double").alias("precision"),
        F.lit(None).cast("double").alias("recall"),
        F.coalesce(F.col("accuracy"), F.lit(0.0)).alias("f1"), F.col("n_test").alias("support"),
    )
