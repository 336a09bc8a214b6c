"""Calibration: from a model's score to the share of positive texts among those with such a score.

The calibration is the never-decreasing function of the score with the least
squared error (isotonic regression). Scores are rounded first, so that at most
a million and one rows reach the regression, however many texts there are.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicpulse.session import materialize

DECIMALS = 6


def count_scores(scored: DataFrame) -> DataFrame:
    """``score, n_lines, n_positive, share`` for each rounded score of ``score, positive``."""
    counts = scored.groupBy(F.round("score", DECIMALS).alias("score")).agg(F.count("*").alias("n_lines"), F.count_if("positive").alias("n_positive"))
    return materialize(counts.withColumn("share", F.col("n_positive") / F.col("n_lines")), "score-counts")


def fit(counts: DataFrame) -> IsotonicRegressionModel:
    """Fit the calibration to the rows of :func:`count_scores`; there must be at least one."""
    return IsotonicRegression(featuresCol="score", labelCol="share", weightCol="n_lines", predictionCol="calibrated").fit(counts)


def steps(calibration: IsotonicRegressionModel, counts: DataFrame) -> DataFrame:
    """``score_from, score_to, calibrated, n_lines, n_positive`` for each value that the calibration takes."""
    level = calibration.transform(counts).groupBy("calibrated").agg(
        F.min("score").alias("score_from"), F.max("score").alias("score_to"), F.sum("n_lines").alias("n_lines"), F.sum("n_positive").alias("n_positive")
    )
    # Levels that differ by rounding alone have equal shares.
    return level.groupBy((F.col("n_positive") / F.col("n_lines")).alias("calibrated")).agg(
        F.min("score_from").alias("score_from"), F.max("score_to").alias("score_to"), F.sum("n_lines").alias("n_lines"), F.sum("n_positive").alias("n_positive")
    ).select("score_from", "score_to", "calibrated", "n_lines", "n_positive")


def apply(calibration: IsotonicRegressionModel, scored: DataFrame) -> DataFrame:
    """Replace ``score`` by its calibrated value; between two steps it rises evenly. Null scores stay null."""
    known = scored.withColumn("_score", F.col("score")).withColumn("score", F.coalesce("score", F.lit(0.0)))
    value = F.when(F.col("_score").isNotNull(), F.col("calibrated"))
    return calibration.transform(known).withColumn("score", value).select(scored.columns)
