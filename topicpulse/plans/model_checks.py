"""Jobs that judge the sentiment model: its smoothing, its scores, the labels it learns from, the terms behind a topic's score, and a model that is to replace it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicpulse.functions.text import Preprocessing
from topicpulse.operators import calibration as cal
from topicpulse.operators import cross_validation as cv
from topicpulse.operators import naive_bayes as nb
from topicpulse.operators import text_jobs as tj
from topicpulse.plans import collection, training
from topicpulse.session import materialize, new_work_dir

SMOOTHINGS = (0.01, 0.1, 1.0, 10.0)


def cross_validate_model(spark: SparkSession, data_dir: str, k: int = 5, smoothings: Sequence[float] = SMOOTHINGS, prep: Preprocessing | None = None) -> DataFrame:
    """Accuracy and macro F1 of each smoothing value on the train lines, by ``k``-fold cross-validation.

    Lines with equal text share a fold, so no text is judged by a model that saw
    it. ``chosen`` marks the value with the most right predictions, ties to the
    greatest. The test lines aren't read.
    """
    lines = training.parse_labeled_corpus(spark, data_dir).where(F.col("split") == "train")
    predictions = cv.predict_folds(_folded_words(lines, k, prep), training.load_stopwords(spark, data_dir), smoothings)
    return cv.compare_smoothings(predictions)


def find_label_errors(spark: SparkSession, data_dir: str, k: int = 5, prep: Preprocessing | None = None) -> DataFrame:
    """Labelled lines of both splits whose label is probably wrong, to be labelled again before the next training.

    ``line_id, split, label, suggested, p_suggested``. Each line is judged by a model
    of the other folds, which saw neither the line nor another one with the same text.
    """
    lines = training.parse_labeled_corpus(spark, data_dir)
    judged = cv.fold_probabilities(_folded_words(lines, k, prep), training.load_stopwords(spark, data_dir))
    doubtful = cv.doubtful_labels(materialize(judged, "judged-lines"))
    return doubtful.join(lines.select("line_id", "split"), "line_id").select("line_id", "split", "label", "suggested", "p_suggested")


def calibrate_scores(spark: SparkSession, data_dir: str, k: int = 5, prep: Preprocessing | None = None, model_dir: str | None = None) -> DataFrame:
    """The steps that turn the model's scores into shares of positive texts, learnt from the train lines.

    ``score_from, score_to, calibrated, n_lines, n_positive``; no rows for fewer
    than two classes. Every line is scored by a model of the other folds. With
    ``model_dir``, the calibration is stored with the model there;
    :func:`load_calibration` reads it for the scoring jobs.
    """
    lines = training.parse_labeled_corpus(spark, data_dir).where(F.col("split") == "train")
    labels = [r.label for r in lines.select("label").distinct().orderBy("label").limit(2).collect()]
    positive = F.lit(labels[-1] if labels else None).cast("int")
    judged = cv.fold_probabilities(_folded_words(lines, k, prep), training.load_stopwords(spark, data_dir))
    score = F.coalesce(F.try_element_at("classes", positive), F.lit(0.0))
    counts = cal.count_scores(judged.where(F.lit(len(labels) == 2)).select(score.alias("score"), (F.col("label") == positive).alias("positive")))
    if counts.isEmpty():
        return counts.select(F.col("score").alias("score_from"), F.col("score").alias("score_to"), F.col("share").alias("calibrated"), "n_lines", "n_positive")
    calibration = cal.fit(counts)
    if model_dir:
        calibration.save(f"{model_dir}/calibration")
    return cal.steps(calibration, counts)


def load_calibration(model_dir: str) -> IsotonicRegressionModel:
    """The calibration stored with the model in ``model_dir``."""
    return IsotonicRegressionModel.load(f"{model_dir}/calibration")


def _folded_words(lines: DataFrame, k: int, prep: Preprocessing | None) -> DataFrame:
    return materialize(tj.with_words(cv.with_folds(lines, k), prep=prep).select("line_id", "label", "fold", "words"), "folds")


def _ranked_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(collection.ranked_topic_posts(spark, data_dir), "ranked-posts")


def explain_topic_scores(spark: SparkSession, data_dir: str, model: nb.NaiveBayesModel | None = None) -> DataFrame:
    """The terms of each kept topic's posts, and how far each moved them towards the positive class.

    ``snapshot_id, rank, title, term, n, n_posts, weight, effect``. The weight of a
    term is its log probability in the second-smallest class less that in the
    smallest; the effect is ``n`` times the weight. For a topic with one post, the
    effects and the difference of the priors add up to the post's log odds.
    """
    model = model or collection.trained_model(spark, data_dir)
    topic = ["snapshot_id", "rank", "title"]
    words = tj.with_words(collection.ranked_topic_posts(spark, data_dir), prep=model.prep)
    counts = nb.term_counts(words, [*topic, "page_id", "post_pos"], None).groupBy(*topic, "term").agg(F.sum("tf").alias("n"), F.count("*").alias("n_posts"))
    weight = F.get("w", F.lit(1)) - F.get("w", F.lit(0))
    known = counts.join(model.weight_vectors().select("term", weight.alias("weight")), "term")
    return known.select(*topic, "term", "n", "n_posts", "weight", (F.col("n") * F.col("weight")).alias("effect"))


def _model_on_all_lines(spark: SparkSession, data_dir: str) -> str:
    """Train on the valid lines of both splits; returns the folder of the stored model."""
    lines = training.prepared_corpus(spark, data_dir).where(F.col("reason").isNull()).select("line_id", "split", "label", "words")
    path = f"{new_work_dir(spark, 'candidate')}/model"
    nb.fit(lines, training.load_stopwords(spark, data_dir)).save(path)
    return path


def compare_stored_models(spark: SparkSession, data_dir: str, current_dir: str | None = None, candidate_dir: str | None = None) -> DataFrame:
    """Mean score of each kept topic under two stored models, and how many of its posts change class.

    Each model scores with its own preprocessing, vocabulary and labels. Without
    ``current_dir``, the current model is the one that scoring jobs use; without
    ``candidate_dir``, the candidate is trained on the lines of both splits.
    """
    models = [collection.trained_model(spark, data_dir, current_dir), nb.NaiveBayesModel.load(spark, candidate_dir or _model_on_all_lines(spark, data_dir))]
    posts = _ranked_posts(spark, data_dir)
    key = ["snapshot_id", "rank", "title", "post_pos"]
    current, candidate = (
        nb.score_words(model, tj.with_words(posts, prep=model.prep), key).select(*key, F.col("score").alias(f"score_{i}"), F.col("prediction").alias(f"class_{i}"))
        for i, model in enumerate(models)
    )
    changed = ~F.col("class_0").eqNullSafe(F.col("class_1"))
    return current.join(candidate, key).groupBy("snapshot_id", "rank", "title").agg(
        F.count("*").alias("n_posts"), F.avg("score_0").alias("mean_current"), F.avg("score_1").alias("mean_candidate"), F.count_if(changed).alias("n_changed")
    )
