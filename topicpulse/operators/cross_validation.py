"""Cross-validation of the Naive Bayes model's smoothing, in one pass over the terms.

A fold's model is trained on all other folds. It isn't trained anew: its counts
are the total counts less the fold's own. The score of a text under a class is

    log_prior + sum over known terms of ln(n + a) - ln(n_tokens + a V)

and a term that a class doesn't have adds ln(a). So only the counts above zero are
joined to the texts, and each smoothing value ``a`` is one more sum beside the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicpulse.operators.text_jobs import explode_terms
from topicpulse.session import checked_broadcast, materialize

# Steps of one unit of log probability.
SCALE = 1e11

# Most terms, over all folds, whose gains are sent to every task.
MAX_BROADCAST_TERMS = 500_000


def with_folds(lines: DataFrame, k: int, text: str = "text", key: str = "line_id") -> DataFrame:
    """Add ``fold``: the smallest key among the lines with exactly equal text, modulo ``k``."""
    keyed = lines.withColumn("_text", F.unhex(F.sha2(text, 256)))
    folds = keyed.groupBy("_text").agg(F.pmod(F.min(key), F.lit(k)).cast("int").alias("fold"))
    return keyed.join(folds, "_text").drop("_text")


def _others(own: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """``fold, keys..., value`` summed over all folds but ``fold``, where it is above zero."""
    total = own.groupBy(*keys).agg(F.sum(value).alias("_all"))
    pairs = own.select("fold").distinct().crossJoin(total) if keys == ["label"] else own.select("fold", "term").distinct().join(total, "term")
    joined = pairs.join(own.select("fold", *keys, value), ["fold", *keys], "left")
    return joined.select("fold", *keys, (F.col("_all") - F.coalesce(value, F.lit(0))).alias(value)).where(F.col(value) > 0)


def _joints(lines: DataFrame, stopwords: DataFrame, smoothings: Sequence[float]) -> DataFrame:
    """``line_id, label, smoothing, joints`` for ``line_id, label, fold, words``, each by the model of the other folds.

    ``joints`` holds ``label, joint`` for each class of that model, by rising
    label. A fold without lines outside it gives no rows.
    """
    terms = materialize(explode_terms(lines, ["fold", "label"], stopwords).groupBy("fold", "label", "term").agg(F.count("*").alias("n")), "fold-terms")

    # One row per fold and class: documents, tokens and vocabulary of the other folds.
    docs = _others(lines.groupBy("fold", "label").agg(F.count("*").alias("n_docs")), ["label"], "n_docs")
    tokens = _others(terms.groupBy("fold", "label").agg(F.sum("n").alias("n_tokens")), ["label"], "n_tokens")
    found = terms.groupBy("term").agg(F.min("fold").alias("fold"), F.max("fold").alias("last"))
    own_only = found.where("fold = last").groupBy("fold").agg(F.count("*").alias("own"))
    vocabulary = found.agg(F.count("*")).scalar()
    prior = F.log(F.col("n_docs") / F.sum("n_docs").over(Window.partitionBy("fold")))
    classes = docs.join(tokens, ["fold", "label"], "left").join(own_only, "fold", "left").select(
        "fold", "label", prior.alias("prior"), F.coalesce("n_tokens", F.lit(0)).alias("n_tokens"), (vocabulary - F.coalesce("own", F.lit(0))).alias("size")
    )
    classes = classes.groupBy("fold").agg(F.sort_array(F.collect_list(F.struct("label", "prior", "n_tokens", "size"))).alias("classes"))

    # Gains are whole numbers, so their sums don't depend on the order of the rows.
    names = [f"g{i}" for i in range(len(smoothings))]
    gains = [F.round((F.log(F.col("n") + float(a)) - F.log(F.lit(float(a)))) * SCALE).cast("long").alias(g) for g, a in zip(names, smoothings)]
    known = _others(terms, ["term", "label"], "n").select("fold", "term", F.struct("label", *gains).alias("gain"))
    known = materialize(known.groupBy("fold", "term").agg(F.collect_list("gain").alias("gains")), "gains")
    # One more row for each term, without a label, counts the known tokens of a text.
    nothing = F.array(F.struct(F.lit(None).cast("int").alias("label"), *[F.lit(0).cast("long").alias(g) for g in names]))
    # Lines are dealt out by their key before they are split, so that only whole lines are shuffled and not their terms.
    placed = lines.select("line_id", "label", "fold", "words").repartition("line_id")
    held = explode_terms(placed, ["line_id", "fold"], stopwords).join(checked_broadcast(known, MAX_BROADCAST_TERMS), ["fold", "term"])
    sums = held.select("line_id", F.inline(F.concat("gains", nothing))).groupBy("line_id", "label").agg(
        F.count("*").alias("known"), *[(F.sum(g) / SCALE).alias(g) for g in names]
    )
    texts = sums.groupBy("line_id").agg(
        F.map_from_entries(F.collect_list(F.when(F.col("label").isNotNull(), F.struct("label", F.array(*names))))).alias("gains"),
        F.max(F.when(F.col("label").isNull(), F.col("known"))).alias("known"),
    )
    rows = placed.select("line_id", "label", "fold").join(texts, "line_id", "left").join(classes, "fold")
    tokens_known = F.coalesce("known", F.lit(0))

    def joints(i: int, a: float):
        def joint(c):
            gain = F.coalesce(F.try_element_at(F.coalesce("gains", F.create_map().cast("map<int,array<double>>")), c["label"])[i], F.lit(0.0))
            return c["prior"] + gain + tokens_known * (F.log(F.lit(a)) - F.log(c["n_tokens"] + a * c["size"]))

        return F.struct(F.lit(a).alias("smoothing"), F.transform("classes", lambda c: F.struct(c["label"].alias("label"), joint(c).alias("joint"))).alias("joints"))

    return rows.select("line_id", "label", F.inline(F.array(*[joints(i, float(a)) for i, a in enumerate(smoothings)])))


def predict_folds(lines: DataFrame, stopwords: DataFrame, smoothings: Sequence[float]) -> DataFrame:
    """``line_id, label, smoothing, prediction``: the most probable class by the model of the other folds, ties to the smallest."""
    best = F.array_max(F.transform("joints", lambda j: F.struct(j["joint"], (-j["label"].cast("long")).alias("less"))))
    return _joints(lines, stopwords, smoothings).select("line_id", "label", "smoothing", (-best["less"]).cast("int").alias("prediction"))


def fold_probabilities(lines: DataFrame, stopwords: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """``line_id, label, classes``: a map from each class to its probability, by the model of the other folds.

    Classes that this model lacks aren't in the map.
    """
    joints = _joints(lines, stopwords, [smoothing]).withColumn("top", F.array_max("joints.joint"))
    raised = joints.withColumn("parts", F.transform("joints", lambda j: F.exp(j["joint"] - F.col("top"))))
    total = F.aggregate("parts", F.lit(0.0), lambda sofar, x: sofar + x)
    return raised.withColumn("total", total).select("line_id", "label", F.map_from_arrays("joints.label", F.transform("parts", lambda x: x / F.col("total"))).alias("classes"))


def doubtful_labels(judged: DataFrame) -> DataFrame:
    """``line_id, label, suggested, p_suggested`` of the rows of :func:`fold_probabilities` whose label is probably wrong.

    Another class must be more probable than the label, and at least as
    probable as it is on average for the lines that bear it. Probabilities are
    compared in steps of 1e-9, so that rounding decides nothing.
    """
    steps = lambda p: F.round(p * 1e9).cast("long")
    own = steps(F.coalesce(F.try_element_at("classes", F.col("label")), F.lit(0.0)))
    others = F.filter(F.map_entries("classes"), lambda e: e["key"] != F.col("label"))
    best = F.array_max(F.transform(others, lambda e: F.struct(steps(e["value"]).alias("steps"), (-e["key"].cast("long")).alias("less"), e["value"].alias("p"))))
    rows = judged.select("line_id", "label", own.alias("own"), best.alias("best"))
    usual = rows.groupBy(F.col("label").alias("suggested")).agg(F.sum(F.col("own").cast("decimal(38,0)")).alias("sum"), F.count("*").alias("n"))
    wrong = rows.where("best.steps > own").select("line_id", "label", (-F.col("best.less")).cast("int").alias("suggested"), "best.steps", F.col("best.p").alias("p_suggested"))
    reached = F.col("steps").cast("decimal(19,0)") * F.col("n").cast("decimal(19,0)") >= F.col("sum")
    return wrong.join(usual, "suggested").where(reached).select("line_id", "label", "suggested", "p_suggested")


def compare_smoothings(predictions: DataFrame) -> DataFrame:
    """``smoothing, n_lines, n_correct, accuracy, macro_f1, chosen`` over the predictions of all folds."""
    confusion = predictions.groupBy("smoothing", "label", "prediction").agg(F.count("*").alias("n"))
    right = F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0)
    sides = F.array(F.struct(F.col("label").alias("c"), right.alias("hits")), F.struct(F.col("prediction").alias("c"), F.lit(0).cast("long").alias("hits")))
    # F1 is twice the hits over the class's lines and predictions together.
    per_class = confusion.select("smoothing", "n", F.inline(sides)).groupBy("smoothing", "c").agg((2 * F.sum("hits") / F.sum("n")).alias("f1"))
    f1 = per_class.groupBy("smoothing").agg(F.avg("f1").alias("macro_f1"))
    totals = confusion.groupBy("smoothing").agg(F.sum("n").alias("n_lines"), F.sum(right).alias("n_correct"))
    best = F.max(F.struct("n_correct", "smoothing")).over(Window.partitionBy())["smoothing"]
    return totals.join(f1, "smoothing").select(
        "smoothing", "n_lines", "n_correct", (F.col("n_correct") / F.col("n_lines")).alias("accuracy"), "macro_f1", (F.col("smoothing") == best).alias("chosen")
    )
