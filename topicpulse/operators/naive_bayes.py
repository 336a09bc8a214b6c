"""Multinomial Naive Bayes (McCallum and Nigam, 1998) as Spark aggregates.

Training takes one shuffle of terms, to counts per (term, label). The model
is two tables:

* ``classes(label, n_docs, n_tokens, vocab_size, log_prior)``, one row per
  class label, with the unsmoothed empirical prior ``ln(n_docs / N)``;
* ``terms(term, label, n, log_prob)``, one row per vocabulary term and
  class, with add-one smoothing ``ln((n + 1) / (n_tokens + V))``.

Scoring joins each text's terms to a per-term weight vector (broadcast when
terms times classes are proven few, otherwise a salted shuffle join), sums
the weights per text exactly, and applies a max-shifted softmax. A few
classes are summed in columns of their own, any number of them in rows; the
results are the same.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from topicpulse.functions.text import TOKENIZERS, Preprocessing, vectorizer_terms
from topicpulse.operators.text_jobs import explode_terms
from topicpulse.operators.words import WORDS_NAME, WordSplitter
from topicpulse.session import checked_broadcast

# Most weights (terms times classes) that are broadcast to every executor.
MAX_BROADCAST_WEIGHTS = 4_000_000

# Most classes that are summed in columns of their own.
MAX_CLASS_COLUMNS = 50


@dataclass
class NaiveBayesModel:
    """A fitted model: class rows, term weights, stop words and the preprocessing that both were made with."""

    classes: DataFrame
    terms: DataFrame
    stopwords: DataFrame
    prep: Preprocessing = Preprocessing()
    vectors: DataFrame | None = None

    def weight_vectors(self) -> DataFrame:
        """``term, w``: stored with the model, or gathered from the term rows."""
        return self.vectors if self.vectors is not None else weight_vectors(self)

    def save(self, path: str) -> None:
        """Write classes, terms, weight vectors, stop words and preprocessing settings under ``path``.

        The weight vectors are gathered from the term table as written, so the
        term weights are computed once.
        """
        spark = self.terms.sparkSession
        self.classes.coalesce(1).write.mode("errorifexists").parquet(f"{path}/classes")
        self.terms.write.mode("errorifexists").parquet(f"{path}/terms")
        stored = NaiveBayesModel(self.classes, spark.read.parquet(f"{path}/terms"), self.stopwords, self.prep)
        stored.weight_vectors().write.mode("errorifexists").parquet(f"{path}/vectors")
        self.stopwords.write.mode("errorifexists").parquet(f"{path}/stopwords")
        if isinstance(self.prep.tokenizer, WordSplitter):
            words = spark.createDataFrame([(w,) for w in self.prep.tokenizer.words], "word string")
            words.write.mode("errorifexists").parquet(f"{path}/words")
        settings = [
            ("tokenizer", self.prep.tokenizer_text()),
            ("negator", self.prep.negator),
            ("format", json.dumps({"version": 1})),
        ]
        spark.createDataFrame(settings, "key string, value string").coalesce(1).write.mode(
            "errorifexists"
        ).parquet(f"{path}/settings")

    @staticmethod
    def load(spark: SparkSession, path: str, prep: Preprocessing | None = None) -> "NaiveBayesModel":
        """Read a model written by :meth:`save`.

        A model trained on words of a list brings that list. One with another
        tokenizer function needs ``prep`` with that function again, since only
        its text is stored. Settings other than
        those of the training are refused.
        """
        settings = {r.key: r.value for r in spark.read.parquet(f"{path}/settings").collect()}
        tokenizer = settings.get("tokenizer", "script")
        negator = settings.get("negator", Preprocessing().negator)
        if prep is None and tokenizer.startswith(WORDS_NAME):
            prep = Preprocessing(WordSplitter.of_table(spark.read.parquet(f"{path}/words")), negator)
        if prep is None and tokenizer not in TOKENIZERS:
            raise ValueError(f"the model at {path} needs its tokenizer function: {tokenizer}")
        prep = prep or Preprocessing(tokenizer=tokenizer, negator=negator)
        if (prep.tokenizer_text(), prep.negator) != (tokenizer, negator):
            raise ValueError(f"the model at {path} was trained with tokenizer {tokenizer} and negator {negator}")
        return NaiveBayesModel(
            classes=spark.read.parquet(f"{path}/classes"),
            terms=spark.read.parquet(f"{path}/terms"),
            stopwords=spark.read.parquet(f"{path}/stopwords"),
            vectors=spark.read.parquet(f"{path}/vectors"),
            prep=prep,
        )


def term_counts(lines: DataFrame, keys: Sequence[str], stopwords: DataFrame | None,
                words_col: str = "words") -> DataFrame:
    """``keys..., term, tf``: occurrences of each non-stop term per text."""
    exploded = explode_terms(lines, keys, stopwords, words_col)
    return exploded.groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("tf"))


def term_label_counts(train: DataFrame, stopwords: DataFrame, words_col: str = "words") -> DataFrame:
    """``term, label, n, n_docs`` over the training lines (``label, words``).

    Each line gives a row for every occurrence of a term and one more for
    every distinct term, so that one aggregate counts both. Stop words are
    removed from the counts, which are far fewer than the occurrences.
    """
    terms = train.select("label", vectorizer_terms(F.col(words_col)).alias("terms"))
    rows = terms.select(
        "label", F.size("terms").alias("size"), F.posexplode(F.concat("terms", F.array_distinct("terms"))).alias("pos", "term")
    )
    occurs = (F.col("pos") < F.col("size")).cast("long")
    counts = rows.groupBy("term", "label").agg(F.sum(occurs).alias("n"), F.sum(1 - occurs).alias("n_docs"))
    return counts.join(checked_broadcast(stopwords.select(F.col("word").alias("term"))), "term", "left_anti")


def vocabulary(term_label: DataFrame) -> DataFrame:
    """``term, n, n_docs``: every training term, with no cap and no minimum count."""
    return term_label.groupBy("term").agg(
        F.sum("n").cast("long").alias("n"), F.sum("n_docs").cast("long").alias("n_docs")
    )


def fit(train: DataFrame, stopwords: DataFrame, prep: Preprocessing | None = None,
        words_col: str = "words") -> NaiveBayesModel:
    """Fit the model on training lines ``line_id, label, words`` (words already preprocessed).

    Every line counts in the prior, also one with no terms. The (term,
    label) counts are checkpointed to the shared folder because the
    vocabulary, the class token totals and the weights all read them.
    """
    term_label = term_label_counts(train, stopwords, words_col).checkpoint()
    vocab = vocabulary(term_label)
    docs = train.groupBy("label").agg(F.count(F.lit(1)).alias("n_docs")).checkpoint()
    tokens = term_label.groupBy("label").agg(F.sum("n").alias("n_tokens"))
    classes = docs.join(tokens, "label", "left").select(
        F.col("label").cast("int").alias("label"),
        "n_docs",
        F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens"),
        F.lit(vocab.count()).cast("long").alias("vocab_size"),
        F.log(F.col("n_docs") / docs.agg(F.sum("n_docs")).scalar()).alias("log_prior"),
    ).checkpoint()
    return NaiveBayesModel(classes, term_weights(vocab, term_label, classes), stopwords, prep or Preprocessing())


def term_weights(vocab: DataFrame, term_label: DataFrame, classes: DataFrame) -> DataFrame:
    """``term, label, n, log_prob`` for every vocabulary term and class, zero counts included."""
    per_class = classes.agg(F.collect_list(F.struct("label", (F.col("n_tokens") + F.col("vocab_size")).alias("total"))))
    grid = vocab.select("term", per_class.scalar().alias("classes")).select("term", F.inline("classes"))
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return grid.join(term_label.select("term", "label", "n"), ["term", "label"], "left").select(
        "term", "label", n.alias("n"), F.log((n + 1) / F.col("total")).alias("log_prob")
    )


def weight_vectors(model: NaiveBayesModel) -> DataFrame:
    """``term, w``: one row per vocabulary term, ``w[i]`` the log weight of the i-th smallest label."""
    gathered = model.terms.groupBy("term").agg(
        F.sort_array(F.collect_list(F.struct("label", "log_prob"))).alias("_lw")
    )
    return gathered.select("term", F.transform("_lw", lambda s: s["log_prob"]).alias("w"))


def score_terms(model: NaiveBayesModel, exploded: DataFrame, keys: Sequence[str],
                max_broadcast_weights: int = MAX_BROADCAST_WEIGHTS, salt_buckets: int = 16,
                max_class_columns: int = MAX_CLASS_COLUMNS) -> DataFrame:
    """Score texts given one row per term occurrence (``keys..., term``; a null term for none).

    Returns ``keys..., score, prediction``: score is the posterior of the
    second-smallest label (null with a single class), prediction the most
    probable label with ties to the smallest. Unknown terms weigh nothing,
    so a text with no known term gets the prior. A model without classes
    gives nulls.
    """
    rows = model.classes.orderBy("label").limit(max_class_columns + 1).collect()
    few = 0 < len(rows) <= max_class_columns
    n_classes = len(rows) if few else model.classes.count()
    w = model.weight_vectors()
    if not rows or rows[0].vocab_size * n_classes <= max_broadcast_weights:
        joined = exploded.join(F.broadcast(w), "term", "left")
    else:
        # A shuffle join on term would send every occurrence of a frequent
        # term to one task. Occurrences are spread over salt buckets by their
        # text's key, and each weight row is copied to every bucket.
        salt = F.pmod(F.xxhash64(*keys), F.lit(salt_buckets))
        salted = exploded.withColumn("_salt", salt)
        copies = w.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
        joined = salted.join(copies, ["term", "_salt"], "left").drop("_salt")
    return _posterior_by_columns(joined, keys, rows) if few else _posterior_by_rows(joined, keys, model.classes)


def _exact_sum(weight: Column) -> Column:
    """A sum that does not depend on the order of the rows, so equal texts get equal scores."""
    return F.sum(weight.cast("decimal(28,18)")).cast("double")


def _posterior_by_columns(joined: DataFrame, keys: Sequence[str], rows: Sequence[Row]) -> DataFrame:
    k = len(rows)
    sums = joined.groupBy(*keys).agg(*[_exact_sum(F.coalesce(F.col("w")[i], F.lit(0.0))).alias(f"_s{i}") for i in range(k)])
    joints = [F.lit(r.log_prior) + F.col(f"_s{i}") for i, r in enumerate(rows)]
    top = F.greatest(*joints) if k > 1 else joints[0]
    if k >= 2:
        denom = sum((F.exp(j - top) for j in joints[1:]), F.exp(joints[0] - top))
        score = F.exp(joints[1] - top) / denom
    else:
        score = F.lit(None).cast("double")
    prediction = F.coalesce(*[F.when(j == top, F.lit(r.label)) for j, r in zip(joints, rows)])
    return sums.select(*keys, score.alias("score"), prediction.cast("int").alias("prediction"))


def _posterior_by_rows(joined: DataFrame, keys: Sequence[str], classes: DataFrame) -> DataFrame:
    """The same for any number of classes: weights are summed per text and class, then gathered per text."""
    weights = joined.select(*keys, F.posexplode_outer("w").alias("_i", "_w"))
    sums = weights.groupBy(*keys, "_i").agg(_exact_sum(F.col("_w")).alias("_s"))
    known = F.when(F.col("_i").isNotNull(), F.struct("_i", "_s"))
    texts = sums.groupBy(*keys).agg(F.sort_array(F.collect_list(known)).alias("_sums"))
    priors = classes.agg(F.sort_array(F.collect_list(F.struct("label", "log_prior")))).scalar()
    texts = texts.withColumn("_classes", priors)
    texts = texts.withColumn("_joint", F.transform(
        "_classes", lambda c, i: c["log_prior"] + F.coalesce(F.get(F.col("_sums"), i)["_s"], F.lit(0.0))
    )).withColumn("_top", F.array_max("_joint"))
    total = F.aggregate("_joint", F.lit(0.0), lambda sofar, j: sofar + F.exp(j - F.col("_top")))
    best = F.array_position("_joint", F.col("_top")).cast("int") - 1
    return texts.select(
        *keys, (F.exp(F.get("_joint", F.lit(1)) - F.col("_top")) / total).alias("score"),
        F.get("_classes", best)["label"].alias("prediction"),
    )


def score_words(model: NaiveBayesModel, df: DataFrame, keys: Sequence[str],
                words_col: str = "words") -> DataFrame:
    """Score preprocessed texts: ``keys..., score, prediction`` for every row of ``df``.

    ``keys`` must identify a row; columns that depend on the key can be
    listed too and are carried through.
    """
    exploded = df.select(*keys, F.explode_outer(vectorizer_terms(F.col(words_col))).alias("term"))
    return score_terms(model, exploded, keys)
