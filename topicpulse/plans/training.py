"""Training and evaluation jobs over a folder holding ``corpus_lines`` and ``stopwords``.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame;
the chain is: parse lines -> preprocess -> terms -> fit -> predict -> report.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicpulse.functions.text import Preprocessing
from topicpulse.operators import metrics
from topicpulse.operators import naive_bayes as nb
from topicpulse.operators import text_jobs as tj
from topicpulse.session import (
    ensure_partitions, load_table, materialize, new_work_dir, shared_dir,
)
from topicpulse.sources import corpus as src


# Reference SQL (DuckDB, RE2 patterns) for the corpus readers, used by the tests.
# Unicode white space as Python's str.strip() sees it.
_WS_SQL = r"[\t\n\x0B\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

# Each corpus line split at its first two commas, with its reject reason (null when valid).
CORPUS_LINE_FIELDS_SQL = rf"""
WITH parts AS (
  SELECT line_id, split, line,
         regexp_matches(line, '^[^,]*,[^,]*,', 's') AS has_fields,
         regexp_extract(line, '^([^,]*),', 1) AS doc_id,
         regexp_replace(regexp_extract(line, '^[^,]*,([^,]*),', 1, 's'),
                        '^{_WS_SQL}+|{_WS_SQL}+$', '', 'g') AS label_text,
         regexp_extract(line, '^[^,]*,[^,]*,(.*)$', 1, 's') AS text
  FROM corpus_lines
), typed AS (
  SELECT *, CASE WHEN regexp_matches(label_text, '^[+-]?[0-9]+$')
                 THEN TRY_CAST(label_text AS HUGEINT) END AS label_num
  FROM parts
)
SELECT line_id, split, line, doc_id, text,
       CASE WHEN label_num BETWEEN -2147483648 AND 2147483647 THEN label_num::INTEGER END AS label,
       CASE
         WHEN regexp_replace(line, '^{_WS_SQL}+|{_WS_SQL}+$', '', 'g') = '' THEN 'blank'
         WHEN NOT has_fields THEN 'missing_field'
         WHEN label_num IS NULL OR label_num NOT BETWEEN -2147483648 AND 2147483647 THEN 'bad_label'
       END AS reason
FROM typed
"""

# Valid corpus lines.
PARSE_LABELED_CORPUS_SQL = f"""
SELECT line_id, split, doc_id, label, text FROM ({CORPUS_LINE_FIELDS_SQL}) c WHERE reason IS NULL
"""

# Lines that cannot be parsed, with the reason.
CORPUS_REJECTS_SQL = f"""
SELECT line_id, split, line, reason FROM ({CORPUS_LINE_FIELDS_SQL}) c WHERE reason IS NOT NULL
"""

# Distinct stop words, stripped of Unicode white space, empty lines dropped.
LOAD_STOPWORDS_SQL = rf"""
SELECT DISTINCT w AS word
FROM (SELECT regexp_replace(word, '^{_WS_SQL}+|{_WS_SQL}+$', '', 'g') AS w FROM stopwords) s
WHERE w <> ''
"""


# Valid lines through cleaning, tokens, letter tokens and negation fusion (default
# tokenizer and negator). In RE2, "$" is only the end of the text, so a mention
# that reaches a final line feed keeps it through the (\n?) group.
PREPROCESSED_CORPUS_SQL = r"""
WITH valid AS (
  SELECT line_id, split, label, text FROM (""" + CORPUS_LINE_FIELDS_SQL + r""") c WHERE reason IS NULL
), cleaned AS (
  SELECT *, regexp_replace(regexp_replace(regexp_replace(regexp_replace(text,
           '\{%.+?%\}', ' ', 'g'), '@.+?( |(\n?)$)', ' \2', 'g'), '【.+?】', ' ', 'g'),
           '\x{200B}', ' ', 'g') AS cleaned
  FROM valid
), tokens AS (
  SELECT *, regexp_extract_all(cleaned, '\p{Han}|(?:[^\P{L}\p{Han}]|[^\P{N}\p{Han}])+') AS tokens FROM cleaned
), letters AS (
  SELECT *, list_filter(tokens, lambda t: regexp_full_match(t, '\p{L}+')) AS letters FROM tokens
)
SELECT *, ltrim(regexp_replace(' ' || array_to_string(letters, ' '), ' 不 ([^ ]+)', ' 不\1', 'g')) AS words
FROM letters
"""

CLEAN_TEXT_SQL = "SELECT line_id, cleaned FROM (" + PREPROCESSED_CORPUS_SQL + ") p"
TOKENIZE_SQL = "SELECT line_id, tokens FROM (" + PREPROCESSED_CORPUS_SQL + ") p"
LETTER_TOKENS_SQL = "SELECT line_id, letters AS tokens FROM (" + PREPROCESSED_CORPUS_SQL + ") p"
FUSE_NEGATION_SQL = (
    "SELECT line_id, CASE WHEN words = '' THEN []::VARCHAR[] ELSE string_split(words, ' ') END AS tokens FROM ("
    + PREPROCESSED_CORPUS_SQL + ") p"
)
PREPROCESS_CORPUS_SQL = "SELECT line_id, split, label, words FROM (" + PREPROCESSED_CORPUS_SQL + ") p"

# Lower-cased word-character runs of the words, stop words removed.
EXTRACT_TERMS_SQL = r"""
WITH stop AS (""" + LOAD_STOPWORDS_SQL + r"""), stop_list AS (SELECT list(word) AS stop FROM stop)
SELECT line_id, split, label,
       list_filter(regexp_extract_all(lower(words), '[\p{L}\p{N}_]+'),
                   lambda t: NOT list_contains(coalesce(stop, []::VARCHAR[]), t)) AS terms
FROM (""" + PREPROCESSED_CORPUS_SQL + r""") p, stop_list
"""

# One row per term occurrence.
_TERM_ROWS_SQL = "SELECT line_id, split, label, unnest(terms) AS term FROM (" + EXTRACT_TERMS_SQL + ") e"

# Training vocabulary with total and document counts.
FIT_VOCABULARY_SQL = (
    "SELECT term, count(*)::BIGINT AS n, count(DISTINCT line_id)::BIGINT AS n_docs FROM ("
    + _TERM_ROWS_SQL + ") t WHERE split = 'train' GROUP BY term"
)

# Known-term counts per line, both splits.
COUNT_VECTORS_SQL = (
    "SELECT line_id, term, count(*)::BIGINT AS tf FROM (" + _TERM_ROWS_SQL + ") t "
    "WHERE term IN (SELECT term FROM (" + FIT_VOCABULARY_SQL + ") v) GROUP BY line_id, term"
)

# Class rows of the model: documents, tokens, vocabulary size, unsmoothed log prior.
NB_CLASS_STATS_SQL = r"""
WITH docs AS (
  SELECT label, count(*) AS n_docs FROM (""" + PREPROCESS_CORPUS_SQL + r""") p WHERE split = 'train' GROUP BY label
), toks AS (
  SELECT label, count(*) AS n_tokens FROM (""" + _TERM_ROWS_SQL + r""") t WHERE split = 'train' GROUP BY label
), v AS (SELECT count(*) AS vocab_size FROM (""" + FIT_VOCABULARY_SQL + r""") f)
SELECT d.label, d.n_docs::BIGINT AS n_docs, coalesce(t.n_tokens, 0)::BIGINT AS n_tokens,
       v.vocab_size::BIGINT AS vocab_size, ln(d.n_docs / sum(d.n_docs) OVER ()) AS log_prior
FROM docs d LEFT JOIN toks t USING (label), v
"""

# Term rows of the model: add-one smoothed log probability of every term under every class.
NB_TERM_WEIGHTS_SQL = r"""
WITH classes AS (""" + NB_CLASS_STATS_SQL + r"""),
vocab AS (""" + FIT_VOCABULARY_SQL + r"""),
counts AS (
  SELECT term, label, count(*) AS n FROM (""" + _TERM_ROWS_SQL + r""") t WHERE split = 'train' GROUP BY term, label
)
SELECT v.term, c.label, coalesce(k.n, 0)::BIGINT AS n,
       ln((coalesce(k.n, 0) + 1) / (c.n_tokens + c.vocab_size)) AS log_prob
FROM vocab v CROSS JOIN classes c LEFT JOIN counts k ON k.term = v.term AND k.label = c.label
"""

# Log joint of every test line and class, its posterior and rank among the classes.
_TEST_JOINTS_SQL = r"""
WITH classes AS (""" + NB_CLASS_STATS_SQL + r"""),
weights AS (""" + NB_TERM_WEIGHTS_SQL + r"""),
test AS (SELECT line_id, label FROM (""" + PREPROCESS_CORPUS_SQL + r""") p WHERE split = 'test'),
sums AS (
  SELECT t.line_id, w.label AS c, sum(w.log_prob) AS s
  FROM (""" + _TERM_ROWS_SQL + r""") t JOIN weights w ON w.term = t.term
  WHERE t.split = 'test' GROUP BY t.line_id, w.label
), joints AS (
  SELECT test.line_id, test.label, classes.label AS c, classes.log_prior + coalesce(sums.s, 0) AS j
  FROM test CROSS JOIN classes LEFT JOIN sums ON sums.line_id = test.line_id AND sums.c = classes.label
), shifted AS (
  SELECT *, exp(j - max(j) OVER (PARTITION BY line_id)) AS e FROM joints
)
SELECT *, e / sum(e) OVER (PARTITION BY line_id) AS p,
       row_number() OVER (PARTITION BY line_id ORDER BY j DESC, c) AS r,
       (SELECT label FROM classes ORDER BY label LIMIT 1 OFFSET 1) AS c2
FROM shifted
"""

# Posterior of the second-smallest label for each test line.
NB_SCORE_SQL = r"""
SELECT line_id, label, max(CASE WHEN c = c2 THEN p END) AS score
FROM (""" + _TEST_JOINTS_SQL + r""") j GROUP BY line_id, label
"""

# Most probable label of each test line, ties to the smallest label.
NB_PREDICT_SQL = "SELECT line_id, label, c AS prediction FROM (" + _TEST_JOINTS_SQL + ") j WHERE r = 1"

CONFUSION_COUNTS_SQL = (
    "SELECT label, prediction, count(*)::BIGINT AS n FROM (" + NB_PREDICT_SQL + ") p GROUP BY label, prediction"
)

# Per-label precision, recall, F1 and support, with macro and support-weighted means.
CLASSIFICATION_REPORT_SQL = r"""
WITH pred AS (""" + NB_PREDICT_SQL + r"""),
labels AS (SELECT label AS c FROM pred UNION SELECT prediction FROM pred),
per AS (
  SELECT c,
         (SELECT count(*) FROM pred WHERE label = c AND prediction = c) AS tp,
         (SELECT count(*) FROM pred WHERE prediction = c) AS predicted,
         (SELECT count(*) FROM pred WHERE label = c) AS support
  FROM labels
), rows AS (
  SELECT c::VARCHAR AS row,
         CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS precision,
         CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall, support
  FROM per
), scored AS (
  SELECT row, precision, recall,
         CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
         support::BIGINT AS support
  FROM rows
)
SELECT * FROM scored
UNION ALL
SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT FROM scored HAVING count(*) > 0
UNION ALL
SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support), sum(support)::BIGINT FROM scored HAVING count(*) > 0
"""

TEST_ACCURACY_SQL = r"""
SELECT count(*)::BIGINT AS n_test, count(*) FILTER (WHERE label = prediction)::BIGINT AS n_correct,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE label = prediction) / count(*) END AS accuracy
FROM (""" + NB_PREDICT_SQL + r""") p
"""

# The evaluation report followed by the accuracy row.
TRAIN_EVALUATE_MODEL_SQL = (
    CLASSIFICATION_REPORT_SQL
    + " UNION ALL SELECT 'accuracy', NULL, NULL, coalesce(accuracy, 0.0), n_test FROM ("
    + TEST_ACCURACY_SQL + ") a"
)

# The stored model as one table of class rows and term rows.
SAVE_LOAD_MODEL_SQL = (
    "SELECT 'class' AS kind, label, NULL::VARCHAR AS term, n_docs AS n, log_prior AS log_weight FROM ("
    + NB_CLASS_STATS_SQL + ") c UNION ALL SELECT 'term', label, term, n, log_prob FROM ("
    + NB_TERM_WEIGHTS_SQL + ") t"
)


# The 20 terms whose log weight most exceeds their best weight in any other class, per class.
CLASS_TOP_TERMS_SQL = r"""
WITH w AS (""" + NB_TERM_WEIGHTS_SQL + r"""),
m AS (
  SELECT a.label, a.term, a.n, a.log_prob,
         a.log_prob - coalesce((SELECT max(b.log_prob) FROM w b WHERE b.term = a.term AND b.label <> a.label),
                               a.log_prob) AS margin
  FROM w a
)
SELECT label, rank, term, n, log_prob, margin FROM (
  SELECT *, row_number() OVER (PARTITION BY label ORDER BY margin DESC, term) AS rank FROM m
) r WHERE rank <= 20
"""

def corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_partitions(load_table(spark, data_dir, "corpus_lines"), "line_id")


def parse_labeled_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid corpus lines split into doc_id, integer label and untouched text."""
    return src.parse_labeled_corpus(corpus_lines(spark, data_dir))


def corpus_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus lines that cannot be parsed, with the reason (blank, missing_field, bad_label)."""
    return src.corpus_rejects(corpus_lines(spark, data_dir))


def load_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct, stripped stop words."""
    return src.load_stopwords(load_table(spark, data_dir, "stopwords"))


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus texts with tags, mentions, bracketed headlines and zero-width spaces blanked."""
    return tj.with_cleaned(parse_labeled_corpus(spark, data_dir)).select("line_id", "cleaned")


def tokenize(spark: SparkSession, data_dir: str, prep: Preprocessing | None = None) -> DataFrame:
    """Word tokens of the cleaned corpus texts."""
    return tj.with_tokens(parse_labeled_corpus(spark, data_dir), prep=prep).select("line_id", "tokens")


def letter_tokens(spark: SparkSession, data_dir: str, prep: Preprocessing | None = None) -> DataFrame:
    """Tokens made only of letters."""
    return tj.with_letter_tokens(parse_labeled_corpus(spark, data_dir), prep=prep).select(
        "line_id", "tokens"
    )


def fuse_negation(spark: SparkSession, data_dir: str, prep: Preprocessing | None = None) -> DataFrame:
    """Letter tokens with each negator glued to the next token."""
    return tj.with_fused_tokens(parse_labeled_corpus(spark, data_dir), prep=prep).select(
        "line_id", "tokens"
    )


def preprocess_corpus(spark: SparkSession, data_dir: str, prep: Preprocessing | None = None) -> DataFrame:
    """The preprocessed words of every valid corpus line."""
    return tj.with_words(parse_labeled_corpus(spark, data_dir), prep=prep).select(
        "line_id", "split", "label", "words"
    )


def extract_terms(spark: SparkSession, data_dir: str, prep: Preprocessing | None = None) -> DataFrame:
    """Lower-cased vectorizer terms of each line, stop words removed, in order."""
    words = preprocess_corpus(spark, data_dir, prep)
    return tj.with_terms(words, ["line_id", "split", "label"], load_stopwords(spark, data_dir))


def prepared_corpus(spark: SparkSession, data_dir: str, prep: Preprocessing | None = None) -> DataFrame:
    """One pass over the raw lines, written to the shared folder and read back.

    Each line gets its reject ``reason``; valid lines get ``label`` and the
    preprocessed ``words``; rejected lines keep their raw ``line``. The model
    jobs read this compact table for training, testing and quarantine
    instead of parsing and cleaning the raw text again.
    """
    classified = src.classify_lines(corpus_lines(spark, data_dir))
    valid = F.col("reason").isNull()
    words = tj.with_words(classified, prep=prep)
    prepared = words.select(
        "line_id", "split", "reason", "label",
        F.when(valid, F.col("words")).alias("words"),
        F.when(~valid, F.col("line")).alias("line"),
    )
    return materialize(prepared, "corpus_prepared")


def _split_words(spark: SparkSession, data_dir: str, split: str, prep: Preprocessing | None,
                 prepared: DataFrame | None = None) -> DataFrame:
    prepared = prepared if prepared is not None else prepared_corpus(spark, data_dir, prep)
    return prepared.where(F.col("reason").isNull() & (F.col("split") == split)).select(
        "line_id", "split", "label", "words"
    )


def fit_vocabulary(spark: SparkSession, data_dir: str, prep: Preprocessing | None = None) -> DataFrame:
    """Every training term with its total count and number of training lines holding it."""
    train = _split_words(spark, data_dir, "train", prep)
    return nb.vocabulary(nb.term_label_counts(train, load_stopwords(spark, data_dir)))


def count_vectors(spark: SparkSession, data_dir: str, prep: Preprocessing | None = None) -> DataFrame:
    """Counts of known (training vocabulary) terms per corpus line, both splits."""
    stop = load_stopwords(spark, data_dir)
    lines = prepared_corpus(spark, data_dir, prep).where(F.col("reason").isNull())
    vocab = nb.term_label_counts(lines.where(F.col("split") == "train"), stop).select("term")
    return nb.term_counts(lines, ["line_id"], stop).join(vocab, "term", "left_semi").select("line_id", "term", "tf")


def train_model(spark: SparkSession, data_dir: str, prep: Preprocessing | None = None,
                prepared: DataFrame | None = None) -> nb.NaiveBayesModel:
    """Fit the sentiment model on all valid train lines."""
    prep = prep or Preprocessing()
    train = _split_words(spark, data_dir, "train", prep, prepared)
    return nb.fit(train, load_stopwords(spark, data_dir), prep)


def nb_class_stats(spark: SparkSession, data_dir: str, prep: Preprocessing | None = None) -> DataFrame:
    """Documents, tokens, vocabulary size and log prior per class label."""
    return train_model(spark, data_dir, prep).classes


def nb_term_weights(spark: SparkSession, data_dir: str, prep: Preprocessing | None = None) -> DataFrame:
    """Smoothed log probability of every vocabulary term under every class."""
    return train_model(spark, data_dir, prep).terms


def predict_test(spark: SparkSession, data_dir: str, model: nb.NaiveBayesModel | None = None,
                 prep: Preprocessing | None = None) -> DataFrame:
    """``line_id, label, score, prediction`` for every valid test line (stored model by default)."""
    prep = model.prep if model is not None else (prep or Preprocessing())
    prepared = prepared_corpus(spark, data_dir, prep)
    model = model or stored_model(spark, data_dir, prep)
    test = _split_words(spark, data_dir, "test", prep, prepared)
    return nb.score_words(model, test, ["line_id", "label"])


def nb_score(spark: SparkSession, data_dir: str, prep: Preprocessing | None = None) -> DataFrame:
    """Posterior of the second-smallest label for each test line."""
    return predict_test(spark, data_dir, prep=prep).select("line_id", "label", "score")


def nb_predict(spark: SparkSession, data_dir: str, prep: Preprocessing | None = None) -> DataFrame:
    """Most probable label of each test line."""
    return predict_test(spark, data_dir, prep=prep).select("line_id", "label", "prediction")


def confusion_counts(spark: SparkSession, data_dir: str, prep: Preprocessing | None = None) -> DataFrame:
    """Test lines counted by true and predicted label."""
    return metrics.confusion_counts(nb_predict(spark, data_dir, prep))


def classification_report(spark: SparkSession, data_dir: str,
                          prep: Preprocessing | None = None) -> DataFrame:
    """Per-label precision, recall, F1 and support on the test lines, with macro and weighted means."""
    return metrics.classification_report(nb_predict(spark, data_dir, prep))


def test_accuracy(spark: SparkSession, data_dir: str, prep: Preprocessing | None = None) -> DataFrame:
    """Share of test lines predicted correctly."""
    return metrics.accuracy(nb_predict(spark, data_dir, prep))


def train_evaluate_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, rejects_dir: str | None = None,
    prep: Preprocessing | None = None,
) -> DataFrame:
    """Train, store the model, quarantine bad lines, and return the evaluation report.

    The model is written to ``model_dir`` (default: the model store under
    the shared folder, where scoring jobs find it by the fingerprint of the
    training inputs) and evaluated after reading it back, so the report is
    that of the stored weights. Rejected corpus lines are written to
    ``rejects_dir``.
    """
    run = new_work_dir(spark, "train")
    prep = prep or Preprocessing()
    registered = model_dir is None
    if registered:
        model_dir = f"{shared_dir(spark)}/topicpulse/models/{training_fingerprint(spark, data_dir, prep)}/"
        model_dir += uuid.uuid4().hex
    rejects_dir = rejects_dir or f"{run}/corpus_rejects"
    prepared = prepared_corpus(spark, data_dir, prep)
    prepared.where(F.col("reason").isNotNull()).select("line_id", "split", "line", "reason").write.mode(
        "errorifexists"
    ).parquet(rejects_dir)
    train_model(spark, data_dir, prep, prepared).save(model_dir)
    if registered:
        spark.createDataFrame([("complete",)], "value string").coalesce(1).write.text(
            f"{model_dir}/{MODEL_COMPLETE}"
        )
    stored = nb.NaiveBayesModel.load(spark, model_dir, prep)
    test = _split_words(spark, data_dir, "test", prep, prepared)
    pred = nb.score_words(stored, test, ["line_id", "label"])
    return metrics.classification_report(pred).unionByName(metrics.accuracy_report_row(pred))


def store_model(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                prep: Preprocessing | None = None) -> str:
    """Train on ``data_dir`` and write the model; returns its folder."""
    model_dir = model_dir or f"{new_work_dir(spark, 'model')}/model"
    train_model(spark, data_dir, prep).save(model_dir)
    return model_dir


# Name of the marker folder written into a stored model's folder after all its tables.
MODEL_COMPLETE = "complete"


def training_fingerprint(spark: SparkSession, data_dir: str, prep: Preprocessing | None = None) -> str:
    """A digest of the training inputs: names, sizes and times of their files, and the preprocessing settings.

    No column is read, so finding a stored model costs little however large
    the corpus. File hashes are summed as decimals, which cannot overflow.
    """
    prep = prep or Preprocessing()

    def digest(name: str) -> str:
        file = [f"_metadata.{field}" for field in ("file_path", "file_size", "file_modification_time")]
        files = load_table(spark, data_dir, name).select(*file).distinct()
        row = files.agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)")).alias("h"),
        ).first()
        return f"{row.n}:{row.h}"

    text = "|".join([digest("corpus_lines"), digest("stopwords"), prep.tokenizer_text(), prep.negator, "v2"])
    return hashlib.sha256(text.encode("utf-8")).hexdigest()[:32]


def _complete_model(spark: SparkSession, base: str) -> str | None:
    try:
        markers = spark.read.text(f"{base}/*/{MODEL_COMPLETE}").select(F.input_file_name().alias("f"))
        found = sorted({r.f.rsplit(f"/{MODEL_COMPLETE}/", 1)[0] for r in markers.collect()})
    except AnalysisException:
        return None
    return found[0] if found else None


def stored_model(spark: SparkSession, data_dir: str, prep: Preprocessing | None = None) -> nb.NaiveBayesModel:
    """The model of this folder's training inputs, from the model store under the shared folder.

    Models are stored by :func:`training_fingerprint`; a job that finds a
    complete model for the same inputs loads it, otherwise it trains, writes
    the model and then its completion marker. Scoring jobs therefore load
    one model per run and never train on a partly written model.
    """
    prep = prep or Preprocessing()
    base = f"{shared_dir(spark)}/topicpulse/models/{training_fingerprint(spark, data_dir, prep)}"
    path = _complete_model(spark, base)
    if path is None:
        path = f"{base}/{uuid.uuid4().hex}"
        train_model(spark, data_dir, prep).save(path)
        spark.createDataFrame([("complete",)], "value string").coalesce(1).write.text(f"{path}/{MODEL_COMPLETE}")
    return nb.NaiveBayesModel.load(spark, path, prep)


def model_rows(model: nb.NaiveBayesModel) -> DataFrame:
    """The model as one table: class rows (term null) and term rows."""
    classes = model.classes.select(
        F.lit("class").alias("kind"), "label", F.lit(None).cast("string").alias("term"),
        F.col("n_docs").alias("n"), F.col("log_prior").alias("log_weight"),
    )
    terms = model.terms.select(
        F.lit("term").alias("kind"), "label", "term", "n", F.col("log_prob").alias("log_weight")
    )
    return classes.unionByName(terms)


def save_load_model(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                    prep: Preprocessing | None = None) -> DataFrame:
    """Write the trained model and read it back in a separate session; returns the reloaded rows."""
    path = store_model(spark, data_dir, model_dir, prep)
    other = spark.newSession()
    return model_rows(nb.NaiveBayesModel.load(other, path, prep))


def class_top_terms(spark: SparkSession, data_dir: str, k: int = 20,
                    prep: Preprocessing | None = None) -> DataFrame:
    """The ``k`` terms that most favour each class: ``label, rank, term, n, log_prob, margin``.

    margin is the term's log weight in the class minus its largest log
    weight in any other class (how much one occurrence moves the odds).
    The top-k is a ``row_number() <= k`` filter, which Spark plans as a
    per-task group limit before the shuffle, so a class never gathers the
    whole vocabulary in one task.
    """
    terms = train_model(spark, data_dir, prep).terms
    best = Window.partitionBy("term").orderBy(F.col("log_prob").desc())
    ranked = terms.select(
        "term", "label", "n", "log_prob",
        F.row_number().over(best).alias("_r"),
        F.max("log_prob").over(Window.partitionBy("term")).alias("_top"),
        F.nth_value("log_prob", 2).over(best.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_second"),
    )
    margin = F.when(F.col("_r") == 1, F.col("log_prob") - F.coalesce("_second", "log_prob")).otherwise(
        F.col("log_prob") - F.col("_top")
    )
    scored = ranked.select("label", "term", "n", "log_prob", margin.alias("margin"))
    order = Window.partitionBy("label").orderBy(F.col("margin").desc(), F.col("term").asc())
    top = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return top.select("label", "rank", "term", "n", "log_prob", "margin")
