"""Jobs that find words in the labelled corpus and train on words instead of single characters."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicpulse.functions.text import DEFAULT_NEGATOR, Preprocessing, clean_text
from topicpulse.operators import words as wd
from topicpulse.plans import training

# Words of 2 to 4 Han characters in the cleaned train texts, by cohesion and variety.
DISCOVER_WORDS_SQL = r"""
WITH texts AS (
  SELECT line_id, cleaned FROM (""" + training.PREPROCESSED_CORPUS_SQL + r""") p WHERE split = 'train'
), places AS (
  SELECT cleaned, unnest(range(1, length(cleaned) + 1)) AS i FROM texts
), strings AS (
  SELECT substring(cleaned, i, k) AS w,
         CASE WHEN i > 1 THEN substring(cleaned, i - 1, 1) END AS prev,
         CASE WHEN i + k <= length(cleaned) THEN substring(cleaned, i + k, 1) END AS next
  FROM places, range(1, 5) r(k)
  WHERE i + k - 1 <= length(cleaned) AND regexp_full_match(substring(cleaned, i, k), '\p{Han}+')
), counts AS (
  SELECT w, count(*) AS n, count(DISTINCT prev) + count(*) - count(prev) AS before,
         count(DISTINCT next) + count(*) - count(next) AS after
  FROM strings GROUP BY w
), total AS (SELECT sum(n) AS characters FROM counts WHERE length(w) = 1
), cohesion AS (
  SELECT c.w, min(c.n::DOUBLE * characters / (a.n::DOUBLE * b.n)) AS cohesion
  FROM counts c, range(1, 4) r(k), total, counts a, counts b
  WHERE k < length(c.w) AND a.w = substring(c.w, 1, k) AND b.w = substring(c.w, k + 1)
  GROUP BY c.w
)
SELECT w AS word, n::BIGINT AS n, cohesion, least(before, after)::BIGINT AS variety
FROM counts JOIN cohesion USING (w)
WHERE cohesion >= 20 AND least(before, after) >= 5
"""


def discover_words(spark: SparkSession, data_dir: str, min_cohesion: float = 20.0, min_variety: int = 5) -> DataFrame:
    """The words of the cleaned train texts, new ones included, as a list for splitting text."""
    lines = training.parse_labeled_corpus(spark, data_dir).where(F.col("split") == "train")
    return wd.discover_words(lines.select(clean_text(F.col("text")).alias("text")), "text", min_cohesion, min_variety)


def train_word_model(spark: SparkSession, data_dir: str, words: DataFrame | Iterable[str] | None = None,
                     model_dir: str | None = None, rejects_dir: str | None = None, negator: str = DEFAULT_NEGATOR) -> DataFrame:
    """Train, store and evaluate as :func:`~topicpulse.plans.training.train_evaluate_model` does, on listed words.

    ``words`` is a list or a table with a column ``word``; by default, the words
    are those of :func:`discover_words`. The list is stored with the model, so
    jobs that load it from ``model_dir`` split their texts alike.
    """
    if words is None:
        words = discover_words(spark, data_dir)
    splitter = wd.WordSplitter.of_table(words) if isinstance(words, DataFrame) else wd.WordSplitter(spark, words)
    return training.train_evaluate_model(spark, data_dir, model_dir, rejects_dir, Preprocessing(splitter, negator))
