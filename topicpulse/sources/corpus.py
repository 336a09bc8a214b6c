"""Readers for the labelled corpus and the stop-word list.

Corpus lines look like ``doc_id,label,content``, with no header and no
quoting: the content may hold further commas, so the CSV reader cannot be
used. Lines are split at their first two commas with ``split(..., 3)``.
Lines that cannot be parsed are not fatal: they go to a rejects table with
a reason, and every line lands in exactly one of the two outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicpulse.functions.text import strip_unicode

_INT_TEXT = r"\A[+-]?[0-9]+\z"

# A character that is not Unicode white space, as strip_unicode sees it.
_NOT_BLANK = r"(?U)[^\s\x{1C}-\x{1F}]"


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``reason`` (null when valid) and, for valid lines, ``doc_id, label, text``.

    Reasons are ``blank``: empty or only white space; ``missing_field``: fewer
    than two commas; ``bad_label``: the label field, stripped, is not a 32-bit
    integer written as an optional sign and ASCII digits.
    """
    # The generators keep a line from being split and its label from being read again for each column and filter.
    split = lines.select("line_id", "split", "line", F.explode(F.array(F.split("line", ",", 3))).alias("parts"))
    field = split.select("*", F.explode(F.array(strip_unicode(F.try_element_at("parts", F.lit(2))))).alias("field"))
    number = F.when(F.col("field").rlike(_INT_TEXT), F.col("field").try_cast("int"))
    fields = field.select("*", F.inline(F.array(F.struct(number.alias("number"), (~F.col("line").rlike(_NOT_BLANK)).alias("blank")))))
    reason = (
        F.when(F.col("blank"), F.lit("blank"))
        .when(F.size("parts") < 3, F.lit("missing_field"))
        .when(F.col("number").isNull(), F.lit("bad_label"))
    )
    valid = reason.isNull()
    return fields.select(
        "line_id", "split", "line", reason.alias("reason"),
        F.when(valid, F.try_element_at("parts", F.lit(1))).alias("doc_id"),
        F.when(valid, F.col("number")).alias("label"),
        F.when(valid, F.try_element_at("parts", F.lit(3))).alias("text"),
    )


def parse_labeled_corpus(lines: DataFrame) -> DataFrame:
    """Valid corpus lines as ``line_id, split, doc_id, label, text``; text is kept unchanged."""
    return classify_lines(lines).where(F.col("reason").isNull()).select(
        "line_id", "split", "doc_id", "label", "text"
    )


def corpus_rejects(lines: DataFrame) -> DataFrame:
    """Corpus lines that cannot be parsed, unchanged, with the reason."""
    return classify_lines(lines).where(F.col("reason").isNotNull()).select("line_id", "split", "line", "reason")


def load_stopwords(words: DataFrame) -> DataFrame:
    """Distinct stop words: each line stripped of Unicode white space, empty lines dropped.

    Case and Unicode form are kept. The list is a small dictionary; the
    distinct runs as a partial aggregate before its shuffle.
    """
    word = strip_unicode(F.col("word"))
    return words.select(word.alias("word")).where(F.col("word") != "").distinct()
