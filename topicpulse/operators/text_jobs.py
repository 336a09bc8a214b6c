"""Text preprocessing jobs: each adds a column to a table of texts.

The per-row steps are narrow Column expressions (no shuffle). Only stop-word
removal needs the stop list; it is a join against the distinct stop words,
broadcast when the list is proven small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicpulse.functions import text as T
from topicpulse.session import checked_broadcast


def with_cleaned(df: DataFrame, text_col: str = "text", out: str = "cleaned") -> DataFrame:
    return df.withColumn(out, T.clean_text(F.col(text_col)))


def with_tokens(df: DataFrame, text_col: str = "text", out: str = "tokens",
                prep: T.Preprocessing | None = None) -> DataFrame:
    """Tokens of the cleaned text."""
    prep = prep or T.Preprocessing()
    return df.withColumn(out, T.tokenize(T.clean_text(F.col(text_col)), prep.tokenizer))


def with_letter_tokens(df: DataFrame, text_col: str = "text", out: str = "tokens",
                       prep: T.Preprocessing | None = None) -> DataFrame:
    prep = prep or T.Preprocessing()
    return df.withColumn(
        out, T.letter_tokens(T.tokenize(T.clean_text(F.col(text_col)), prep.tokenizer))
    )


def with_fused_tokens(df: DataFrame, text_col: str = "text", out: str = "tokens",
                      prep: T.Preprocessing | None = None) -> DataFrame:
    return df.withColumn(out, T.preprocess_tokens(F.col(text_col), prep))


def with_words(df: DataFrame, text_col: str = "text", out: str = "words",
               prep: T.Preprocessing | None = None) -> DataFrame:
    """The full preprocessing: clean, tokenize, keep letter tokens, fuse negation, join with spaces."""
    return df.withColumn(out, T.preprocess(F.col(text_col), prep))


def explode_terms(
    df: DataFrame,
    keys: Sequence[str],
    stopwords: DataFrame | None,
    words_col: str = "words",
    keep_empty: bool = False,
) -> DataFrame:
    """One row per vectorizer term of each text: ``keys..., pos, term``.

    Terms are the lower-cased word runs of ``words_col``; those equal to a
    stop word (exact, case-sensitive) are removed with a left-anti join.
    With ``keep_empty`` a text with no term keeps one row with a null term.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    exploded = df.select(*keys, explode(T.vectorizer_terms(F.col(words_col))).alias("pos", "term"))
    if stopwords is None:
        return exploded
    stop = checked_broadcast(stopwords.select(F.col("word").alias("term")))
    if not keep_empty:
        return exploded.join(stop, "term", "left_anti")
    flagged = exploded.join(stop.withColumn("_stop", F.lit(True)), "term", "left")
    return flagged.select(
        *keys,
        F.when(F.col("_stop").isNull(), F.col("pos")).alias("pos"),
        F.when(F.col("_stop").isNull(), F.col("term")).alias("term"),
    )


def with_terms(
    df: DataFrame,
    keys: Sequence[str],
    stopwords: DataFrame | None,
    words_col: str = "words",
    out: str = "terms",
) -> DataFrame:
    """Add the ordered term list of each text after stop-word removal (may be empty).

    The stop words enter as one array, so texts are neither exploded nor
    shuffled. Those that a text holds are found once per text.
    """
    terms = df.select(*keys, T.vectorizer_terms(F.col(words_col)).alias(out))
    if stopwords is None:
        return terms
    stop = stopwords.agg(F.collect_set("word")).scalar()
    # The generator keeps the stop words of a text from being looked up again for each of its terms.
    held = terms.select("*", F.explode(F.array(F.array_intersect(out, stop))).alias("_held"))
    return held.select(*keys, F.filter(out, lambda t: ~F.array_contains("_held", t)).alias(out))


def explode_sentences(
    df: DataFrame, keys: Sequence[str], text_col: str = "text",
    delimiters: str = T.DEFAULT_SENTENCE_DELIMITERS,
) -> DataFrame:
    """One row per non-empty sentence of each text: ``keys..., sentence_pos, sentence``.

    Pieces are split at the delimiter characters and stripped; empty pieces
    are dropped and the kept ones are numbered from 0.
    """
    pieces = F.filter(T.split_sentences(F.col(text_col), delimiters), lambda p: p != "")
    return df.select(*keys, F.posexplode(pieces).alias("sentence_pos", "sentence"))
