"""Finding the words of Han text, and splitting text with a list of words.

Han text has no spaces. A string of characters is taken for a word if its parts
stand together far more often than chance would have it (cohesion), and if many
different characters stand before and after it (variety).

Strings are counted with map-side combining, so neither a long text nor a
frequent character gathers in one task. Only strings that can still qualify are
counted again with their neighbours.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicpulse.session import checked_broadcast, materialize

LONGEST_WORD = 4

#: Most words of a list that splits text; each Python worker holds them all.
MAX_WORDS = 1_000_000

#: How the names of splitters begin.
WORDS_NAME = "words "


def _strings(texts: DataFrame, text: str, shortest: int, neighbours: bool = False) -> DataFrame:
    """``word`` for every string of adjacent Han characters, with the characters ``before`` and ``after`` it if asked for.

    A missing neighbour, at the start or end of a text, is null.
    """
    # The generators keep the arrays from being computed again for every character, and the strings from being made one by one in a lambda.
    chars = F.struct(
        F.regexp_extract_all(F.col(text), F.lit("(?s)."), F.lit(0)).alias("all"),
        F.regexp_extract_all(F.regexp_replace(text, r"(?s)\P{IsHan}", " "), F.lit("(?s)."), F.lit(0)).alias("han"),
    )
    places = texts.select(F.inline(F.array(chars))).select("all", "han", F.posexplode("han").alias("at", "char")).where("char != ' '")

    def of_length(n: int) -> Column:
        word = F.concat(*[F.get("han", F.col("at") + k) for k in range(n)]).alias("word")
        return F.struct(word, F.get("all", F.col("at") - 1).alias("before"), F.get("all", F.col("at") + n).alias("after")) if neighbours else F.struct(word)

    found = places.select(F.inline(F.array(*[of_length(n) for n in range(shortest, LONGEST_WORD + 1)])))
    # A string that would go past the end of its text is null.
    return found.where(~F.col("word").contains(" "))


def discover_words(texts: DataFrame, text: str = "text", min_cohesion: float = 20.0, min_variety: int = 5) -> DataFrame:
    """``word, n, cohesion, variety`` for the words of 2 to 4 Han characters in ``texts``.

    ``n`` counts all occurrences, overlapping ones too. Cohesion is the least
    ratio, over all cuts into two parts, of ``n`` to the number expected if the
    parts met by chance. Variety is the smaller number of different characters
    directly before and directly after the word, where each start and end of a
    text counts as one more.
    """
    counts = _strings(texts, text, 1).groupBy("word").agg(F.count("*").alias("n"))
    # A word has at least as many occurrences as neighbours, and its parts have no fewer.
    counts = materialize(counts.where((F.col("n") >= min_variety) | (F.char_length("word") == 1)), "strings")
    characters = counts.where(F.char_length("word") == 1).agg(F.coalesce(F.sum("n"), F.lit(0))).scalar()
    words = counts.where((F.char_length("word") > 1) & (F.col("n") >= min_variety))
    cut = words.select("word", "n", F.explode(F.sequence(F.lit(1), F.char_length("word") - 1)).alias("at"))
    cut = cut.select("word", "n", F.substring("word", F.lit(1), F.col("at")).alias("left"), F.substring("word", F.col("at") + 1, F.lit(LONGEST_WORD)).alias("right"))
    for side in ("left", "right"):
        cut = cut.join(counts.select(F.col("word").alias(side), F.col("n").alias(f"n_{side}")), side)
    ratio = F.col("n").cast("double") * characters / (F.col("n_left").cast("double") * F.col("n_right"))
    cohesive = cut.groupBy("word", "n").agg(F.min(ratio).alias("cohesion")).where(F.col("cohesion") >= min_cohesion)
    cohesive = materialize(cohesive, "cohesive")

    seen = _strings(texts, text, 2, neighbours=True).join(checked_broadcast(cohesive.select("word")), "word", "left_semi")
    sides = seen.select("word", F.inline(F.array(*[F.struct(F.lit(s).alias("side"), F.col(s).alias("next")) for s in ("before", "after")])))
    kinds = sides.groupBy("word", "side", "next").agg(F.count("*").alias("n"))
    # Null stands for a start or end of a text, and each of these counts.
    variety = kinds.groupBy("word", "side").agg(F.sum(F.when(F.col("next").isNull(), F.col("n")).otherwise(1)).alias("variety"))
    variety = variety.groupBy("word").agg(F.min("variety").alias("variety")).where(F.col("variety") >= min_variety)
    return cohesive.join(variety, "word").select("word", "n", "cohesion", "variety")


class WordSplitter:
    """A tokenizer that splits Han text into listed words, for :class:`~topicpulse.functions.text.Preprocessing`.

    In each run of Han characters, from left to right, the longest listed word
    at a place is a token, or else the single character. Runs of other letters
    and digits are tokens as they are. The list is stored with a model.
    """

    def __init__(self, spark: SparkSession, words: Iterable[str]):
        self.words = tuple(sorted({w for w in words if w}))
        if len(self.words) > MAX_WORDS:
            raise ValueError(f"{len(self.words)} words are too many to split text with; at most {MAX_WORDS} fit")
        longest: dict[str, int] = {}
        for word in self.words:
            longest[word[0]] = max(longest.get(word[0], 1), len(word))
        self._shared = shared = spark.sparkContext.broadcast((frozenset(self.words), longest))

        def split(runs: pd.Series) -> pd.Series:
            known, longest = shared.value
            return runs.map(lambda text: None if text is None else _split_runs(text, known, longest))

        self._split = F.pandas_udf(split, "array<string>")

    @classmethod
    def of_table(cls, words: DataFrame) -> WordSplitter:
        """From a column ``word``, which is worked out once; more words than can split text are refused."""
        found = [r.word for r in words.select("word").limit(MAX_WORDS + 1).collect()]
        if len(found) > MAX_WORDS:
            raise ValueError(f"more than {MAX_WORDS} words are too many to split text with; ask for more cohesion or variety")
        return cls(words.sparkSession, found)

    def __call__(self, text: Column) -> Column:
        runs = F.regexp_extract_all(text, F.lit(r"\p{IsHan}+|[\p{L}\p{N}&&[^\p{IsHan}]]+"), F.lit(0))
        # A space marks the runs that stay whole.
        return self._split(F.transform(runs, lambda run: F.when(run.rlike(r"\A\p{IsHan}"), run).otherwise(F.concat(F.lit(" "), run))))

    @property
    def name(self) -> str:
        """Equal for equal word lists."""
        return WORDS_NAME + hashlib.sha256("\n".join(self.words).encode()).hexdigest()


def _split_runs(runs: Iterable[str], known: frozenset[str], longest: dict[str, int]) -> list[str]:
    tokens = []
    for run in runs:
        if run[0] == " ":
            tokens.append(run[1:])
            continue
        at = 0
        while at < len(run):
            size = min(longest.get(run[at], 1), len(run) - at)
            while size > 1 and run[at : at + size] not in known:
                size -= 1
            tokens.append(run[at : at + size])
            at += size
    return tokens
