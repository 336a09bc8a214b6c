"""Text expressions shared by training and scoring.

Every function maps Columns to a Column and is built from Spark's own
string, regex and array functions, so preprocessing runs inside whole-stage
code generation with no Python in the hot path. Patterns are Java regular
expressions.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four cleaning rules, applied in this order; each match becomes one space.
# (?d) makes "." stop only at a line feed, so "\r" is an ordinary character.
#   1. {%...%} location and topic tags
#   2. @mentions up to the next ASCII space (included) or the end of the text
#   3. 【...】 bracketed headlines
#   4. the zero-width space U+200B
CLEAN_PATTERNS = (
    r"(?d)\{%.+?%\}",
    r"(?d)@.+?( |$)",
    r"(?d)【.+?】",
    r"\x{200B}",
)

# One token per Han character, one per run of other letters or digits.
TOKEN_PATTERN = r"\p{IsHan}|[\p{L}\p{N}&&[^\p{IsHan}]]+"

# The same tokens without those that hold a digit.
LETTER_TOKEN_PATTERN = (
    r"[\p{IsHan}&&\p{L}]|(?<![\p{L}\p{N}&&[^\p{IsHan}]])[\p{L}&&[^\p{IsHan}]]++(?![\p{N}&&[^\p{IsHan}]])"
)

# A token made only of Unicode letters (general category L).
LETTERS_ONLY = r"\A\p{L}+\z"

# The negation word glued to the token after it.
DEFAULT_NEGATOR = "不"

# Terms of the vectorizer: maximal runs of letters, digits and underscore.
TERM_PATTERN = r"[\p{L}\p{N}_]+"

# Sentence delimiters: full-width full stop, exclamation and question marks.
DEFAULT_SENTENCE_DELIMITERS = "。！？"

# Unicode white space as Python's str.strip() sees it (\s under (?U) plus the
# information separators U+001C..U+001F). U+200B and U+FEFF are not white space.
_WS = r"[\s\x{1C}-\x{1F}]"
_STRIP_PATTERN = rf"(?U)\A{_WS}+|{_WS}+\z"


def strip_unicode(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (Spark's trim only removes spaces)."""
    return F.regexp_replace(col, _STRIP_PATTERN, "")


def clean_text(col: Column) -> Column:
    """Blank out tags, mentions, bracketed headlines and zero-width spaces, in that order."""
    out = col
    for pattern in CLEAN_PATTERNS:
        out = F.regexp_replace(out, pattern, " ")
    return out


# Tokenizers by name: "script" splits Han text into characters; "whitespace"
# takes text that is already segmented into words separated by white space.
TOKENIZERS = ("script", "whitespace")


@dataclass(frozen=True)
class Preprocessing:
    """Settings of the text preprocessing, stored with a model so scoring repeats them.

    ``tokenizer`` is a name from ``TOKENIZERS`` or a function from a cleaned
    text to its array of words, such as a pandas UDF around a dictionary
    segmenter. Words must not hold spaces.
    """

    tokenizer: str | Callable[[Column], Column] = "script"
    negator: str = DEFAULT_NEGATOR

    def __post_init__(self):
        if not callable(self.tokenizer) and self.tokenizer not in TOKENIZERS:
            raise ValueError(f"unknown tokenizer {self.tokenizer!r}; use one of {TOKENIZERS} or a function")

    def tokenizer_text(self) -> str:
        """The tokenizer's name, or the expression that its function makes; a UDF shows its name only.

        A function with an attribute ``name`` goes by that.
        """
        if not callable(self.tokenizer):
            return self.tokenizer
        return getattr(self.tokenizer, "name", None) or str(self.tokenizer(F.col("text")))


def tokenize(col: Column, tokenizer: str | Callable[[Column], Column] = "script") -> Column:
    """Ordered word tokens of a text.

    ``script``: each Han character, and each run of other letters or digits.
    ``whitespace``: the white-space separated words of pre-segmented text.
    A function is applied as it is.
    """
    if callable(tokenizer):
        return tokenizer(col)
    if tokenizer == "whitespace":
        return F.filter(F.split(col, r"(?U)\s+"), lambda t: t != "")
    return F.regexp_extract_all(col, F.lit(TOKEN_PATTERN), 0)


def letter_tokens(tokens: Column) -> Column:
    """Keep the tokens made entirely of letters; a token holding any digit is dropped."""
    return F.filter(tokens, lambda t: t.rlike(LETTERS_ONLY))


def _split_words(joined: Column) -> Column:
    return F.when(joined == "", F.array().cast("array<string>")).otherwise(F.split(joined, " "))


def _join_fused(tokens: Column, negator: str) -> Column:
    """The tokens joined with spaces, each negator glued to the next one.

    Tokens never hold spaces, so on the space-joined list one regex replace
    does the scan: a whole negator token followed by a token becomes their
    concatenation, and the search resumes after the pair.
    """
    neg = re.escape(negator).replace("\\ ", " ")
    pattern = rf"(?<![^ ]){neg} ([^ ]+)"
    replacement = negator.replace("\\", "\\\\").replace("$", "\\$") + "$1"
    return F.regexp_replace(F.array_join(tokens, " "), pattern, replacement)


def fuse_negation(tokens: Column, negator: str = DEFAULT_NEGATOR) -> Column:
    """Glue each token equal to ``negator`` to the token after it, left to right, without overlap."""
    return _split_words(_join_fused(tokens, negator))


def preprocess_tokens(text: Column, prep: Preprocessing | None = None) -> Column:
    """clean -> tokenize -> letter tokens -> negation fusion, as a token array."""
    prep = prep or Preprocessing()
    return fuse_negation(letter_tokens(tokenize(clean_text(text), prep.tokenizer)), prep.negator)


def preprocess(text: Column, prep: Preprocessing | None = None) -> Column:
    """The preprocessed words of a text joined with single spaces ('' when none remain)."""
    prep = prep or Preprocessing()
    cleaned = clean_text(text)
    if prep.tokenizer == "script":
        tokens = F.regexp_extract_all(cleaned, F.lit(LETTER_TOKEN_PATTERN), F.lit(0))  # one pass over the text, not one for each token
    else:
        tokens = letter_tokens(tokenize(cleaned, prep.tokenizer))
    return _join_fused(tokens, prep.negator)


def vectorizer_terms(words: Column) -> Column:
    """Lower-case the words and take the runs of word characters, in order, repeats kept."""
    return F.regexp_extract_all(F.lower(words), F.lit(TERM_PATTERN), 0)


def split_sentences(text: Column, delimiters: str = DEFAULT_SENTENCE_DELIMITERS) -> Column:
    """Pieces of a text between delimiter characters, each stripped of Unicode white space.

    Empty pieces are kept here so that callers can number them; drop them
    with a filter on ``piece != ''``.
    """
    cls = "[" + "".join(re.escape(c) for c in delimiters) + "]"
    return F.transform(F.split(text, cls, -1), strip_unicode)
