"""Score labels for charts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def shortest_decimal(x: Column) -> Column:
    """The shortest decimal that reads back as the same double, as ``decimal(38, 18)``.

    A double is identified by its correctly rounded 17 significant digits;
    when 15 or 16 digits already read back as the same double, the shortest
    such decimal is that rounding (digits are padded with zeros, which does
    not change the value). ``%.Ng`` rounds the exact binary value, so this
    does not depend on how the JVM prints doubles.
    """
    def digits(n: int) -> Column:
        return F.format_string(f"%.{n}g", x)

    chosen = (
        F.when(digits(15).try_cast("double") == x, digits(15))
        .when(digits(16).try_cast("double") == x, digits(16))
        .otherwise(digits(17))
    )
    return chosen.try_cast("decimal(38,18)")


def text_score_label(score: Column, digits: int = 2) -> Column:
    """The score as it was written, rounded half to even at ``digits`` decimals: 0.615 gives ``0.62``.

    For scores that were read from text. Written without padding, like :func:`score_label`.
    """
    return F.bround(shortest_decimal(score), digits).cast("double").cast("string")


def score_label(score: Column) -> Column:
    """The score rounded to two decimals by its exact binary value, as short text: ``0.5``, ``1.0``, ``0.61``.

    0.615 is stored slightly below that number and gives 0.61. Only a value
    exactly between two labels, such as 0.125, goes to the even digit. The
    score is split into two parts whose products with 200 are exact for
    scores below 2 ** 24, so the side of the midpoint is never guessed.
    """
    below = F.floor(score * 100)
    coarse = F.floor(score * (1 << 20)) / float(1 << 20)
    side = (coarse * 200 - (2 * below + 1)) + (score - coarse) * 200
    up = F.when(side > 0, 1).when(side < 0, 0).otherwise(below % 2)
    return ((below + up) / 100).cast("string")
