"""Bounded, repeatable samples of labelled rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def per_label(df: DataFrame, label: str, key: Column, size: int) -> DataFrame:
    """About ``size`` rows of each value of ``label`` (all of them, if fewer), chosen by a hash of ``key``."""
    counts = df.groupBy(F.col(label).alias("_of")).agg(F.count("*").alias("_rows"))
    chance = F.pmod(F.xxhash64(key, F.lit(11)), F.lit(1_000_000)) / 1_000_000
    return df.join(counts, F.col(label) == F.col("_of")).where(chance * F.col("_rows") < size).drop("_of", "_rows")
