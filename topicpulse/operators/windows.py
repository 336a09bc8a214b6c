"""Sliding-window title means and their leaderboards.

Windows are half-open ``[start, start + length)`` with starts aligned to
multiples of the slide since the epoch, so each event falls into
``length / slide`` windows. The window mean is one hash aggregate on
``(window, title)``: partial sums and counts are combined map-side, so a
title that holds a large share of events does not overload one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicpulse.functions.labels import score_label

DEFAULT_LENGTH_SECONDS = 30
DEFAULT_SLIDE_SECONDS = 10

HISTORY_COLUMNS = ["window_start", "window_end", "rank", "title", "avg_score", "n_events", "score_label"]

WINDOW_COLUMNS = ["window_start", "window_end", "title", "avg_score", "n_events"]


def exact_mean(value: Column) -> Column:
    """A mean that does not depend on the order of the rows.

    Values are summed as decimals, with 24 digits after the point; only those
    beyond ten thousand are summed as doubles.
    """
    exact = value.try_cast("decimal(28,24)")
    total = F.coalesce(F.sum(exact).cast("double"), F.lit(0.0)) + F.coalesce(F.sum(F.when(exact.isNull(), value)), F.lit(0.0))
    return F.when(F.count(value) > 0, total / F.count(value))


def sliding_mean(events: DataFrame, length: int = DEFAULT_LENGTH_SECONDS,
                 slide: int = DEFAULT_SLIDE_SECONDS, time_col: str = "event_time",
                 value_col: str = "sentiment_score", key_col: str = "title") -> DataFrame:
    """``window_start, window_end, title, avg_score, n_events`` per window and title with events."""
    w = F.window(F.col(time_col), f"{length} seconds", f"{slide} seconds")
    return events.groupBy(w.alias("window"), F.col(key_col).alias("title")).agg(
        exact_mean(F.col(value_col)).alias("avg_score"), F.count(F.lit(1)).alias("n_events")
    ).select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "title", "avg_score", "n_events",
    )


def closed_boundary(as_of: Column, slide: int = DEFAULT_SLIDE_SECONDS) -> Column:
    """The latest slide boundary at or before ``as_of``: floor(epoch seconds / slide) * slide."""
    micros = F.unix_micros(as_of)
    step = slide * 1_000_000
    return F.timestamp_micros(F.floor(micros / F.lit(step)).cast("long") * F.lit(step))


def latest_closed_window(windows: DataFrame, as_of: Column, slide: int = DEFAULT_SLIDE_SECONDS) -> DataFrame:
    """The rows of the window that ended at the latest slide boundary before ``as_of``."""
    return windows.where(F.col("window_end") == closed_boundary(as_of, slide))


def ranked(windows: DataFrame, partition_cols: Sequence[str] = ("window_start",)) -> DataFrame:
    """Add ``rank`` (by mean descending, ties by title in code point order) and ``score_label``.

    Each partition is one window's titles, bounded by the titles seen in one
    window length, so ranking never gathers the stream's history in a task.
    """
    order = Window.partitionBy(*partition_cols).orderBy(F.col("avg_score").desc(), F.col("title").asc())
    return windows.withColumn("rank", F.row_number().over(order)).withColumn(
        "score_label", score_label(F.col("avg_score"))
    )


def running_max(rows: DataFrame, value: str, order: str, width: int, keys: Sequence[str] = (), out: str = "running") -> DataFrame:
    """Add ``out``: the greatest ``value`` among the rows before each one in the order of the long column ``order``.

    Rows are ordered within ranges of ``width``, and each range hands its
    greatest value on, so one task orders the rows of one range, or one row
    for each range. Null for the first row of each of ``keys``.
    """
    ranges = rows.withColumn("_range", F.floor(F.col(order) / width))
    within = Window.partitionBy(*keys, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    handed = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    tops = ranges.groupBy(*keys, "_range").agg(F.max(value).alias("_top")).withColumn("_top", F.max("_top").over(handed))
    return ranges.withColumn("_within", F.max(value).over(within)).join(tops, [*keys, "_range"]).withColumn(
        out, F.greatest("_within", "_top")
    ).drop("_range", "_top", "_within")


def with_sweeps(events: DataFrame, pause: int, time_col: str = "event_time") -> DataFrame:
    """Add ``sweep_start`` and ``sweep_end`` to events; a sweep ends before a pause of ``pause`` seconds or more.

    Events in one slot as long as the pause always belong together. So only
    the first and last time of each slot are put in order, not the events.
    """
    slot = F.floor(F.unix_micros(F.col(time_col)) / (pause * 1_000_000))
    placed = events.withColumn("_slot", slot)
    slots = placed.groupBy("_slot").agg(F.min(time_col).alias("_first"), F.max(time_col).alias("_last"))
    slots = running_max(slots, "_last", "_slot", 10_000, out="_before")
    apart = F.unix_micros("_first") - F.unix_micros("_before") >= pause * 1_000_000
    slots = slots.withColumn("_start", F.when(F.coalesce(apart, F.lit(True)), F.col("_first")))
    slots = running_max(slots, "_start", "_slot", 10_000, out="_earlier")
    slots = slots.select("_slot", "_last", F.coalesce("_start", "_earlier").alias("sweep_start"))
    ends = slots.groupBy("sweep_start").agg(F.max("_last").alias("sweep_end"))
    return placed.join(slots.drop("_last").join(ends, "sweep_start"), "_slot").drop("_slot")
