"""Score events: decoding stream records into typed rows, and encoding rows as records.

All steps are per-record expressions, so they run unchanged on batch tables
and on streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicpulse.functions import wire as W

EVENT_COLUMNS = ["topic", "partition", "offset", "event_time", "title", "sentiment_score"]


def _once(df: DataFrame, **columns) -> DataFrame:
    """Add columns computed once per row.

    They are produced by a generator over a one-element array; the optimizer
    neither inlines generator output into later expressions nor pushes
    filters on it below the generator, so a parsed JSON value referenced by
    many expressions (and by a pushed-down validity filter) is parsed once.
    """
    row = F.struct(*[col.alias(name) for name, col in columns.items()])
    return df.select("*", F.inline(F.array(row)))


def decode_records(records: DataFrame) -> DataFrame:
    """Every record with its decoded fields and ``reason`` (null when valid)."""
    value = F.col("value")
    parsed = _once(records, _outer=W.outer_json(value), _wrapped=W.is_wrapped(value))
    parsed = _once(parsed, _inner=W.inner_json(F.col("_outer"), F.col("_wrapped")))
    d = W.payload_fields(value, F.col("_outer"), F.col("_wrapped"), F.col("_inner"))
    return parsed.select(
        "topic", "partition", "offset", "timestamp",
        F.col("timestamp").alias("event_time"),
        d["title"].alias("title"),
        d["sentiment_score"].alias("sentiment_score"),
        d["reason"].alias("reason"),
    )


def valid_events(decoded: DataFrame) -> DataFrame:
    """Typed score events of the valid records; the event time is the record timestamp."""
    return decoded.where(F.col("reason").isNull()).select(*EVENT_COLUMNS)


def rejected_records(decoded: DataFrame) -> DataFrame:
    """Records that cannot be decoded, with the reason."""
    return decoded.where(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "timestamp", "reason"
    )


def decode_events(records: DataFrame) -> DataFrame:
    return valid_events(decode_records(records))


def encode_events(events: DataFrame, offset_hours: int = W.LOCAL_OFFSET_HOURS) -> DataFrame:
    """Add the producer's wire fields: constant key, local ``time`` text, doubly encoded value."""
    time_text = W.local_time_text(F.col("event_time"), offset_hours)
    return events.select(
        "topic", "partition", "offset",
        W.producer_key().alias("key"),
        W.encode_payload(F.col("title"), time_text, F.col("sentiment_score")).alias("value"),
        "title", "sentiment_score",
        time_text.alias("time"),
    )
