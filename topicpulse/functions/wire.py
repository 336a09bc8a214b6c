"""Expressions for the score stream's wire format.

A record's value is UTF-8 JSON. The producer writes a JSON *string* whose
content is the JSON object ``{title, time, sentiment_score}`` (the object
is encoded twice); some producers write the object directly. Decoding
accepts both, with the consumer's defaults: a missing title is the empty
string, and a missing score is 0.5. Other titles become text as in Python, so
null, true and false give None, True and False.

All of it is built from Spark's JSON functions, so decoding runs in the JVM
and works the same on a batch table and on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Score used when a payload has no sentiment_score key.
DEFAULT_SCORE = 0.5

# Key bytes of every record the producer writes: "ff", quotes included.
PRODUCER_KEY = '"ff"'

# Producer's local time zone offset and text format of the payload time.
LOCAL_OFFSET_HOURS = 8
LOCAL_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# A decimal number written as text, e.g. "0.25", "-1", "1e-5".
_DECIMAL_TEXT = r"\A\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"

# Variant type names of JSON numbers.
_NUMERIC_KIND = r"^(DOUBLE|FLOAT|DECIMAL|BIGINT|INT|SMALLINT|TINYINT)"


# One JSON value and nothing else around it but JSON white space. Spark's parser
# stops after the first value and ignores the rest, so trailing text such as
# '{"a": 1} x' is caught by this shape check.
_ONE_JSON_VALUE = (
    r'(?s)\A[ \t\n\r]*+(?:\{.*\}|\[.*\]|"(?:[^"\\]++|\\.)*+"'
    r"|-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+|true|false|null)[ \t\n\r]*+\z"
)


def parse_one_json(text: Column) -> Column:
    """``text`` parsed into a VARIANT when it is exactly one JSON value, else null."""
    return F.when(text.rlike(_ONE_JSON_VALUE), F.try_parse_json(text))


def outer_json(value: Column) -> Column:
    """The record value parsed once as JSON into a VARIANT (null when it is not JSON)."""
    return parse_one_json(value.cast("string"))


def is_wrapped(value: Column) -> Column:
    """True when the value's top level is a JSON string (the object is encoded twice)."""
    return value.cast("string").rlike(r'\A\s*"')


def inner_json(outer: Column, wrapped: Column) -> Column:
    """The payload object: the parsed value, or the parsed content of its top-level string."""
    return F.when(wrapped, parse_one_json(F.try_variant_get(outer, "$", "string"))).otherwise(outer)


def _score_number(kind: Column, text: Column, number: Column) -> Column:
    return F.when(kind == "STRING", F.when(text.rlike(_DECIMAL_TEXT), text.try_cast("double"))).when(
        kind.rlike(_NUMERIC_KIND), number
    )


def _fields_with_repeated_keys(text: Column) -> dict[str, Column]:
    """Fields of an object text whose keys repeat: the last value of a key wins.

    Spark's VARIANT parser rejects repeated keys; its row parser accepts
    them and keeps the last value, so such objects are read with
    ``from_json`` and ``json_object_keys`` instead.
    """
    keys = F.json_object_keys(text)
    fields = F.from_json(text, "title VARIANT, sentiment_score STRING")
    raw = fields["sentiment_score"]
    has_score = F.array_contains(keys, "sentiment_score")
    number = F.when(raw.rlike(_DECIMAL_TEXT), raw.try_cast("double"))
    reason = F.when(keys.isNull(), F.lit("not_object")).when(has_score & number.isNull(), F.lit("bad_score"))
    return {
        "reason": reason,
        "title": _title_text(fields["title"], text),
        "sentiment_score": F.when(has_score, number).otherwise(F.lit(DEFAULT_SCORE)),
    }


def payload_fields(value: Column, outer: Column, wrapped: Column, inner: Column) -> dict[str, Column]:
    """``reason``, ``title`` and ``sentiment_score`` read from the parsed layers of a value.

    ``reason`` is null for a valid record, else the first of ``null_value``,
    ``not_json``, ``not_object`` and ``bad_score`` that applies. Fields are
    read with ``variant_get``, which navigates the parsed value instead of
    parsing text again. An object with repeated keys, which the VARIANT
    parser rejects, is read with the row parser (last value wins).
    """
    is_object = F.schema_of_variant(inner).startswith("OBJECT")
    raw_score = F.try_variant_get(inner, "$.sentiment_score", "variant")
    score_kind = F.schema_of_variant(raw_score)
    number = _score_number(
        score_kind, F.try_variant_get(raw_score, "$", "string"), F.try_variant_get(raw_score, "$", "double")
    )
    text = value.cast("string")
    inner_text = F.try_variant_get(outer, "$", "string")
    repeated = (
        F.when(outer.isNull() & ~wrapped & F.get_json_object(text, "$").isNotNull(), text)
        .when(wrapped & outer.isNotNull() & inner.isNull() & F.get_json_object(inner_text, "$").isNotNull()
              & inner_text.rlike(_ONE_JSON_VALUE), inner_text)
    )
    fallback = _fields_with_repeated_keys(repeated)
    use_fallback = repeated.isNotNull() & text.rlike(_ONE_JSON_VALUE)
    reason = (
        F.when(value.isNull(), F.lit("null_value"))
        .when(use_fallback, fallback["reason"])
        .when(outer.isNull(), F.lit("not_json"))
        .when(wrapped & inner.isNull(), F.lit("not_json"))
        .when(~is_object, F.lit("not_object"))
        .when(raw_score.isNotNull() & number.isNull(), F.lit("bad_score"))
    )
    title = F.when(use_fallback, fallback["title"]).otherwise(
        _title_text(F.try_variant_get(inner, "$.title", "variant"), F.when(wrapped, inner_text).otherwise(text))
    )
    score = F.when(use_fallback, fallback["sentiment_score"]).otherwise(
        F.when(raw_score.isNull(), F.lit(DEFAULT_SCORE)).otherwise(number)
    )
    return {"reason": reason, "title": title, "sentiment_score": score}


def _title_text(title: Column, json: Column) -> Column:
    """The VARIANT ``title`` of the object ``json`` as text; a number keeps its JSON text (``100.0`` stays ``100.0``)."""
    kind = F.schema_of_variant(title)
    text = F.try_variant_get(title, "$", "string")
    return F.coalesce(
        F.when(kind == "VOID", F.lit("None")).when(kind == "BOOLEAN", F.initcap(text))
        .when(kind.rlike("^(BIGINT|DECIMAL|DOUBLE)"), F.from_json(json, "title STRING")["title"]).otherwise(text),
        F.lit(""),
    )


def decode_payload(value: Column) -> dict[str, Column]:
    """``reason``, ``title`` and ``sentiment_score`` of a binary value, as plain expressions.

    For tables, :func:`topicpulse.operators.events.decode_records` computes
    the parsed layers once per record and should be preferred.
    """
    outer = outer_json(value)
    wrapped = is_wrapped(value)
    return payload_fields(value, outer, wrapped, inner_json(outer, wrapped))


def local_wall_time(ts: Column, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """The wall-clock time (``timestamp_ntz``) of an instant at a fixed UTC offset.

    Built from epoch microseconds, so the session time zone does not change it.
    """
    micros = F.unix_micros(ts) + F.lit(offset_hours * 3600 * 1_000_000)
    return F.timestamp_add("MICROSECOND", micros, F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))


def local_time_text(ts: Column, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` wall-clock text of an instant at a fixed UTC offset (seconds truncated)."""
    return F.date_format(local_wall_time(ts, offset_hours), LOCAL_TIME_FORMAT)


def encode_payload(title: Column, time_text: Column, score: Column) -> Column:
    """Binary value: a JSON string holding the JSON object ``{title, time, sentiment_score}``."""
    inner = F.to_json(F.struct(title.alias("title"), time_text.alias("time"), score.alias("sentiment_score")))
    # to_json of a one-element array escapes the object as a JSON string: ["..."];
    # dropping the brackets leaves that string.
    wrapped = F.to_json(F.array(inner))
    return F.encode(F.regexp_extract(wrapped, r"(?s)\A\[(.*)\]\z", 1), "UTF-8")


def producer_key() -> Column:
    return F.encode(F.lit(PRODUCER_KEY), "UTF-8")
