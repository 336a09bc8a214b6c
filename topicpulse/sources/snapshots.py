"""Reader for the CSV snapshots of the live window table.

Each stored snapshot is the text of one CSV file written by pandas: a
header ``,window,title,avg(sentiment_score)`` and one line per row with a
row index, the window as ``"Row(start=datetime.datetime(...), end=...)"``
in naive local time, the title (quoted when it holds a comma, quote or line
break) and the mean. A reader may have caught a file while it was being
rewritten, so a body is trusted only when it is complete: it ends with a
line feed and every line after the header is such a record. Incomplete
bodies go to a rejects table instead.

Parsing is regex and array work on the body column; possessive quantifiers
keep the Java matcher linear on long bodies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER = ",window,title,avg(sentiment_score)"

_QUOTED = r'"(?:[^"]++|"")*+"'
_PLAIN = r'[^",\r\n]*+'
_FIELD = rf"(?:{_QUOTED}|{_PLAIN})"
_RECORD = rf"{_FIELD},{_FIELD},{_FIELD},{_FIELD}\n"

_DT_ARGS = r"[0-9]+, [0-9]+, [0-9]+, [0-9]+, [0-9]+(?:, [0-9]+(?:, [0-9]+)?)?"
_NUMBER = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_TYPED = (
    r"\A(-?[0-9]+),"
    rf'"Row\(start=datetime\.datetime\(({_DT_ARGS})\), end=datetime\.datetime\(({_DT_ARGS})\)\)",'
    rf"({_QUOTED}|{_PLAIN}),({_NUMBER})\n\z"
)


def _rest(body: Column) -> Column:
    return F.substr(body, F.lit(len(HEADER) + 2))


def _records(body: Column) -> Column:
    """The record lines after the header, each with its line feed."""
    return F.regexp_extract_all(_rest(body), F.lit(_RECORD), 0)


def is_complete(body: Column) -> Column:
    """True when the body is a whole snapshot file: header, typed records, final line feed.

    The records found after the header must tile the rest of the body
    exactly, so nothing is skipped or left over, and each must be a typed
    record. Every pattern is applied to one record at a time, which keeps
    the regex engine's work per match bounded however long the file is.
    """
    records = _records(body)
    return (
        body.startswith(HEADER + "\n")
        & (F.array_join(records, "") == _rest(body))
        & F.forall(records, lambda r: r.rlike(_TYPED))
    )


def _naive_time(args: Column) -> Column:
    p = F.split(args, ", ")
    second = F.coalesce(F.try_element_at(p, F.lit(6)).cast("int"), F.lit(0))
    micro = F.coalesce(F.try_element_at(p, F.lit(7)).cast("int"), F.lit(0))
    secs = (second.cast("decimal(16,6)") + micro.cast("decimal(16,6)") / F.lit(1_000_000)).cast("decimal(16,6)")
    return F.try_make_timestamp_ntz(
        F.try_element_at(p, F.lit(1)).cast("int"), F.try_element_at(p, F.lit(2)).cast("int"), F.try_element_at(p, F.lit(3)).cast("int"),
        F.try_element_at(p, F.lit(4)).cast("int"), F.try_element_at(p, F.lit(5)).cast("int"), secs,
    )


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"')
    inner = F.regexp_replace(F.regexp_extract(field, r'(?s)\A"(.*)"\z', 1), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def parse_snapshot_files(files: DataFrame) -> DataFrame:
    """One typed row per record of every complete body.

    ``file_id, written_at, row_idx, window_start, window_end, title, avg_score``;
    the window bounds stay in the file's naive local time.
    """
    complete = files.where(is_complete(F.col("body")))
    rec = complete.select("file_id", "written_at", F.explode(_records(F.col("body"))).alias("rec"))

    def g(i: int) -> Column:
        return F.regexp_extract("rec", _TYPED, i)

    return rec.select(
        "file_id", "written_at",
        g(1).cast("int").alias("row_idx"),
        _naive_time(g(2)).alias("window_start"),
        _naive_time(g(3)).alias("window_end"),
        _unquote(g(4)).alias("title"),
        g(5).cast("double").alias("avg_score"),
    )


def snapshot_rejects(files: DataFrame) -> DataFrame:
    """Bodies that are not complete snapshot files, with their size in UTF-8 bytes."""
    return files.where(~is_complete(F.col("body"))).select(
        "file_id", "written_at", F.octet_length("body").cast("long").alias("body_bytes")
    )
