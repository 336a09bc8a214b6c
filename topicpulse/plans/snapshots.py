"""Jobs over stored CSV snapshots (``snapshot_files``): typed rows, rejects and chart leaderboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicpulse.functions.labels import text_score_label
from topicpulse.session import load_table
from topicpulse.sources import snapshots as src


# Reference SQL (DuckDB, RE2 patterns) for the snapshot jobs, used by the tests.
_FIELD_SQL = r'(?:"(?:[^"]|"")*"|[^",\r\n]*)'
_RECORD_SQL = _FIELD_SQL + "," + _FIELD_SQL + "," + _FIELD_SQL + "," + _FIELD_SQL + r"\n"
_DT_SQL = r"[0-9]+, [0-9]+, [0-9]+, [0-9]+, [0-9]+(?:, [0-9]+(?:, [0-9]+)?)?"
_TYPED_SQL = (
    r'(-?[0-9]+),"Row\(start=datetime\.datetime\((' + _DT_SQL + r')\), end=datetime\.datetime\(('
    + _DT_SQL + r')\)\)",("(?:[^"]|"")*"|[^",\r\n]*),([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\n'
)

# Every file with its records and whether its body is a complete snapshot.
SNAPSHOT_BODIES_SQL = r"""
WITH split AS (
  SELECT file_id, written_at, body,
         regexp_full_match(body, '(?s),window,title,avg\(sentiment_score\)\n(?:""" + _RECORD_SQL + r""")*') AS shaped,
         regexp_extract_all(substr(body, 36), '""" + _RECORD_SQL + r"""') AS records
  FROM snapshot_files
)
SELECT *, shaped AND list_bool_and(list_transform(records, lambda r: regexp_full_match(r, '(?s)""" + _TYPED_SQL + r"""'))) IS NOT FALSE
          AS complete
FROM split
"""

# Typed rows of the complete snapshots.
PARSE_SNAPSHOT_FILES_SQL = r"""
WITH rec AS (
  SELECT file_id, written_at, unnest(records) AS r FROM (""" + SNAPSHOT_BODIES_SQL + r""") b WHERE complete
), fields AS (
  SELECT file_id, written_at,
         regexp_extract(r, '(?s)""" + _TYPED_SQL + r"""', ['idx', 'ws', 'we', 'title', 'score']) AS f
  FROM rec
), parts AS (
  SELECT file_id, written_at, f.idx::INTEGER AS row_idx,
         string_split(f.ws, ', ') AS ws, string_split(f.we, ', ') AS we,
         CASE WHEN starts_with(f.title, '"') THEN replace(f.title[2:-2], '""', '"') ELSE f.title END AS title,
         f.score::DOUBLE AS avg_score
  FROM fields
)
SELECT file_id, written_at, row_idx,
       make_timestamp(ws[1]::BIGINT, ws[2]::BIGINT, ws[3]::BIGINT, ws[4]::BIGINT, ws[5]::BIGINT,
                      coalesce(ws[6]::DOUBLE, 0) + coalesce(ws[7]::DOUBLE, 0) / 1000000) AS window_start,
       make_timestamp(we[1]::BIGINT, we[2]::BIGINT, we[3]::BIGINT, we[4]::BIGINT, we[5]::BIGINT,
                      coalesce(we[6]::DOUBLE, 0) + coalesce(we[7]::DOUBLE, 0) / 1000000) AS window_end,
       title, avg_score
FROM parts
"""

# Bodies that are not complete snapshots, with their size in bytes.
SNAPSHOT_REJECTS_SQL = r"""
SELECT file_id, written_at, octet_length(encode(body))::BIGINT AS body_bytes
FROM (""" + SNAPSHOT_BODIES_SQL + r""") b WHERE NOT complete
"""

_LABEL_SQL = r"""
(CASE WHEN d * 100 - floor(d * 100) = 0.5 AND floor(d * 100) % 2 = 0 THEN floor(d * 100) / 100
      ELSE round(d, 2) END)::DOUBLE::VARCHAR
"""

# Each complete snapshot's rows ranked by mean, then title, then row index, with labels.
SNAPSHOT_LEADERBOARD_SQL = r"""
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY avg_score DESC, title, row_idx) AS rank,
       title, avg_score, """ + _LABEL_SQL + r""" AS score_label
FROM (SELECT *, avg_score::VARCHAR::DECIMAL(38, 18) AS d FROM (""" + PARSE_SNAPSHOT_FILES_SQL + r""") p) x
"""

# The leaderboard of the newest complete snapshot.
LATEST_SNAPSHOT_LEADERBOARD_SQL = r"""
SELECT rank, title, avg_score, score_label FROM (""" + SNAPSHOT_LEADERBOARD_SQL + r""") l
WHERE file_id = (SELECT file_id FROM (""" + SNAPSHOT_BODIES_SQL + r""") b WHERE complete
                 ORDER BY written_at DESC, file_id DESC LIMIT 1)
"""


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "snapshot_files")


def parse_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every complete snapshot; cut-off files are skipped."""
    return src.parse_snapshot_files(_files(spark, data_dir))


def snapshot_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots read while being rewritten, with their size in bytes."""
    return src.snapshot_rejects(_files(spark, data_dir))


def rank_snapshot_rows(rows: DataFrame) -> DataFrame:
    """Rank each file's rows by mean descending, then title, then row index; add the label.

    A partition is one snapshot file, bounded by the titles of one window.
    """
    order = Window.partitionBy("file_id").orderBy(
        F.col("avg_score").desc(), F.col("title").asc(), F.col("row_idx").asc()
    )
    return rows.select(
        "file_id", F.row_number().over(order).alias("rank"), "title", "avg_score",
        text_score_label(F.col("avg_score")).alias("score_label"),
    )


def snapshot_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chart's ranking of every complete snapshot."""
    return rank_snapshot_rows(parse_snapshot_files(spark, data_dir))


def latest_snapshot_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranking of the newest complete snapshot (greatest written_at, then file_id).

    The newest complete file is found with a scalar subquery, so only that
    file's rows are parsed into the result; a complete header-only file is
    the newest snapshot and gives no rows.
    """
    files = _files(spark, data_dir)
    complete = files.where(src.is_complete(F.col("body")))
    newest = complete.agg(F.max(F.struct("written_at", "file_id"))["file_id"]).scalar()
    rows = src.parse_snapshot_files(files.where(F.col("file_id") == newest))
    return rank_snapshot_rows(rows).select("rank", "title", "avg_score", "score_label")
