"""Reports on the score stream as a whole: sweeps, what a watermark would lose, and what the live chart showed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicpulse.functions.wire import LOCAL_OFFSET_HOURS
from topicpulse.operators import windows as win
from topicpulse.plans import snapshots
from topicpulse.plans.score_stream import DECODE_SCORE_EVENTS_SQL, SLIDING_TOPIC_MEAN_SQL, decode_score_events
from topicpulse.session import checked_broadcast, materialize

# Seconds that the producer rests between two sweeps of the trending list.
PRODUCER_PAUSE = 600

DELAYS = (10, 60, 600, 3600, 21600)

# Titles of each sweep by mean score; a sweep begins after 600 seconds without an event.
SWEEP_LEADERBOARD_SQL = f"""
WITH events AS ({DECODE_SCORE_EVENTS_SQL}),
breaks AS (
  SELECT *, coalesce(epoch_us(event_time) - epoch_us(lag(event_time) OVER (ORDER BY event_time)) >= 600000000, true) AS new
  FROM events
), sweeps AS (
  SELECT *, sum(new::INT) OVER (ORDER BY event_time RANGE UNBOUNDED PRECEDING) AS sweep FROM breaks
), bounds AS (
  SELECT sweep, min(event_time) AS sweep_start, max(event_time) AS sweep_end FROM sweeps GROUP BY sweep
), means AS (
  SELECT sweep, title, sum(sentiment_score::VARCHAR::DECIMAL(28, 24))::DOUBLE / count(*) AS avg_score, count(*)::BIGINT AS n_events
  FROM sweeps GROUP BY sweep, title
)
SELECT sweep_start, sweep_end, row_number() OVER (PARTITION BY sweep ORDER BY avg_score DESC, title) AS rank, title, avg_score, n_events
FROM means JOIN bounds USING (sweep)
"""

# Events and window means that late events would change or drop under each watermark delay.
WATERMARK_LOSS_SQL = f"""
WITH events AS ({DECODE_SCORE_EVENTS_SQL}),
seen AS (
  SELECT *, max(epoch_us(event_time)) OVER (
    PARTITION BY topic, "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
  FROM events
), placed AS (
  SELECT delay, k, title, sentiment_score AS score, (epoch_us(event_time) // 10000000 - k) * 10 AS start_s,
         coalesce((epoch_us(event_time) // 10000000 - k) * 10000000 + 30000000 <= newest - delay::BIGINT * 1000000, false) AS lost
  FROM seen, range(3) r(k), (VALUES (10), (60), (600), (3600), (21600)) d(delay)
), means AS (
  SELECT delay, count(*) AS n, count(*) FILTER (WHERE lost) AS n_lost, avg(score) AS whole, avg(score) FILTER (WHERE NOT lost) AS kept
  FROM placed GROUP BY delay, start_s, title
), late AS (SELECT delay, count(*) FILTER (WHERE lost AND k = 2) AS n_late FROM placed GROUP BY delay)
SELECT delay::BIGINT AS delay_seconds, any_value(n_late)::BIGINT AS n_late, count(*) FILTER (WHERE n_lost BETWEEN 1 AND n - 1)::BIGINT AS n_changed,
       count(*) FILTER (WHERE n_lost = n)::BIGINT AS n_missing, max(abs(whole - kept)) FILTER (WHERE n_lost BETWEEN 1 AND n - 1) AS max_change
FROM means JOIN late USING (delay) GROUP BY delay
"""

# Stored snapshot rows beside the replayed means of the windows that their file names.
SNAPSHOT_AUDIT_SQL = f"""
WITH live AS (
  SELECT file_id, timezone('UTC', window_start - INTERVAL 8 HOUR) AS window_start, timezone('UTC', window_end - INTERVAL 8 HOUR) AS window_end,
         title, count(*) AS n_live, avg(avg_score) AS live_score
  FROM ({snapshots.PARSE_SNAPSHOT_FILES_SQL}) p GROUP BY ALL
), replayed AS ({SLIDING_TOPIC_MEAN_SQL}),
expected AS (
  SELECT c.*, title, avg_score, n_events
  FROM (SELECT DISTINCT file_id, window_start, window_end FROM live) c JOIN replayed USING (window_start, window_end)
)
SELECT file_id, window_start, window_end, title, coalesce(n_live, 0)::BIGINT AS n_live, live_score, avg_score AS replay_score,
       coalesce(n_events, 0)::BIGINT AS n_events, coalesce(abs(live_score - avg_score) <= 0.000001, false) AS agrees
FROM live FULL JOIN expected USING (file_id, window_start, window_end, title)
"""


def sweep_leaderboard(spark: SparkSession, data_dir: str, pause: int = PRODUCER_PAUSE) -> DataFrame:
    """All titles of each sweep of the trending list, ranked by mean score.

    A 30-second window holds only a part of the list. A sweep begins with the
    first event after ``pause`` seconds without one; a late event counts in the
    sweep of its own time.
    """
    swept = win.with_sweeps(decode_score_events(spark, data_dir), pause)
    means = swept.groupBy("sweep_start", "sweep_end", "title").agg(
        win.exact_mean(F.col("sentiment_score")).alias("avg_score"), F.count(F.lit(1)).alias("n_events")
    )
    order = Window.partitionBy("sweep_start").orderBy(F.col("avg_score").desc(), "title")
    return means.select("sweep_start", "sweep_end", F.row_number().over(order).alias("rank"), "title", "avg_score", "n_events")


def watermark_loss(spark: SparkSession, data_dir: str, delays: Sequence[int] = DELAYS) -> DataFrame:
    """What the window means would lose to late events under each watermark delay, to choose one for long runs.

    An event is lost to a window that ended ``delay`` seconds or more before the
    newest event time seen earlier in its partition. Per delay: ``n_late`` events
    lost to a window, ``n_changed`` means that lose some of their events,
    ``n_missing`` that lose all, and the greatest change of a mean.
    """
    events = win.running_max(decode_score_events(spark, data_dir), "event_time", "offset", 100_000, ["topic", "partition"], "newest")
    length, slide = win.DEFAULT_LENGTH_SECONDS, win.DEFAULT_SLIDE_SECONDS
    window = F.window("event_time", f"{length} seconds", f"{slide} seconds")
    placed = events.select("title", "event_time", "newest", "sentiment_score", window.alias("window"))
    behind = F.unix_micros("newest") - F.unix_micros("window.end")
    # What is lost under a delay is lost under all shorter ones, so one number tells all.
    times_lost = sum((F.when(behind >= delay * 1_000_000, 1).otherwise(0) for delay in delays), F.lit(0))
    # The window that ends first is lost first, so it alone tells whether an event is late.
    ends_first = F.unix_micros("window.end") - F.unix_micros("event_time") <= slide * 1_000_000
    parts = placed.groupBy("window", "title", times_lost.alias("times_lost")).agg(
        F.count("*").alias("n"), F.count_if(ends_first).alias("n_first"), win.exact_mean(F.col("sentiment_score")).alias("mean")
    )
    each = F.array(*[F.struct(F.lit(d).cast("long").alias("delay_seconds"), F.lit(rank).alias("rank")) for rank, d in enumerate(sorted(delays))])
    parts = parts.select("*", F.inline(each)).withColumn("lost", F.col("times_lost") > F.col("rank")).withColumn("total", F.col("mean") * F.col("n"))
    means = parts.groupBy("window", "title", "delay_seconds").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("lost"), F.col("n")).otherwise(0)).alias("n_lost"),
        F.sum(F.when(F.col("lost"), F.col("n_first")).otherwise(0)).alias("n_late"),
        F.sum("total").alias("total"), F.sum(F.when(~F.col("lost"), F.col("total"))).alias("kept"),
    )
    some = (F.col("n_lost") > 0) & (F.col("n_lost") < F.col("n"))
    change = F.abs(F.col("total") / F.col("n") - F.when(some, F.col("kept") / F.nullif(F.col("n") - F.col("n_lost"), F.lit(0))))
    found = means.groupBy("delay_seconds").agg(
        F.sum("n_late").alias("n_late"), F.count_if(some).alias("n_changed"), F.count_if(F.col("n_lost") == F.col("n")).alias("n_missing"), F.max(change).alias("max_change")
    )
    listed = spark.createDataFrame([(d,) for d in delays], "delay_seconds long")
    return listed.join(found, "delay_seconds", "left").fillna(0, ["n_late", "n_changed", "n_missing"])


def snapshot_audit(spark: SparkSession, data_dir: str, tolerance: float = 1e-6) -> DataFrame:
    """Every stored snapshot row beside the mean replayed from the full stream, for each window that the file names.

    Titles that only one side has get a row too. Events of other windows are left out before the means are built.
    """
    shift = F.expr(f"INTERVAL {LOCAL_OFFSET_HOURS} HOUR")
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")

    def instant(name: str):
        return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, F.col(name) - shift)).alias(name)

    rows = snapshots.parse_snapshot_files(spark, data_dir).select("file_id", instant("window_start"), instant("window_end"), "title", "avg_score")
    live = materialize(
        rows.groupBy("file_id", "window_start", "window_end", "title").agg(F.count("*").alias("n_live"), F.avg("avg_score").alias("live_score")), "live-rows"
    )
    slide = win.DEFAULT_SLIDE_SECONDS * 1_000_000
    covered = live.select("file_id", "window_start", "window_end").distinct()
    steps = F.sequence(F.lit(0), F.lit(win.DEFAULT_LENGTH_SECONDS // win.DEFAULT_SLIDE_SECONDS - 1))
    slots = covered.select(F.explode(F.transform(steps, lambda k: F.floor(F.unix_micros("window_start") / slide) + k)).alias("slot")).distinct()
    events = decode_score_events(spark, data_dir).withColumn("slot", F.floor(F.unix_micros("event_time") / slide))
    replayed = win.sliding_mean(events.join(checked_broadcast(slots), "slot", "left_semi"))
    expected = covered.join(replayed, ["window_start", "window_end"])
    both = live.join(expected, ["file_id", "window_start", "window_end", "title"], "full")
    return both.select(
        "file_id", "window_start", "window_end", "title", F.coalesce("n_live", F.lit(0)).cast("long").alias("n_live"), "live_score",
        F.col("avg_score").alias("replay_score"), F.coalesce("n_events", F.lit(0)).cast("long").alias("n_events"),
        F.coalesce(F.abs(F.col("live_score") - F.col("avg_score")) <= tolerance, F.lit(False)).alias("agrees"),
    )
