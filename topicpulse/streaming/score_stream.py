"""Structured Streaming jobs over the score stream.

Every job reads stream records (Kafka, or records landed as Parquet files),
removes redelivered copies by ``(topic, partition, offset)`` with streaming
de-duplication, decodes payloads with the same expressions as the batch
jobs, and writes its outputs from ``foreachBatch``. Each micro-batch writes
into its own ``batch_id=<n>`` folder with overwrite, so a batch replayed
after a failure replaces its own output instead of adding to it; together
with the checkpoint this gives exactly-once tables across restarts.

Folders under a job's ``root``:

* ``checkpoint``: offsets, commits and state of the streaming query;
* ``events`` / ``rejects``: decoded events and undecodable records;
* ``window_changes``: window means updated by each batch (update mode);
  :func:`live_window_table` merges them into the current value per
  (window, title);
* ``window_base``: the merged windows up to some batch, by day;
* ``clock``: each batch's time and the base it left, written after its changes;
* ``snapshots``: one CSV snapshot of the latest closed window per batch,
  also kept as a table of ``file_id, written_at, body``;
* ``latest``: the latest closed window seen by each batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topicpulse.functions.wire import LOCAL_OFFSET_HOURS, local_wall_time
from topicpulse.operators import events as ev
from topicpulse.operators import windows as win
from topicpulse.sources.snapshots import HEADER
from topicpulse.sources.wire import RECORD_KEY

WINDOW_KEY = ["window_start", "title"]
WINDOW_SCHEMA = "window_start timestamp, window_end timestamp, title string, avg_score double, n_events bigint"
CLOCK_SCHEMA = "as_of timestamp, base int"


def _batch_path(root: str, table: str, batch_id: int) -> str:
    return f"{root}/{table}/batch_id={batch_id}"


def _write_batch(df: DataFrame, root: str, table: str, batch_id: int, fmt: str = "parquet",
                 partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(_batch_path(root, table, batch_id))


def _start(df: DataFrame, root: str, handler: Callable[[DataFrame, int], None], output_mode: str,
           trigger: dict | None) -> StreamingQuery:
    writer = (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{root}/checkpoint")
        .foreachBatch(handler)
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """All batches written so far to ``<root>/<table>``, or None before the first batch."""
    try:
        return spark.read.parquet(f"{root}/{table}")
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def _read_clock(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    """The clock row of one batch, or None when that batch hasn't stored its changes yet."""
    if batch_id < 0:
        return None
    try:
        return spark.read.schema(CLOCK_SCHEMA).parquet(_batch_path(root, "clock", batch_id))
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def newest_batch(spark: SparkSession, root: str) -> int:
    """Id of the last batch that stored its changes; -1 before the first.

    Batches are numbered without gaps, so a search by name finds it and no
    folder is listed, however long the run.
    """
    missing = 1
    while _read_clock(spark, root, missing - 1) is not None:
        missing *= 2
    low, high = missing // 2 - 1, missing - 1
    while high - low > 1:
        middle = (low + high) // 2
        if _read_clock(spark, root, middle) is not None:
            low = middle
        else:
            high = middle
    return low


def decoded_stream(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Records once each, with decoded fields and ``reason``.

    With ``dedupe`` copies landed more than once are dropped by record key;
    the state then holds every key seen. A Kafka source with checkpointed
    offsets delivers each offset once, so live consumers pass ``dedupe=False``
    and keep no such state.
    """
    if dedupe:
        records = records.dropDuplicates(RECORD_KEY)
    return ev.decode_records(records)


def start_ingest(records: DataFrame, root: str, trigger: dict | None = None,
                 dedupe: bool = True) -> StreamingQuery:
    """Land decoded events in ``<root>/events`` and undecodable records in ``<root>/rejects``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        _write_batch(ev.valid_events(batch), root, "events", batch_id)
        _write_batch(ev.rejected_records(batch), root, "rejects", batch_id)
        batch.unpersist()

    return _start(decoded_stream(records, dedupe), root, handle, "append", trigger)


def window_updates(records: DataFrame, length: int = win.DEFAULT_LENGTH_SECONDS,
                   slide: int = win.DEFAULT_SLIDE_SECONDS, dedupe: bool = True) -> DataFrame:
    """Sliding-window means of valid events; in update mode each batch emits the changed windows."""
    return win.sliding_mean(ev.valid_events(decoded_stream(records, dedupe)), length, slide)


def _with_day(rows: DataFrame) -> DataFrame:
    """Add ``day``: days from 1970 to the window's end, in UTC whatever the session's time zone."""
    return rows.withColumn("day", _day_of(F.col("window_end")))


def _day_of(time: Column) -> Column:
    return F.floor(F.unix_seconds(time) / 86_400).cast("int")


def _base_of(spark: SparkSession, root: str, batch_id: int) -> int | None:
    """The batch up to which the windows were merged when ``batch_id`` ended."""
    clock = _read_clock(spark, root, batch_id)
    return clock.first()["base"] if clock is not None else None


def _base_parts(spark: SparkSession, root: str, base: int | None) -> dict[int, str]:
    """The run that wrote each day of a base."""
    if base is None:
        return {}
    return {p.day: p.run for p in spark.read.parquet(f"{root}/window_base/parts/upto={base}").collect()}


def _changes_after(spark: SparkSession, root: str, base: int | None, upto: int) -> DataFrame:
    """Changed windows of the batches after ``base``, read by their names."""
    paths = [_batch_path(root, "window_changes", b) for b in range(0 if base is None else base + 1, upto + 1)]
    schema = f"{WINDOW_SCHEMA}, batch_id int"
    if not paths:
        return _with_day(spark.createDataFrame([], schema))
    return _with_day(spark.read.schema(schema).option("basePath", f"{root}/window_changes").parquet(*paths))


def _merge(spark: SparkSession, root: str, parts: dict[int, str], changes: DataFrame, where: Column) -> DataFrame:
    """The latest row of every (window, title) among the parts of a base and later changes."""
    rows = changes.where(where)
    if parts:
        folder = f"{root}/window_base/rows"
        reader = spark.read.schema(f"{WINDOW_SCHEMA}, day int, run string").option("basePath", folder)
        base = reader.parquet(*[f"{folder}/day={day}/run={run}" for day, run in parts.items()])
        rows = rows.unionByName(base.where(where).drop("run").withColumn("batch_id", F.lit(-1)))
    latest = F.max_by(F.struct(*win.WINDOW_COLUMNS, "day"), F.col("batch_id"))
    return rows.groupBy(*WINDOW_KEY).agg(latest.alias("w")).select("w.*")


def live_window_table(spark: SparkSession, root: str, end: Column | None = None,
                      upto: int | None = None) -> DataFrame | None:
    """The current mean of every (window, title): the row from the latest batch that updated it.

    Reads the newest base and the change folders of later batches only.
    With ``end``, only windows that end then are read, from the base of
    that day. ``upto`` gives the table as that batch left it.
    """
    upto = newest_batch(spark, root) if upto is None else upto
    if upto < 0:
        return None
    base = _base_of(spark, root, upto)
    where = F.lit(True) if end is None else (F.col("window_end") == end) & (F.col("day") == _day_of(end))
    return _merge(spark, root, _base_parts(spark, root, base), _changes_after(spark, root, base, upto), where).drop("day")


def compact_window_changes(spark: SparkSession, root: str, base: int | None, upto: int) -> None:
    """Merge the changes after ``base`` up to batch ``upto`` into a new base.

    Only days with changes are written again; the new base refers to the
    earlier files of all others. Nothing is deleted: files of a failed
    attempt belong to no base and are never read.
    """
    parts = _base_parts(spark, root, base)
    changes = _changes_after(spark, root, base, upto)
    changed = {r.day for r in changes.select("day").distinct().collect()}
    run = f"run-{uuid.uuid4().hex}"
    merged = _merge(spark, root, {d: parts[d] for d in changed & parts.keys()}, changes, F.lit(True))
    merged.withColumn("run", F.lit(run)).write.mode("append").partitionBy("day", "run").parquet(f"{root}/window_base/rows")
    rows = sorted((parts | dict.fromkeys(changed, run)).items())
    spark.createDataFrame(rows, "day int, run string").coalesce(1).write.mode("overwrite").parquet(
        f"{root}/window_base/parts/upto={upto}"
    )


CLOCKS = ("wall", "arrival")


def _batch_clock(spark: SparkSession, root: str, batch: DataFrame, batch_id: int, clock: str,
                 length: int, base: int | None) -> Column:
    """The time a batch runs at, kept in ``<root>/clock`` (one row per batch) with the newest base.

    ``wall``: the wall clock. ``arrival``: the slide boundary at or before
    the newest event seen so far (newest window end minus the length), so a
    replay of stored records sees the windows it would have seen live. It
    never moves back when a batch holds only late records.
    """
    if clock == "wall":
        now = spark.range(1).select(F.current_timestamp().alias("as_of"))
    else:
        ends = batch.select((F.col("window_end") - F.make_interval(secs=F.lit(length))).alias("as_of"))
        # Each batch stores the running maximum, so the previous batch's row is enough.
        before = _read_clock(spark, root, batch_id - 1)
        if before is not None:
            ends = ends.unionByName(before.select("as_of"))
        now = ends.agg(F.max("as_of").alias("as_of"))
    _write_batch(now.withColumn("base", F.lit(base).cast("int")), root, "clock", batch_id)
    return spark.read.parquet(_batch_path(root, "clock", batch_id)).select(F.max("as_of")).scalar()


def snapshot_body(rows: DataFrame, offset_hours: int = LOCAL_OFFSET_HOURS) -> DataFrame:
    """The CSV text of a window result, in the consumer's snapshot format, as one row ``body``.

    Rows are numbered by title; the window is written as a Python ``Row`` of
    naive local datetimes; titles with a comma, quote or line break are
    quoted. A snapshot is one window's titles, so it is small.
    """

    def py_datetime(ts: Column) -> Column:
        wall = local_wall_time(ts, offset_hours)
        micros = (F.unix_micros(ts) % 1_000_000).cast("int")
        base = F.concat_ws(", ", F.year(wall), F.month(wall), F.dayofmonth(wall), F.hour(wall), F.minute(wall))
        sec = F.second(wall)
        tail = (
            F.when(micros != 0, F.concat_ws(", ", F.lit(""), sec, micros))
            .when(sec != 0, F.concat_ws(", ", F.lit(""), sec))
            .otherwise(F.lit(""))
        )
        return F.concat(F.lit("datetime.datetime("), base, tail, F.lit(")"))

    quoted = F.when(
        F.col("title").rlike('[",\r\n]'),
        F.concat(F.lit('"'), F.regexp_replace("title", '"', '""'), F.lit('"')),
    ).otherwise(F.col("title"))
    window_text = F.concat(
        F.lit('"Row(start='), py_datetime(F.col("window_start")), F.lit(", end="),
        py_datetime(F.col("window_end")), F.lit(')"'),
    )
    lines = rows.select(
        F.struct(F.col("title"), F.col("window_start")).alias("k"),
        F.concat_ws(",", window_text, quoted, F.col("avg_score").cast("string")).alias("line"),
    )
    gathered = lines.agg(F.sort_array(F.collect_list(F.struct("k", "line"))).alias("rows"))
    numbered = F.transform("rows", lambda r, i: F.concat(i.cast("string"), F.lit(","), r["line"], F.lit("\n")))
    return gathered.select(F.concat(F.lit(HEADER + "\n"), F.array_join(numbered, "")).alias("body"))


def _write_snapshot(latest: DataFrame, root: str, batch_id: int) -> None:
    """Write a window result as a CSV file and as a row of the table ``snapshots``."""
    body = snapshot_body(latest).persist()
    # The text writer ends the file with a line feed of its own.
    _write_batch(body.select(F.regexp_replace("body", r"\n\z", "").alias("body")), root, "snapshot_csv", batch_id, fmt="text")
    stored = body.select(F.lit(batch_id).cast("long").alias("file_id"), F.current_timestamp().alias("written_at"), "body")
    _write_batch(stored, root, "snapshots", batch_id)
    body.unpersist()


def start_snapshots(spark: SparkSession, windows_root: str, root: str, every: str = "10 seconds",
                    slide: int = win.DEFAULT_SLIDE_SECONDS) -> StreamingQuery:
    """Write the latest closed window as a CSV snapshot by the clock, also while no records arrive.

    Reads the live window table under ``windows_root``, up to the last
    micro-batch that was stored in full, and writes under ``root``. Ticks of
    a rate source drive it.
    """

    def handle(ticks: DataFrame, batch_id: int) -> None:
        now = F.lit(datetime.now(timezone.utc))
        table = live_window_table(spark, windows_root, win.closed_boundary(now, slide))
        if table is None:
            return
        _write_snapshot(win.latest_closed_window(table, now, slide), root, batch_id)

    ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).load()
    return _start(ticks, root, handle, "append", {"processingTime": every})


def start_live_windows(
    records: DataFrame, root: str, trigger: dict | None = None, clock: str = "wall",
    length: int = win.DEFAULT_LENGTH_SECONDS, slide: int = win.DEFAULT_SLIDE_SECONDS,
    snapshots: bool = True, dedupe: bool = True, compact_every: int = 30,
) -> StreamingQuery:
    """Keep the live window table and, per batch, the latest closed window and its CSV snapshot.

    The window table is merged per batch by (window, title) from update-mode
    output; nothing is evicted, so late records update old windows. After
    each batch the latest closed window (against the batch clock: ``wall``
    time, or ``arrival``, the newest window end seen) is written to
    ``latest`` and, with ``snapshots``, as a CSV file plus a row of the
    ``snapshots`` table. Every ``compact_every`` batches the table is
    compacted into a new base; reads name the folders they need, so a
    batch's cost does not grow with the run's length.
    """
    spark = records.sparkSession
    if clock not in CLOCKS:
        raise ValueError(f"clock must be one of {CLOCKS}, got {clock!r}")

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, root, "window_changes", batch_id)
        base = _base_of(spark, root, batch_id - 1)
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            compact_window_changes(spark, root, base, batch_id)
            base = batch_id
        as_of = _batch_clock(spark, root, batch, batch_id, clock, length, base)
        table = live_window_table(spark, root, win.closed_boundary(as_of, slide), upto=batch_id)
        latest = win.latest_closed_window(table, as_of, slide).persist()
        _write_batch(latest.withColumn("as_of", as_of), root, "latest", batch_id)
        if snapshots:
            _write_snapshot(latest, root, batch_id)
        latest.unpersist()

    updates = window_updates(records, length, slide, dedupe)
    return _start(updates, root, handle, "update", trigger)


def start_watermarked_windows(
    records: DataFrame, root: str, watermark: str = "30 seconds", trigger: dict | None = None,
    length: int = win.DEFAULT_LENGTH_SECONDS, slide: int = win.DEFAULT_SLIDE_SECONDS,
) -> StreamingQuery:
    """Window means with a watermark in append mode, so state stays bounded on long runs.

    A window is written once, when the watermark passes its end; records
    later than the watermark are dropped, and copies are removed only within
    the watermark.
    """
    events = (
        ev.decode_records(records)
        .withWatermark("event_time", watermark)
        .dropDuplicatesWithinWatermark(RECORD_KEY)
    )
    windows = win.sliding_mean(ev.valid_events(events), length, slide)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, root, "windows", batch_id)

    return _start(windows, root, handle, "append", trigger)


def leaderboard_of(table: DataFrame, as_of: Column, slide: int = win.DEFAULT_SLIDE_SECONDS) -> DataFrame:
    """Rank the titles of the latest closed window of a window table."""
    latest = win.latest_closed_window(table, as_of, slide)
    return win.ranked(latest).select(
        "rank", "window_start", "window_end", "title", "avg_score", "n_events", "score_label"
    )
