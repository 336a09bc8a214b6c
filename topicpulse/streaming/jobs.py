"""Streaming jobs over a folder of landed tables, each run to completion and read back.

Each function starts its stream over the landed records or pages with an
``availableNow`` trigger (every file present is processed, in as many
micro-batches as the source allows), waits for it, and returns the table
the stream maintains. Pass the same ``root`` again to resume from the
checkpoint: records already processed are not counted again.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topicpulse.operators import events as ev
from topicpulse.operators import windows as win
from topicpulse.plans.collection import trained_model
from topicpulse.session import new_work_dir
from topicpulse.sources import snapshots as snap
from topicpulse.sources.pages import DEFAULT_LAYOUT, PageLayout
from topicpulse.sources.wire import Subscription, landed_stream
from topicpulse.streaming import score_stream as ss
from topicpulse.streaming.pages import PagePublisher, published_leaderboard
from topicpulse.streaming.score_stream import WINDOW_SCHEMA

LIST_PAGE_SCHEMA = "snapshot_id bigint, fetched_at timestamp, url string, status int, html string"

SEARCH_PAGE_SCHEMA = (
    "page_id bigint, snapshot_id bigint, fetched_at timestamp, title string, url string, "
    "status int, html string"
)


def table_files(data_dir: str, name: str) -> str:
    """A path pattern matching the files of table ``name`` (a folder, or a single Parquet file)."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def _records(spark: SparkSession, data_dir: str, sub: Subscription | None,
             max_files: int | None) -> DataFrame:
    return landed_stream(spark, table_files(data_dir, "wire_records"), sub, max_files)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()


def _or_empty(df: DataFrame | None, spark: SparkSession, schema: str) -> DataFrame:
    return df if df is not None else spark.createDataFrame([], schema)


def ingest_score_stream(spark: SparkSession, data_dir: str, root: str | None = None,
                        sub: Subscription | None = None, max_files: int | None = None) -> DataFrame:
    """Land the score stream as a typed event table (and rejects); returns the events."""
    root = root or new_work_dir(spark, "ingest")
    _run(ss.start_ingest(_records(spark, data_dir, sub, max_files), root))
    events = ss.read_table(spark, root, "events")
    schema = "topic string, partition int, offset bigint, event_time timestamp, title string, sentiment_score double"
    return _or_empty(events, spark, schema).select(*ev.EVENT_COLUMNS)


def _live(spark: SparkSession, data_dir: str, root: str, sub: Subscription | None, max_files: int | None,
          snapshots: bool, clock: str = "arrival", compact_every: int = 30) -> None:
    _run(ss.start_live_windows(_records(spark, data_dir, sub, max_files), root, clock=clock,
                               snapshots=snapshots, compact_every=compact_every))


def stream_sliding_topic_mean(spark: SparkSession, data_dir: str, root: str | None = None,
                              sub: Subscription | None = None, max_files: int | None = None,
                              compact_every: int = 30) -> DataFrame:
    """The live window table after the whole stream: every (window, title) mean, nothing evicted."""
    root = root or new_work_dir(spark, "live_windows")
    _live(spark, data_dir, root, sub, max_files, snapshots=False, compact_every=compact_every)
    return _or_empty(ss.live_window_table(spark, root), spark, WINDOW_SCHEMA)


def live_topic_leaderboard(spark: SparkSession, data_dir: str, root: str | None = None,
                           as_of: datetime | None = None, sub: Subscription | None = None,
                           max_files: int | None = None) -> DataFrame:
    """The consumer end to end: ingest with rejects, live windows with snapshots, then the leaderboard.

    ``as_of`` defaults to the newest valid record time; the board is that
    of the window ending at the slide boundary at or before it.
    """
    root = root or new_work_dir(spark, "live_leaderboard")
    _run(ss.start_ingest(_records(spark, data_dir, sub, max_files), f"{root}/ingest"))
    _live(spark, data_dir, f"{root}/windows", sub, max_files, snapshots=True)
    table = _or_empty(ss.live_window_table(spark, f"{root}/windows"), spark, WINDOW_SCHEMA)
    if as_of is None:
        events = _or_empty(ss.read_table(spark, f"{root}/ingest", "events"), spark,
                           "event_time timestamp")
        clock = events.agg(F.max("event_time")).scalar()
    else:
        clock = F.lit(as_of)
    return ss.leaderboard_of(table, clock)


def sliding_topic_mean_watermarked(spark: SparkSession, data_dir: str, root: str | None = None,
                                   watermark: str = "30 seconds", max_files: int | None = None) -> DataFrame:
    """Window means emitted once their window closes under the watermark (bounded state)."""
    root = root or new_work_dir(spark, "watermarked_windows")
    _run(ss.start_watermarked_windows(_records(spark, data_dir, None, max_files), root, watermark))
    return _or_empty(ss.read_table(spark, root, "windows"), spark, WINDOW_SCHEMA).select(*win.WINDOW_COLUMNS)


def export_window_snapshots(spark: SparkSession, data_dir: str, root: str | None = None,
                            max_files: int | None = None) -> DataFrame:
    """The CSV snapshots written per batch, as ``file_id, written_at, body`` (readable by the snapshot reader)."""
    root = root or new_work_dir(spark, "snapshots")
    _live(spark, data_dir, root, None, max_files, snapshots=True)
    stored = ss.read_table(spark, root, "snapshots")
    return _or_empty(stored, spark, "file_id bigint, written_at timestamp, body string").select(
        "file_id", "written_at", "body"
    )


def stream_latest_window(spark: SparkSession, data_dir: str, root: str | None = None, clock: str = "wall",
                         max_files: int | None = None) -> DataFrame:
    """The latest closed window each micro-batch saw against its processing time.

    With ``clock="arrival"``, history is replayed against the newest window end seen so far.
    """
    root = root or new_work_dir(spark, "latest_window")
    _live(spark, data_dir, root, None, max_files, snapshots=False, clock=clock)
    latest = ss.read_table(spark, root, "latest")
    schema = WINDOW_SCHEMA + ", as_of timestamp, batch_id int"
    return _or_empty(latest, spark, schema).select("batch_id", "as_of", *win.WINDOW_COLUMNS)


def landed_pages(spark: SparkSession, data_dir: str, max_files: int | None = None) -> tuple[DataFrame, DataFrame]:
    """The list pages and the search pages of ``data_dir`` as streams of files."""

    def read(name: str, schema: str) -> DataFrame:
        reader = spark.readStream.schema(schema)
        return (reader.option("maxFilesPerTrigger", max_files) if max_files else reader).parquet(table_files(data_dir, name))

    return read("list_pages", LIST_PAGE_SCHEMA), read("search_pages", SEARCH_PAGE_SCHEMA)


def keep_publishing(spark: SparkSession, data_dir: str, root: str, settle: timedelta = timedelta(minutes=10), every: str = "10 seconds",
                    model_dir: str | None = None, kafka_servers: str | None = None, layout: PageLayout = DEFAULT_LAYOUT) -> StreamingQuery:
    """Start the producer and keep it running: each topic is published ``settle`` after its first page was seen.

    A new start with the same ``root`` goes on where the last one was stopped.
    :func:`~topicpulse.streaming.pages.published_leaderboard` ranks what was published so far.
    """
    publisher = PagePublisher(spark, trained_model(spark, data_dir, model_dir), root, layout, kafka_servers)
    return publisher.start(*landed_pages(spark, data_dir), settle, {"processingTime": every})


def _publish_all(spark: SparkSession, data_dir: str, root: str, max_files: int | None, model_dir: str | None) -> None:
    """Run the producer over the pages at hand. Topics are held until all pages are read, so their order doesn't matter."""
    publisher = PagePublisher(spark, trained_model(spark, data_dir, model_dir), root)
    _run(publisher.start(*landed_pages(spark, data_dir, max_files), settle=None))
    publisher.publish_rest()


def stream_pages_to_events(spark: SparkSession, data_dir: str, root: str | None = None,
                           max_files: int | None = None, model_dir: str | None = None) -> DataFrame:
    """The producer over the pages at hand, read as streams; returns every published event."""
    root = root or new_work_dir(spark, "stream_pages")
    _publish_all(spark, data_dir, root, max_files, model_dir)
    published = ss.read_table(spark, root, "published")
    schema = ("snapshot_id bigint, rank int, title string, post_pos int, sentiment_score double, "
              "time string, key binary, value binary")
    return _or_empty(published, spark, schema).select(
        "snapshot_id", "rank", "title", "post_pos", "sentiment_score", "time", "key", "value"
    )


def stream_pages_to_leaderboard(spark: SparkSession, data_dir: str, root: str | None = None,
                                max_files: int | None = None, model_dir: str | None = None) -> DataFrame:
    """The whole chain over the pages at hand: score and publish their posts, then rank the titles of every window.

    :func:`keep_publishing` runs the same chain until it is stopped.
    """
    root = root or new_work_dir(spark, "stream_board")
    _publish_all(spark, data_dir, root, max_files, model_dir)
    schema = ("window_start timestamp, window_end timestamp, rank int, title string, avg_score double, n_events bigint, score_label string")
    return _or_empty(published_leaderboard(spark, root), spark, schema)


def parse_exported_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of the snapshots written under ``root`` by the live job."""
    return snap.parse_snapshot_files(ss.read_table(spark, root, "snapshots"))
