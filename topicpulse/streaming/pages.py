"""The collect-score-publish job over list and search pages that arrive as streams.

Both kinds of pages arrive as files, in any order. Each micro-batch parses its
pages, quarantines failing ones and stores the rest. A topic is published once
it has settled, that is, when its first passing page was seen some time ago, so
that an earlier-fetched page that arrives a little later can still be chosen:
for each kept topic the earliest-fetched passing page (ties to the smallest
page_id). Pages wait until their list fetch is there. The clock is a third
stream, so a topic is published on time though no page arrives.

A published topic is never published again. If an earlier-fetched page
arrives after that, the decision stands and the page is recorded in
``late_pages``.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topicpulse.operators import naive_bayes as nb
from topicpulse.operators import topics as tp
from topicpulse.operators import windows as win
from topicpulse.plans.collection import score_events
from topicpulse.session import materialize
from topicpulse.sources import pages as pg
from topicpulse.sources.pages import DEFAULT_LAYOUT, PageLayout
from topicpulse.sources.wire import DEFAULT_TOPIC, publish_to_kafka
from topicpulse.streaming.score_stream import _start, _write_batch, read_table

TOPIC = ["snapshot_id", "rank"]


class PagePublisher:
    """Publishes scored events for the topics of stored pages, each topic once.

    Outputs under ``root``: ``published`` (the events), ``decided`` (topic ->
    page), ``page_rejects`` and ``late_pages``. With ``kafka_servers``, events
    also go to the Kafka topic; after a crash, those of the interrupted batch
    may be sent again.
    """

    def __init__(self, spark: SparkSession, model: nb.NaiveBayesModel, root: str, layout: PageLayout = DEFAULT_LAYOUT,
                 kafka_servers: str | None = None, kafka_topic: str = DEFAULT_TOPIC):
        self.spark, self.model, self.root, self.layout = spark, model, root, layout
        self.kafka_servers, self.kafka_topic = kafka_servers, kafka_topic

    def start(self, lists: DataFrame, pages: DataFrame, settle: timedelta | None, trigger: dict | None = None) -> StreamingQuery:
        """Store the pages of each micro-batch and publish the topics first seen ``settle`` ago or earlier.

        With ``settle=None``, nothing is published until :meth:`publish_rest`.
        A trigger by processing time brings the clock, and the query then runs
        until it is stopped.
        """
        arriving = lists.withColumn("source", F.lit("list")).unionByName(pages.withColumn("source", F.lit("search")), allowMissingColumns=True)
        if trigger and "processingTime" in trigger:
            ticks = self.spark.readStream.format("rate").option("rowsPerSecond", 1).load()
            arriving = arriving.unionByName(ticks.select(F.lit("clock").alias("source")), allowMissingColumns=True)

        def handle(batch: DataFrame, batch_id: int) -> None:
            now = datetime.now(timezone.utc)
            stored = []
            for source, table, parse in (("list", "lists", pg.parse_list_pages), ("search", "parsed", pg.parse_search_pages)):
                new = batch.where(F.col("source") == source)
                found = not new.isEmpty()
                if found:
                    _write_batch(parse(new, self.layout).withColumn("seen_at", F.lit(now)), self.root, table, batch_id)
                stored.append(self.spark.read.parquet(f"{self.root}/{table}/batch_id={batch_id}") if found else None)
            if any(table is not None for table in stored):
                _write_batch(pg.rejects_from_parsed(*stored), self.root, "page_rejects", batch_id)
            if settle is not None:
                self._publish(batch_id, now - settle)

        return _start(arriving, self.root, handle, "append", trigger)

    def _kept_topics(self) -> DataFrame | None:
        """Kept topics of the stored list pages; a page that was stored twice counts once."""
        lists = read_table(self.spark, self.root, "lists")
        if lists is None:
            return None
        rows = pg.trending_from_parsed(lists.drop("seen_at", "batch_id")).distinct()
        return tp.rank_kept(rows).select("snapshot_id", "rank", "row_pos", "title")

    def publish_rest(self) -> None:
        """Publish every topic that still waits, for the end of a run over the pages at hand."""
        decided = read_table(self.spark, self.root, "decided")
        last = decided.agg(F.min("batch_id")).first()[0] if decided is not None else None
        # Negative numbers keep these steps apart from the micro-batches. An
        # interrupted step has no decisions yet, so the next one overwrites it.
        self._publish(min(last or 0, 0) - 1, None)

    def _publish(self, step: int, seen_until: datetime | None) -> None:
        parsed, kept = read_table(self.spark, self.root, "parsed"), self._kept_topics()
        if parsed is None or kept is None:
            return
        pages = pg.passing_pages(parsed, "seen_at", "batch_id")
        candidates = kept.join(pages, ["snapshot_id", "title"], "inner")
        earlier = read_table(self.spark, self.root, "decided")
        if earlier is not None:
            earlier = earlier.where(F.col("batch_id") != step).select(*TOPIC, F.col("fetched_at").alias("chosen_at"))
            candidates = materialize(candidates, "candidates")
            late = candidates.join(earlier, TOPIC, "inner").where(F.col("fetched_at") < F.col("chosen_at"))
            _write_batch(late.select(*TOPIC, "title", "page_id", "fetched_at"), self.root, "late_pages", step)
            candidates = candidates.join(earlier, TOPIC, "left_anti")
        first = F.min(F.struct("fetched_at", "page_id", "batch_id"))
        chosen = candidates.groupBy(*TOPIC, "row_pos", "title").agg(first.alias("first"), F.min("seen_at").alias("seen_at"))
        if seen_until is not None:
            chosen = chosen.where(F.col("seen_at") <= F.lit(seen_until))
        columns = [*TOPIC, "row_pos", "title", "first.page_id", "first.fetched_at", F.col("first.batch_id").alias("page_batch")]
        decided = materialize(chosen.select(*columns), "decided")
        if decided.isEmpty():
            return

        # The batch number is part of the join, so only the folders that hold chosen pages are read.
        texts = tp.post_texts(pg.posts_from_parsed(parsed), "batch_id").select(
            "page_id", F.col("batch_id").alias("page_batch"), "post_pos", "text"
        )
        events = score_events(self.model, decided.join(texts, ["page_id", "page_batch"], "inner"))
        _write_batch(events, self.root, "published", step)
        if self.kafka_servers:
            publish_to_kafka(self.spark.read.parquet(f"{self.root}/published/batch_id={step}"), self.kafka_servers, self.kafka_topic)
        _write_batch(decided, self.root, "decided", step)  # last: it marks the step's events as published


def published_leaderboard(spark: SparkSession, root: str) -> DataFrame | None:
    """The titles of every 30-second window ranked by the mean score of the events published under ``root``.

    The event time is the fetch time of the post's page. It can be read at any time while a publisher runs.
    """
    events = read_table(spark, root, "published")
    if events is None:
        return None
    return win.ranked(win.sliding_mean(events, time_col="fetched_at")).select(*win.HISTORY_COLUMNS)
