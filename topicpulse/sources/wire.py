"""The score stream as records: from Kafka, or from records landed as a table.

Records have Kafka's schema ``key, value, topic, partition, offset,
timestamp, timestampType``. A consumer names what it reads with one of
Kafka's subscription options; the same option filters a landed table so a
replay reads exactly what the live consumer would. A record is identified
by ``(topic, partition, offset)``: copies landed more than once are one
record.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_TOPIC = "topic_sentiment"
RECORD_KEY = ["topic", "partition", "offset"]
SUBSCRIPTION_KINDS = ("subscribe", "subscribePattern", "assign")

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)


@dataclass(frozen=True)
class Subscription:
    """A Kafka subscription option and its value.

    * ``subscribe``: comma-separated topic names;
    * ``subscribePattern``: a Java regex that must match the whole topic name;
    * ``assign``: JSON ``{"topic": [partition, ...], ...}``.
    """

    kind: str = "subscribe"
    value: str = DEFAULT_TOPIC

    def __post_init__(self):
        if self.kind not in SUBSCRIPTION_KINDS:
            raise ValueError(f"subscription must be one of {SUBSCRIPTION_KINDS}, got {self.kind!r}")

    def condition(self) -> Column:
        """The filter selecting this subscription's records from a landed table."""
        topic = F.col("topic")
        if self.kind == "subscribe":
            names = [t.strip() for t in self.value.split(",") if t.strip()]
            return topic.isin(names)
        if self.kind == "subscribePattern":
            return topic.rlike(f"\\A(?:{self.value})\\z")
        assigned = json.loads(self.value)
        cond = F.lit(False)
        for name, parts in assigned.items():
            cond = cond | ((topic == name) & F.col("partition").isin([int(p) for p in parts]))
        return cond


def subscribed_records(records: DataFrame, sub: Subscription | None = None) -> DataFrame:
    """The subscribed records of a landed table, each ``(topic, partition, offset)`` once.

    The subscription filter is a plain predicate, so it is pushed to the
    Parquet scan. A record landed more than once is an identical row, so
    copies are removed with a distinct over the record's columns: a hash
    aggregate that combines copies map-side before its shuffle (keeping the
    binary payload out of aggregation buffers, which would force a sort).
    """
    sub = sub or Subscription()
    columns = [f.name for f in RECORD_SCHEMA.fields]
    return records.where(sub.condition()).select(*columns).distinct()


def kafka_stream(spark: SparkSession, bootstrap_servers: str, sub: Subscription | None = None,
                 **options: str) -> DataFrame:
    """A live Kafka stream with the given subscription (needs the Kafka connector on the classpath)."""
    sub = sub or Subscription()
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option(sub.kind, sub.value)
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def landed_stream(spark: SparkSession, path: str, sub: Subscription | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Records landed as Parquet files under ``path``, read as a stream with Kafka's schema."""
    sub = sub or Subscription()
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path).where(sub.condition())


def publish_to_kafka(events: DataFrame, bootstrap_servers: str, topic: str, **options: str) -> None:
    """Write ``key, value`` rows to a Kafka topic (needs the Kafka connector on the classpath).

    Records are keyed as given; Kafka assigns partitions by key hash, so a
    constant key keeps all records in one partition, in the producer's order.
    """
    writer = (
        events.select("key", "value").write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
    )
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save()
