"""Command-line consumer of the score stream.

    consumer.py <bootstrap-servers> <subscribe|subscribePattern|assign> <topics> --root <shared folder>

Starts two streaming queries on the Kafka topic(s): one lands decoded
events and rejected records, the other keeps the live window table. A third
one writes the latest closed window as a CSV snapshot every 10 seconds, under
``<root>/snapshots``. A replay with ``--available-now`` writes one snapshot
for each micro-batch instead, under ``<root>/windows``.
Restarting with the same ``--root`` resumes from the checkpoints.
``--landed <path>`` replays records landed as Parquet instead of Kafka.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from topicpulse.sources.wire import SUBSCRIPTION_KINDS, Subscription, kafka_stream, landed_stream
from topicpulse.streaming import score_stream as ss


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(description="Live sentiment leaderboard of trending topics")
    parser.add_argument("bootstrap_servers")
    parser.add_argument("subscribe_type", choices=SUBSCRIPTION_KINDS)
    parser.add_argument("topics")
    parser.add_argument("--root", required=True, help="shared folder for checkpoints and tables")
    parser.add_argument("--landed", help="read records landed as Parquet under this path instead of Kafka")
    parser.add_argument("--interval", default="10 seconds", help="micro-batch and snapshot interval")
    parser.add_argument("--available-now", action="store_true",
                        help="process what is available, then stop (for replays of landed files)")
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName("topicpulse-consumer").getOrCreate()
    sub = Subscription(args.subscribe_type, args.topics)

    def records():
        if args.landed:
            return landed_stream(spark, args.landed, sub)
        return kafka_stream(spark, args.bootstrap_servers, sub)

    trigger = {"availableNow": True} if args.available_now else {"processingTime": args.interval}
    # Kafka delivers each offset once under the checkpoint; landed files may hold copies.
    dedupe = bool(args.landed)
    ingest = ss.start_ingest(records(), f"{args.root}/ingest", trigger, dedupe=dedupe)
    windows = ss.start_live_windows(records(), f"{args.root}/windows", trigger, clock="wall", dedupe=dedupe,
                                    snapshots=args.available_now)
    queries = [ingest, windows]
    if not args.available_now:
        queries.append(ss.start_snapshots(spark, f"{args.root}/windows", f"{args.root}/snapshots", args.interval))
    try:
        if args.available_now:
            ingest.awaitTermination()
            windows.awaitTermination()
        else:
            spark.streams.awaitAnyTermination()
    finally:
        for query in queries:
            if query.isActive:
                query.stop()


if __name__ == "__main__":
    main()
