import json
import math
import os
import time
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from topicpulse.plans import collection
from topicpulse.plans import training
from topicpulse.sources import snapshots as snap
from topicpulse.streaming import jobs
from topicpulse.streaming import score_stream as ss

RECORD_TYPES = pa.schema([
    ("offset", pa.int64()), ("topic", pa.string()), ("partition", pa.int32()), ("key", pa.binary()),
    ("value", pa.binary()), ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32()),
])


def write_parts(frame: pd.DataFrame, folder: str, parts: int, start: int = 0) -> None:
    """Write ``frame`` as ``parts`` Parquet files of the table folder ``wire_records.parquet``."""
    os.makedirs(os.path.join(folder, "wire_records.parquet"), exist_ok=True)
    size = math.ceil(len(frame) / parts)
    for i in range(parts):
        chunk = frame.iloc[i * size:(i + 1) * size]
        path = os.path.join(folder, "wire_records.parquet", f"part-{start + i:04d}.parquet")
        pq.write_table(pa.Table.from_pandas(chunk, schema=RECORD_TYPES, preserve_index=False), path)


def records(rows):
    """Made-up stream records: (offset, title, seconds after 2024-01-01, score)."""
    base = datetime(2024, 1, 1, tzinfo=timezone.utc)
    out = []
    for offset, title, secs, score in rows:
        payload = json.dumps(json.dumps({"title": title, "time": "x", "sentiment_score": score}))
        out.append((offset, "topic_sentiment", 0, b'"ff"', payload.encode(), base + timedelta(seconds=secs), 0))
    return pd.DataFrame(out, columns=RECORD_TYPES.names)


def as_set(df, digits=9):
    return {tuple(round(v, digits) if isinstance(v, float) else v for v in r) for r in df.collect()}


def test_late_record_updates_its_window(spark, tmp_path):
    folder = str(tmp_path / "tables")
    root = str(tmp_path / "job")
    write_parts(records([(0, "a", 5, 0.2), (1, "a", 15, 0.4), (2, "b", 29, 1.0), (3, "a", 30, 0.9)]), folder, 1)
    jobs.stream_sliding_topic_mean(spark, folder, root=root)
    write_parts(records([(4, "a", 8, 0.9), (0, "a", 5, 0.2)]), folder, 1, start=1)  # a late record and a copy
    table = jobs.stream_sliding_topic_mean(spark, folder, root=root)
    base = datetime(2024, 1, 1)
    got = {(r.window_start, r.title): (r.avg_score, r.n_events) for r in table.collect()}
    assert math.isclose(got[(base, "a")][0], 0.5) and got[(base, "a")][1] == 3


def test_exported_snapshots_read_back(spark, data_root, tmp_path):
    folder = str(tmp_path / "tables")
    root = str(tmp_path / "job")
    raw = pd.read_parquet(os.path.join(data_root, "sf0.001", "wire_records.parquet"))
    write_parts(raw, folder, 2)
    files = jobs.export_window_snapshots(spark, folder, root=root, max_files=1)
    assert files.count() == 2
    assert snap.snapshot_rejects(files).count() == 0
    on_disk = spark.read.text(f"{root}/snapshot_csv", wholetext=True)
    assert on_disk.count() == 2 and on_disk.where(~snap.is_complete(F.col("value"))).count() == 0
    parsed = snap.parse_snapshot_files(files)
    latest = spark.read.parquet(f"{root}/latest")
    assert parsed.count() == latest.count()
    got = sorted((r.title, round(r.avg_score, 12)) for r in parsed.collect())
    want = sorted((r.title, round(r.avg_score, 12)) for r in latest.collect())
    assert got == want


def test_stream_pages_publish_once_across_restart(spark, data_root, tmp_path):
    src = os.path.join(data_root, "sf0.001")
    folder = str(tmp_path / "tables")
    os.makedirs(os.path.join(folder, "search_pages.parquet"))
    for name in ("list_pages", "corpus_lines", "stopwords"):
        pq.write_table(pq.read_table(os.path.join(src, f"{name}.parquet")), os.path.join(folder, f"{name}.parquet"))
    pages = pq.read_table(os.path.join(src, "search_pages.parquet")).to_pandas().sort_values("fetched_at")
    half = len(pages) // 2
    schema = pq.read_schema(os.path.join(src, "search_pages.parquet"))
    for i, part in enumerate([pages.iloc[:half], pages.iloc[half:]]):
        table = pa.Table.from_pandas(part, schema=schema, preserve_index=False)
        if i == 0:
            pq.write_table(table, os.path.join(folder, "search_pages.parquet", "part-0000.parquet"))
            first = jobs.stream_pages_to_events(spark, folder, root=str(tmp_path / "job"))
            n_first = first.count()
        else:
            pq.write_table(table, os.path.join(folder, "search_pages.parquet", "part-0001.parquet"))
    final = jobs.stream_pages_to_events(spark, folder, root=str(tmp_path / "job"))
    expected = collection.pages_to_score_events(spark, src)
    key = ["snapshot_id", "rank", "post_pos"]
    assert final.count() == final.select(*key).distinct().count()
    assert 0 < n_first < final.count()
    got = {tuple(r[:3]) + (round(r[3], 9),) for r in final.select(*key, "sentiment_score").collect()}
    want = {tuple(r[:3]) + (round(r[3], 9),) for r in expected.select(*key, "sentiment_score").collect()}
    assert got == want


def test_snapshots_go_on_while_no_records_arrive(spark, tmp_path):
    # Made-up records: two titles scored just now, then silence.
    now = datetime.now(timezone.utc)
    base = (now - datetime(2024, 1, 1, tzinfo=timezone.utc)).total_seconds()
    folder, root = str(tmp_path / "tables"), str(tmp_path / "windows")
    write_parts(records([(0, "a", base, 0.5), (1, "b", base + 1, 0.25)]), folder, 1)
    jobs.stream_sliding_topic_mean(spark, folder, root=root)
    query = ss.start_snapshots(spark, root, str(tmp_path / "boards"), every="2 seconds")
    try:
        query.awaitTermination(24)
        assert query.exception() is None
    finally:
        query.stop()
    boards = snap.parse_snapshot_files(ss.read_table(spark, str(tmp_path / "boards"), "snapshots")).collect()
    assert len({r.window_end for r in boards if r.title == "a"}) >= 2
    assert {(r.title, r.avg_score) for r in boards} == {("a", 0.5), ("b", 0.25)}


def test_closed_windows_by_value(spark, tmp_path):
    folder = str(tmp_path / "tables")
    write_parts(records([(0, "a", 0, 0.5), (1, "a", 5, 0.25), (2, "b", 25, 1.0)]), folder, 1)
    latest = jobs.stream_latest_window(spark, folder, clock="arrival").collect()
    assert [(r.window_end - r.window_start, r.title, r.avg_score, r.n_events) for r in latest] == [(timedelta(seconds=30), "a", 0.375, 2)]
    # A record minutes later closes the windows of the others; its own stay open.
    write_parts(records([(3, "c", 300, 1.0)]), folder, 1, start=1)
    closed = jobs.sliding_topic_mean_watermarked(spark, folder).collect()
    assert sorted((r.title, r.avg_score, r.n_events) for r in closed) == [("a", 0.375, 2)] * 3 + [("b", 1.0, 1)] * 3


def page_tables(src, folder):
    """Copy the training tables; returns the search pages, newest first, and the list pages."""
    os.makedirs(os.path.join(folder, "search_pages.parquet"))
    os.makedirs(os.path.join(folder, "list_pages.parquet"))
    for name in ("corpus_lines", "stopwords"):
        pq.write_table(pq.read_table(os.path.join(src, f"{name}.parquet")), os.path.join(folder, f"{name}.parquet"))
    pages = pq.read_table(os.path.join(src, "search_pages.parquet"))
    return pages.sort_by([("fetched_at", "descending")]), pq.read_table(os.path.join(src, "list_pages.parquet"))


def event_rows(events):
    return sorted((r.snapshot_id, r.rank, r.post_pos, r.time, r.sentiment_score) for r in events.collect())


def test_pages_in_reverse_order_and_late_list_fetches_give_the_batch_result(spark, data_root, tmp_path):
    src, folder, root = os.path.join(data_root, "sf0.01"), str(tmp_path / "tables"), str(tmp_path / "job")
    pages, lists = page_tables(src, folder)
    third = len(pages) // 3 + 1
    for i in range(3):
        pq.write_table(pages.slice(i * third, third), os.path.join(folder, "search_pages.parquet", f"part-{i}.parquet"))
    half = len(lists) // 2
    pq.write_table(lists.slice(0, half), os.path.join(folder, "list_pages.parquet", "part-0.parquet"))
    model_dir = str(tmp_path / "model")
    training.store_model(spark, src, model_dir)
    first = jobs.stream_pages_to_events(spark, folder, root, max_files=1, model_dir=model_dir).count()
    pq.write_table(lists.slice(half), os.path.join(folder, "list_pages.parquet", "part-1.parquet"))
    final = event_rows(jobs.stream_pages_to_events(spark, folder, root, max_files=1, model_dir=model_dir))
    assert 0 < first < len(final)
    assert final == event_rows(collection.pages_to_score_events(spark, src, model_dir=model_dir))
    assert event_rows(jobs.stream_pages_to_events(spark, folder, root, model_dir=model_dir)) == final


def test_topics_are_published_by_the_clock(spark, data_root, tmp_path):
    """A topic appears though no page arrives after it, and a second start publishes nothing again."""
    src, folder, root = os.path.join(data_root, "sf0.001"), str(tmp_path / "tables"), str(tmp_path / "job")
    pages, lists = page_tables(src, folder)
    pq.write_table(lists, os.path.join(folder, "list_pages.parquet", "part-0.parquet"))
    pq.write_table(pages, os.path.join(folder, "search_pages.parquet", "part-0.parquet"))
    want = event_rows(collection.pages_to_score_events(spark, src))

    def run_until(done, seconds):
        query = jobs.keep_publishing(spark, folder, root, timedelta(seconds=12), "1 second")
        try:
            end = time.monotonic() + seconds
            while time.monotonic() < end and not done():
                assert query.exception() is None
                time.sleep(0.5)
        finally:
            query.stop()

    run_until(lambda: ss.read_table(spark, root, "parsed") is not None, 60)
    assert ss.read_table(spark, root, "published") is None
    run_until(lambda: ss.read_table(spark, root, "decided") is not None, 60)
    run_until(lambda: False, 8)
    assert event_rows(ss.read_table(spark, root, "published")) == want
    assert ss.read_table(spark, root, "page_rejects").count() == collection.page_rejects(spark, src).count()


def test_leaderboard_of_streamed_pages(spark, data_root, tmp_path):
    """Equal to the windows of the batch job's events, for pages in reverse order and list fetches that come last."""
    src, folder, root = os.path.join(data_root, "sf0.01"), str(tmp_path / "tables"), str(tmp_path / "job")
    pages, lists = page_tables(src, folder)
    half = len(pages) // 2
    pq.write_table(pages.slice(0, half), os.path.join(folder, "search_pages.parquet", "part-0.parquet"))
    first = jobs.stream_pages_to_leaderboard(spark, folder, root)
    assert first.count() == 0
    pq.write_table(pages.slice(half), os.path.join(folder, "search_pages.parquet", "part-1.parquet"))
    pq.write_table(lists, os.path.join(folder, "list_pages.parquet", "part-0.parquet"))
    board = jobs.stream_pages_to_leaderboard(spark, folder, root).collect()
    scores = defaultdict(list)
    for e in collection.pages_to_score_events(spark, src).collect():
        at = int((datetime.strptime(e.time, "%Y-%m-%d %H:%M:%S") - datetime(1970, 1, 1, 8)).total_seconds()) // 10 * 10
        for start in (at - 20, at - 10, at):
            scores[start, e.title].append(e.sentiment_score)
    assert len(board) == len(scores) > 0
    for start in {s for s, _ in scores}:
        want = sorted((-math.fsum(v) / len(v), t, len(v)) for (s, t), v in scores.items() if s == start)
        got = sorted((r for r in board if r.window_start == datetime(1970, 1, 1) + timedelta(seconds=start)), key=lambda r: r["rank"])
        assert [(r["rank"], r.title, r.n_events) for r in got] == [(i, t, n) for i, (_, t, n) in enumerate(want, 1)]
        assert all(math.isclose(r.avg_score, -m, rel_tol=1e-12) and r.score_label == repr(round(r.avg_score, 2)) for r, (m, _, _) in zip(got, want))
