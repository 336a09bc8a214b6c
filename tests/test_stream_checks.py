"""Snapshots against the replayed stream, and sweeps, on made-up records."""

from datetime import datetime, timedelta, timezone

from topicpulse.plans import stream_checks

RECORDS = "offset long, topic string, partition int, key binary, value binary, timestamp timestamp, timestampType int"
START = datetime(2026, 3, 1, 12, tzinfo=timezone.utc)


def record(offset, title, seconds, score):
    value = '{"title": "%s", "sentiment_score": %s}' % (title, score)
    return (offset, "topic_sentiment", offset % 2, None, bytearray(value.encode()), START + timedelta(seconds=seconds), 0)


def test_snapshot_rows_that_agree(spark, table_dir):
    window = '"Row(start=datetime.datetime(2026, 3, 1, 20, 0), end=datetime.datetime(2026, 3, 1, 20, 0, 30))"'
    lines = [f"0,{window},a,0.3", f"1,{window},b,0.9", f"2,{window},gone,0.5"]
    body = "\n".join([",window,title,avg(sentiment_score)", *lines]) + "\n"
    rows = [record(0, "a", 0, 0.2), record(1, "a", 29, 0.4), record(2, "a", 30, 1), record(3, "b", 5, 0.8), record(4, "new", 6, 0.1)]
    folder = table_dir(wire_records=(rows, RECORDS), snapshot_files=([(7, START, body), (8, START, "cut off")], "file_id long, written_at timestamp, body string"))
    audit = {r.title: r for r in stream_checks.snapshot_audit(spark, folder).collect()}
    assert {t: (r.file_id, r.n_live, r.n_events, r.agrees) for t, r in audit.items()} == {
        "a": (7, 1, 2, True), "b": (7, 1, 1, False), "gone": (7, 1, 0, False), "new": (7, 0, 1, False),
    }


def test_sweeps_are_parted_by_the_pause_alone(spark, table_dir):
    """Gaps just below and exactly at the pause, in slots of the clock that begin anywhere."""
    times = [0, 599, 1198, 1798, 1799, 100_000, 100_599.999, 101_199.999]
    rows = [record(i, "ab"[i % 2], t, 0.5) for i, t in enumerate(times)]
    folder = table_dir(wire_records=(rows, RECORDS))
    found = {(r.sweep_start, r.sweep_end): 0 for r in stream_checks.sweep_leaderboard(spark, folder).collect()}
    for r in stream_checks.sweep_leaderboard(spark, folder).collect():
        found[r.sweep_start, r.sweep_end] += r.n_events
    at = lambda s: (START + timedelta(seconds=s)).replace(tzinfo=None)
    assert found == {(at(0), at(1198)): 3, (at(1798), at(1799)): 2, (at(100_000), at(100_599.999)): 2, (at(101_199.999), at(101_199.999)): 1}
