import json
import math
import os
import random
from decimal import ROUND_HALF_EVEN, Decimal
from datetime import datetime, timedelta, timezone

import pandas as pd
import pytest
from pyspark.sql import functions as F

from topicpulse.functions.labels import score_label, text_score_label
from topicpulse.operators import events as ev
from topicpulse.operators import windows as win


def brute_decode(value):
    """Plain-Python decoding by the rules of the consumer (reference for the Spark version)."""
    if value is None:
        return "null_value", None, None
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
        if isinstance(obj, str):
            obj = json.loads(obj)
    except ValueError:
        return "not_json", None, None
    if not isinstance(obj, dict):
        return "not_object", None, None
    title = obj.get("title", "")
    if title is None or isinstance(title, bool):
        title = str(title)
    title = title if isinstance(title, str) else json.dumps(title)
    if "sentiment_score" not in obj:
        return None, title, 0.5
    s = obj["sentiment_score"]
    if isinstance(s, bool) or s is None:
        return "bad_score", None, None
    if isinstance(s, (int, float)):
        return None, title, float(s)
    if isinstance(s, str):
        try:
            return None, title, float(s)
        except ValueError:
            return "bad_score", None, None
    return "bad_score", None, None


def test_encode_round_trip(spark):
    # Made-up titles with quotes, backslashes, line breaks and non-ASCII text.
    titles = ['a"b', "back\\slash", "line\nbreak", "中文“引号”", "", "tab\t"]
    t0 = datetime(2026, 3, 1, 16, 37, 4, 779221, tzinfo=timezone.utc)
    rows = [("t", 0, i, t0, t, 0.1 * i + 1e-17 * i) for i, t in enumerate(titles)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, event_time timestamp, title string, sentiment_score double")
    out = ev.encode_events(df).collect()
    for r in out:
        obj = json.loads(json.loads(bytes(r.value).decode("utf-8")))
        assert obj == {"title": r.title, "time": "2026-03-02 00:37:04", "sentiment_score": r.sentiment_score}
        assert bytes(r.key) == b'"ff"'
    back = ev.decode_events(ev.encode_events(df).withColumn("timestamp", F.lit(t0))).collect()
    assert sorted((r.title, r.sentiment_score) for r in back) == sorted((t, s) for *_, t, s in rows)


def test_window_fixture(spark):
    base = datetime(2024, 1, 1, tzinfo=timezone.utc)
    ev_rows = [("a", 5, 0.2), ("a", 15, 0.4), ("b", 29, 1.0), ("a", 30, 0.9)]
    df = spark.createDataFrame(
        [(t, base + timedelta(seconds=s), v) for t, s, v in ev_rows],
        "title string, event_time timestamp, sentiment_score double",
    )
    w = win.sliding_mean(df)
    got = {(int((r.window_start - base.replace(tzinfo=None)).total_seconds()) if r.window_start.tzinfo is None
            else int((r.window_start - base).total_seconds()), r.title): r.avg_score for r in w.collect()}
    expected = {(-20, "a"): 0.2, (-10, "a"): 0.3, (0, "a"): 0.3, (0, "b"): 1.0, (10, "a"): 0.65,
                (10, "b"): 1.0, (20, "a"): 0.9, (20, "b"): 1.0, (30, "a"): 0.9}
    assert got.keys() == expected.keys()
    for k in expected:
        assert math.isclose(got[k], expected[k])
    for as_of, titles in [(30, ["b", "a"]), (39, ["b", "a"]), (70, [])]:
        board = win.ranked(win.latest_closed_window(w, F.lit(base + timedelta(seconds=as_of)))).orderBy("rank")
        assert [r.title for r in board.collect()] == titles


def test_means_do_not_depend_on_the_order_of_events(spark):
    at = datetime(2024, 1, 1, tzinfo=timezone.utc)
    for scores in ([0.1, 0.2, 0.3], [0.1, 0.2, 0.3, 1e-7, 0.7, 123456.5], [1 / 3] * 3 + [0.1] * 7):
        means = set()
        for values in (scores, scores[::-1], sorted(scores)):
            df = spark.createDataFrame([("a", at, v) for v in values], "title string, event_time timestamp, sentiment_score double").coalesce(1)
            means |= {r.avg_score for r in win.sliding_mean(df).collect()}
        assert len(means) == 1 and math.isclose(means.pop(), math.fsum(scores) / len(scores), rel_tol=1e-15)


def test_score_label_ties(spark):
    df = spark.createDataFrame([(x,) for x in [0.125, 0.615, 0.285, 0.375, 0.5, 1.0, 0.30395972952288486, 0.0]], "x double")
    rows = df.select(score_label(F.col("x")).alias("exact"), text_score_label(F.col("x")).alias("text")).collect()
    assert [r.exact for r in rows] == ["0.12", "0.61", "0.28", "0.38", "0.5", "1.0", "0.3", "0.0"]
    assert [r.text for r in rows] == ["0.12", "0.62", "0.28", "0.38", "0.5", "1.0", "0.3", "0.0"]


def test_score_labels_match_python(spark):
    rng = random.Random(7)
    values = [rng.random() for _ in range(3000)] + [k / 1000 for k in range(1001)] + [k / 200 + 1e-17 for k in range(200)]
    values += [math.nextafter(k / 200, side) for k in range(200) for side in (0, 1)] + [7.005, 1234567.125, 99999.995]
    values += [2.82879384806159e17 / 1e18, 0.30000000000000004, 1e-05, 0.009999999999999998]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x double")
    got = {r.i: (r.exact, r.text) for r in df.select("i", score_label(F.col("x")).alias("exact"), text_score_label(F.col("x")).alias("text")).collect()}
    for i, v in enumerate(values):
        want = repr(round(v, 2)), repr(float(Decimal(repr(v)).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN)))
        assert got[i] == want, (v, got[i], want)


def random_payload(rng):
    """A made-up payload: valid, truncated, with trailing text, repeated keys, or the wrong shape."""
    obj = {}
    if rng.random() < 0.8:
        obj["title"] = rng.choice(["A", "好", None, 7, True, ""])
    if rng.random() < 0.8:
        obj["sentiment_score"] = rng.choice([0.25, "0.5", None, "n/a", True, 3, "1e-3", " 0.7 ", [0.1], {"a": 1}, -0.0])
    text = json.dumps(obj)
    r = rng.random()
    if r < 0.1:
        text += " x"
    elif r < 0.15:
        text = text[: rng.randrange(len(text))]
    elif r < 0.2 and "title" in obj:
        text = text.replace("{", '{"title": "first", ', 1)
    elif r < 0.25:
        text = json.dumps([obj])
    elif r < 0.3:
        text = "null"
    if rng.random() < 0.7:
        text = json.dumps(text)
    return text.encode()


def test_decode_matches_python_on_generated_payloads(spark):
    rng = random.Random(11)
    values = [random_payload(rng) for _ in range(2000)] + [None]
    df = spark.createDataFrame(
        [("t", 0, i, None, v) for i, v in enumerate(values)],
        "topic string, partition int, offset long, timestamp timestamp, value binary",
    )
    got = {r.offset: r for r in ev.decode_records(df).collect()}
    for i, v in enumerate(values):
        reason, title, score = brute_decode(v)
        r = got[i]
        assert r.reason == reason, (v, r)
        if reason is None:
            assert (r.title, r.sentiment_score) == (title, score), (v, r)


@pytest.mark.parametrize("title, text", [("100.0", "100.0"), ("7", "7"), ("true", "True"), ("false", "False"), ('"true"', "true"), ('"a"', "a"), ("null", "None")])
@pytest.mark.parametrize("wrapped", [True, False])
def test_title_keeps_its_json_text(spark, title, text, wrapped):
    payload = '{"title": %s, "sentiment_score": 0.5}' % title
    value = json.dumps(payload) if wrapped else payload
    row = (0, "t", 0, b"k", bytearray(value.encode()), datetime(2026, 3, 1), 0)
    records = spark.createDataFrame([row], "offset long, topic string, partition int, key binary, value binary, timestamp timestamp, timestampType int")
    assert ev.decode_records(records).first().title == text
