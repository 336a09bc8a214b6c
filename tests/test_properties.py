"""Property tests: the Spark expressions against plain Python on generated inputs.

Each example is a list of inputs evaluated in one Spark job.
"""

import json
import math
import os
import re
from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from topicpulse.functions import text as T
from topicpulse.operators import events as ev
from topicpulse.operators import naive_bayes as nb
from topicpulse.operators import windows as win
from topicpulse.plans import training as tr

PROPS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

# Characters that exercise the cleaning rules, plus letters, digits and white space.
ALPHABET = st.sampled_from(list("ab 好不@{%}【】\n\r\t.,x1") + ["\u200b", "\u3000", "\uff21", "\u00b2"])


def py_clean(text):
    text = re.sub(r"\{%.+?%\}", " ", text)
    text = re.sub(r"@.+?( |$)", " ", text)
    text = re.sub(r"【.+?】", " ", text)
    return text.replace("\u200b", " ")


def py_fuse(tokens, negator="不"):
    out, i = [], 0
    while i < len(tokens):
        if tokens[i] == negator and i + 1 < len(tokens):
            out.append(tokens[i] + tokens[i + 1])
            i += 2
        else:
            out.append(tokens[i])
            i += 1
    return out


@PROPS
@given(st.lists(st.text(ALPHABET, max_size=30), min_size=1, max_size=60))
def test_clean_text_matches_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.c for r in df.select("i", T.clean_text(F.col("t")).alias("c")).collect()}
    assert [got[i] for i in range(len(texts))] == [py_clean(t) for t in texts]


TOKENS = st.lists(st.sampled_from(["不", "好", "不好", "a", "要不", "差"]), max_size=12)


@PROPS
@given(st.lists(TOKENS, min_size=1, max_size=60))
def test_fuse_negation_matches_python(spark, lists):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(lists)], "i int, t array<string>")
    got = {r.i: list(r.f) for r in df.select("i", T.fuse_negation(F.col("t")).alias("f")).collect()}
    assert [got[i] for i in range(len(lists))] == [py_fuse(t) for t in lists]


TITLES = st.text(st.characters(blacklist_categories=("Cs",)), max_size=20)
SCORES = st.floats(allow_nan=False, allow_infinity=False, width=64)


@PROPS
@given(st.lists(st.tuples(TITLES, SCORES), min_size=1, max_size=50))
def test_decode_undoes_encode(spark, rows):
    t0 = datetime(2026, 3, 1, tzinfo=timezone.utc)
    df = spark.createDataFrame(
        [("t", 0, i, t0, title, score) for i, (title, score) in enumerate(rows)],
        "topic string, partition int, offset long, event_time timestamp, title string, sentiment_score double",
    )
    encoded = ev.encode_events(df).withColumn("timestamp", F.lit(t0))
    for r in encoded.collect():
        obj = json.loads(json.loads(bytes(r.value).decode("utf-8")))
        assert obj["title"] == rows[r.offset][0]
    back = {r.offset: (r.title, r.sentiment_score) for r in ev.decode_events(encoded).collect()}
    assert back == {i: row for i, row in enumerate(rows)}


@PROPS
@given(st.lists(st.integers(min_value=-10**6, max_value=10**9), min_size=1, max_size=80))
def test_each_event_in_three_windows(spark, seconds):
    base = datetime(2024, 1, 1, tzinfo=timezone.utc)
    df = spark.createDataFrame(
        [(f"e{i}", base + timedelta(seconds=s, microseconds=i), 0.5) for i, s in enumerate(seconds)],
        "title string, event_time timestamp, sentiment_score double",
    )
    counts = win.sliding_mean(df).groupBy("title").agg(F.sum("n_events").alias("n"))
    assert {r.title: r.n for r in counts.collect()} == {f"e{i}": 3 for i in range(len(seconds))}


def test_scores_do_not_depend_on_partitioning(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    model = tr.stored_model(spark, d)
    test = tr.prepared_corpus(spark, d).where("split = 'test' AND reason IS NULL")
    one = {r.line_id: r for r in nb.score_words(model, test.coalesce(1), ["line_id"]).collect()}
    many = {r.line_id: r for r in nb.score_words(model, test.repartition(13), ["line_id"]).collect()}
    assert one.keys() == many.keys()
    for k in one:
        assert math.isclose(one[k].score, many[k].score, rel_tol=1e-12) and one[k].prediction == many[k].prediction
