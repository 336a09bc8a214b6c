"""The added reports checked against plain pandas over the outputs they summarize."""

import math
import os
from collections import Counter

import pandas as pd
import regex

from topicpulse.plans import collection, quality, training


def test_class_top_terms_matches_pandas(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    w = training.nb_term_weights(spark, d).toPandas()
    wide = w.pivot(index="term", columns="label", values="log_prob")
    labels = list(wide.columns)
    got = training.class_top_terms(spark, d, k=10).toPandas()
    for c in labels:
        others = wide[[x for x in labels if x != c]].max(axis=1) if len(labels) > 1 else wide[c]
        margin = (wide[c] - others).rename("m").reset_index()
        margin = margin.sort_values(["m", "term"], ascending=[False, True]).head(10)
        mine = got[got.label == c].sort_values("rank")
        assert list(mine.term) == list(margin.term)
        assert all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) for a, b in zip(mine.margin, margin.m))


def test_topic_sentiment_trend_matches_pandas(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    means = collection.topic_mean_score(spark, d).toPandas()
    fetches = pd.read_parquet(os.path.join(d, "list_pages.parquet"))[["snapshot_id", "fetched_at"]].drop_duplicates()
    fetches = fetches.sort_values(["fetched_at", "snapshot_id"]).reset_index(drop=True)
    prev_of = dict(zip(fetches.snapshot_id[1:], fetches.snapshot_id[:-1]))
    weighted = means.assign(w=means.mean_score * means.n_posts).groupby(["snapshot_id", "title"]).sum(numeric_only=True)
    got = {(r.snapshot_id, r.rank): r for r in collection.topic_sentiment_trend(spark, d).collect()}
    assert len(got) == len(means)
    for m in means.itertuples():
        row = got[(m.snapshot_id, m.rank)]
        prev = prev_of.get(m.snapshot_id)
        assert row.prev_snapshot_id == prev
        if prev is not None and (prev, m.title) in weighted.index:
            w = weighted.loc[(prev, m.title)]
            assert math.isclose(row.prev_mean_score, w.w / w.n_posts, rel_tol=1e-12)
            assert math.isclose(row.change, m.mean_score - row.prev_mean_score, rel_tol=1e-9, abs_tol=1e-12)
        else:
            assert row.prev_mean_score is None and row.change is None


def test_model_drift_shares(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    rows = collection.model_drift(spark, d).toPandas()
    events = collection.pages_to_score_events(spark, d).toPandas()
    per = events.groupby("snapshot_id").size()
    assert set(rows.snapshot_id) == set(per.index)
    for sid, group in rows.groupby("snapshot_id"):
        assert (group.n_posts == per[sid]).all()
        assert group.n_predicted.sum() == per[sid]
        assert math.isclose(group.share.sum(), 1.0)
        assert math.isclose(group.prior.sum(), 1.0)


def test_page_layout_changes(spark, data_root):
    d = os.path.join(data_root, "odd")
    layout = {r.snapshot_id: r for r in collection.page_layout_changes(spark, d).collect()}
    rows = collection.extract_trending(spark, d).toPandas()
    rejects = {r.id: r.reason for r in collection.page_rejects(spark, d).collect() if r.source == "list"}
    for sid, r in layout.items():
        mine = rows[rows.snapshot_id == sid]
        assert r.n_rows == len(mine) and r.has_rows == (len(mine) > 0)
        assert r.n_kept == mine.hot_score.notna().sum()
        assert r.reason == rejects.get(sid)


def test_post_language_mix_matches_python(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    texts = collection.post_texts(spark, d).toPandas()
    got = {r.snapshot_id: r for r in collection.post_language_mix(spark, d).collect()}
    for sid, group in texts.groupby("snapshot_id"):
        joined = "".join(group.text)
        n = len(joined)
        han = len(regex.findall(r"\p{Han}", joined))
        latin = len(regex.findall(r"\p{Latin}", joined))
        digit = len(regex.findall(r"\p{Nd}", joined))
        r = got[sid]
        assert r.n_posts == len(group) and r.n_chars == n
        assert math.isclose(r.han_share, han / n) and math.isclose(r.latin_share, latin / n)
        assert math.isclose(r.digit_share, digit / n)
        assert math.isclose(r.other_share, (n - han - latin - digit) / n, abs_tol=1e-12)


def test_topic_lifetime_matches_pandas(spark, data_root):
    d = os.path.join(data_root, "odd")
    ranked = collection.rank_kept_topics(spark, d).toPandas()
    fetches = pd.read_parquet(os.path.join(d, "list_pages.parquet"))[["snapshot_id", "fetched_at"]].drop_duplicates()
    per = ranked.merge(fetches, on="snapshot_id").groupby(["title", "snapshot_id", "fetched_at"])["rank"].min().reset_index()
    want = per.groupby("title").agg(first=("fetched_at", "min"), last=("fetched_at", "max"),
                                    n=("snapshot_id", "count"), best=("rank", "min"))
    got = {r.title: r for r in collection.topic_lifetime(spark, d).collect()}
    assert set(got) == set(want.index)
    for title, w in want.iterrows():
        r = got[title]
        assert (r.n_fetches, r.best_rank) == (w.n, w.best)
        assert pd.Timestamp(r.first_seen) == pd.Timestamp(w["first"]).tz_localize(None)
