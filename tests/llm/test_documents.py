"""Operators over whole documents against brute-force versions on small made-up corpora."""

import collections
import hashlib
import math
import random
import re

import numpy as np
import pytest
from llm_texts import ODD_TEXTS
from pyspark.sql import functions as F

from topicpulse.llm import language, line_quality, neighbours, ngram_model, order_minhash, passages, simhash
from topicpulse.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def corpus():
    """Random words with passages that repeat at odd offsets, copies and near copies."""
    rng = random.Random(5)
    words = lambda n: [f"w{rng.randint(0, 400)}" for _ in range(n)]
    shared = [words(n) for n in (34, 35, 36, 80)]
    texts = [" ".join(words(rng.randint(0, 60)) + rng.choice(shared) + words(rng.randint(0, 60))) for _ in range(40)]
    texts += [texts[0], texts[0] + " more", "\n".join(words(50)), "same " * 90, *ODD_TEXTS]
    return list(enumerate(texts))


def test_difference_cover():
    assert {(a - b) % passages.PERIOD for a in passages.COVER for b in passages.COVER} == set(range(passages.PERIOD))


def test_repeated_passages(stored, corpus):
    docs = stored([(i, t, 7) for i, t in corpus], "doc_id long, text string, n_words int")
    split = {i: WORD.findall(t or "") for i, t in corpus}
    seen = collections.Counter(tuple(w[k : k + 35]) for w in split.values() for k in range(len(w) - 34))
    rows = passages.remove_repeats(docs).collect()
    assert len(rows) == len(corpus)
    for row in rows:
        words = split[row.doc_id]
        gone = {j for k in range(len(words) - 34) if seen[tuple(words[k : k + 35])] > 1 for j in range(k, k + 35)}
        assert (row.n_words, row.n_removed) == (len(words), len(gone))
        assert WORD.findall(row.text or "") == [w for j, w in enumerate(words) if j not in gone]
        if not gone:
            assert row.text == dict(corpus)[row.doc_id]
    assert passages.remove_repeats(docs.limit(0)).count() == 0


def test_language_model(stored, corpus):
    docs = stored(corpus, "doc_id long, text string")
    rows = ngram_model.score(docs, F.col("doc_id") % 3 != 0).collect()
    fold = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    tokens = {i: [*WORD.findall((t or "").translate(fold)), 0] for i, t in corpus}
    counts = collections.Counter(w for i, ws in tokens.items() if i % 3 for w in ws)
    total = sum(counts.values())
    for row in rows:
        own = tokens[row.doc_id]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert math.isclose(row.base_score, base, rel_tol=1e-9) and row.score < 0
    copy = next(r for r in rows if r.doc_id == 0)  # held out, but a copy of it was learnt from
    assert copy.score > copy.base_score
    assert ngram_model.score(docs.limit(0), F.lit(True)).count() == 0
    assert ngram_model.score(docs, F.lit(None).cast("boolean")).agg(F.max("train_tokens")).first()[0] == 0


def test_language_model_knows_more_than_pairs(stored):
    # Both held-out texts have only pairs of words that were learnt equally often.
    learnt = ["a b c", "d b e"] * 20
    docs = stored(list(enumerate([*learnt, "a b c", "a b e"])), "doc_id long, text string")
    scores = {r.doc_id: r.score for r in ngram_model.score(docs, F.col("doc_id") < len(learnt)).collect()}
    tokens, kinds, cut = 160, 6, ngram_model.DISCOUNT
    single = lambda n: (n + 0.5) / (tokens + 0.5 * (kinds + 1))
    after = lambda n, total, followers, shorter: max(n - cut, 0) / total + cut * followers / total * shorter
    a = after(20, 40, 2, single(20))
    b = after(20, 20, 1, after(20, 20, 1, single(40)))
    end = b  # follows the only pair of words that it was seen after, as b does
    for doc_id, c in ((40, 20), (41, 0)):
        want = math.log10(a * b * after(c, 20, 1, after(20, 40, 2, single(20))) * end)
        assert math.isclose(scores[doc_id], want, abs_tol=0.005)


def test_elias_fano():
    rng = np.random.default_rng(3)
    for n, universe in ((0, 1), (1, 1), (500, 300), (500, 1 << 45)):
        values = np.sort(rng.integers(0, universe, n).astype(np.uint64))
        stored_ = ngram_model.EliasFano.encode(values, universe)
        assert (stored_.get(np.arange(n)) == values).all()
        for value in [*values[:50], *rng.integers(0, universe, 20).astype(np.uint64)]:
            place = stored_.find(np.array([value], np.uint64))[0]
            assert (values[place] == value) if value in values else place == -1


def test_simhash_groups(stored, corpus):
    docs = stored(corpus, "doc_id long, text string")
    prints = {i: simhash.fingerprint((t or "").encode(), 4) for i, t in corpus}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    rows = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in rows} == {i: (prints[i], group[i]) for i in prints}
    assert {r.doc_id for r in simhash.drop_near_duplicates(docs).collect()} == set(group.values())
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_dropping_copies_keeps_a_row_of_each_group_whatever_the_keys(stored):
    texts = [" ".join(random.Random(i).choices("abcdefghijklmnopqrstuvwxyz", k=60)) for i in range(6)]
    rows = [(1, texts[0]), (1, texts[1]), (1, texts[2]), (2, texts[2]), (None, texts[3]), (None, texts[3]), (None, texts[4]), (3, texts[4]), (None, texts[5])]
    # A copy that differs in white space only has the same fingerprint.
    rows.append((None, texts[5].replace(" ", "  ")))
    kept = simhash.drop_near_duplicates(stored(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, " ".join(r.text.split())) for r in kept) == sorted(zip([1, 1, 1, 0, 3, 0], texts))


def test_dropping_copies_when_the_input_is_split_anew(stored, monkeypatch):
    texts = [" ".join(random.Random(i).choices("abcdefghijklmnopqrstuvwxyz", k=60)) for i in range(20)]
    docs = stored(list(enumerate(texts + texts)), "doc_id long, text string")
    conf, find = docs.sparkSession.conf, simhash.connected_components
    names = ("spark.sql.files.minPartitionNum", "spark.sql.files.openCostInBytes")

    def find_with_other_splits(links):
        for name in names:
            conf.set(name, "1")
        return find(links)

    monkeypatch.setattr(simhash, "connected_components", find_with_other_splits)
    try:
        kept = sorted(r.doc_id for r in simhash.drop_near_duplicates(docs).collect())
    finally:
        for name in names:
            conf.unset(name)
    assert kept == list(range(20))


def test_allowances_find_every_pair_of_a_dense_cluster(spark):
    rng = np.random.default_rng(4)
    centre = rng.integers(0, 1 << 63)
    values = {int(centre) ^ sum(1 << int(b) for b in rng.integers(0, 62, rng.integers(0, 6))) for _ in range(400)}
    rows = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    found = {r.node: r.root for r in connected_components(simhash.links(rows, 4)).collect()}
    values = np.array(sorted(values), np.int64)
    for v in values:
        near = values[(np.bitwise_count(values ^ v) <= 4) & (values != v)]
        assert all(found.get(int(v), v) == found.get(int(n), n) for n in near)


def test_components_of_long_path_and_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(7, 7)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in rows if r.node != r.root} == {i: 0 for i in range(1, 41)} | {100 + i: 100 for i in range(1, 30)}


@pytest.mark.parametrize("step", [1, 0.1])  # in steps of 0.1, many distances differ by rounding only
def test_nearest_vectors(stored, monkeypatch, step):
    rng = np.random.default_rng(6)
    monkeypatch.setattr(neighbours, "LEAF", 8)
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 100)
    good = [(i, (rng.integers(0, 4, 3) * float(step)).tolist()) for i in range(1, 300)] + [(450, [0.2, float(step)]), (451, [float(step)])]
    odd = [(500, None), (501, [0.0, 0.0, 0.0]), (502, [1.0, None, 0.0]), (503, [math.nan, 1.0, 1.0]), (504, [math.inf, 1.0, 1.0])]
    rows = neighbours.nearest(stored(good + odd, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0, k=5).collect()
    usable = {i: np.array(v + [0.0] * (3 - len(v))) for i, v in good if any(v)}
    distance = lambda a, b: float(np.sqrt(((a - b) ** 2).sum()))
    want = [
        (q, rank, i, d) for q in usable if q % 50 == 0
        for rank, (d, i) in enumerate(sorted((distance(usable[q], v), i) for i, v in usable.items() if i != q)[:5], 1)
    ]
    assert sorted((r.query_id, r["rank"], r.vec_id, pytest.approx(r.score)) for r in rows) == sorted(want)


def test_nearest_vectors_over_many_small_batches(spark, stored, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 60)
    table = stored([(i, [float(i * i % 97), float(i % 13)]) for i in range(1, 300)], "vec_id long, embedding array<double>")
    search = lambda: sorted(tuple(r) for r in neighbours.nearest(table, F.col("vec_id") % 10 == 0).collect())
    whole = search()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        assert search() == whole and len(whole) == 290
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert neighbours.nearest(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_languages(stored):
    # Made-up texts in two made-up languages.
    texts = [(i, " ".join(random.Random(i).choices(words, k=20)), lang) for i in range(60) for lang, words in [(("aa", "bb")[i % 2], (["ala", "bala", "kala"], ["oro", "toro", "zoro"])[i % 2])]]
    docs = stored(texts + [(100, None, "aa"), (101, "12 !", "bb"), (102, "oro toro", None)], "doc_id long, text string, lang string")
    rows = {r.doc_id: r for r in language.learn_and_identify(docs, F.col("doc_id") % 3 == 0).collect()}
    assert all(rows[i].lang_pred == ("aa", "bb")[i % 2] for i in range(60))
    assert [rows[i].lang_pred for i in (100, 101, 102)] == ["und", "und", "bb"]
    assert all(0 <= r.score <= 1 for r in rows.values())
    assert {r.lang_pred for r in language.identify(docs, language.learn(docs.limit(0))).collect()} == {"und"}


def test_chain_marginals_equal_all_labellings():
    rng = np.random.default_rng(7)
    inputs, counts = rng.normal(size=(6, 2)), np.array([1, 4, 1])
    model = line_quality.LineModel(np.array([0.7, -1.2]), np.array([[0.5, -0.3], [0.1, 0.9]]))
    good, _ = model.marginals(inputs, counts)
    total, marks = 0.0, np.zeros(4)
    for labels in np.ndindex(2, 2, 2, 2):
        weight = math.exp(sum(y * (inputs[1 + t] @ model.weights) for t, y in enumerate(labels)) + sum(model.links[a, b] for a, b in zip(labels, labels[1:])))
        total, marks = total + weight, marks + weight * np.array(labels)
    assert np.allclose(good[1:5], marks / total)


def test_quality(stored):
    # Made-up clean and shouting texts.
    texts = [(i, "\n".join(["Some plain words here."] * (1 + i % 4)) if i % 2 else "BUY!! NOW!! $$$\nBUY!! BUY!!" + "!" * (i % 5)) for i in range(40)]
    docs = stored([*texts, (100, None), (101, ""), (102, "word " * 20000)], "doc_id long, text string")
    labels = docs.sparkSession.createDataFrame([(i, i % 2) for i in range(20)] + [(None, 1), (3000, None)], "doc_id long, quality int")
    rows = {r.doc_id: r.score for r in line_quality.rate(docs, line_quality.learn(docs, labels)).collect()}
    assert all((rows[i] > 0.5) == (i % 2 == 1) for i in range(40)) and all(0 <= s <= 1 for s in rows.values())
    assert {r.score for r in line_quality.rate(docs, line_quality.learn(docs, labels.limit(0))).collect()} == {0.5}


def test_order_fingerprints(stored, corpus, monkeypatch):
    monkeypatch.setattr(order_minhash, "RANGE_BYTES", 2000)
    docs = stored(corpus, "doc_id long, text string")
    rows = {r.doc_id: r for r in order_minhash.compare_with_edit(docs).collect()}
    texts = {i: t or "" for i, t in corpus}
    assert len(rows) == len(texts)
    for i, text in texts.items():
        half, following = len(text) // 2, texts[(i - 1) % len(texts)]
        edited = text[: len(text) - half] + following[:half]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[i].n_chars == len(text) and 0 <= rows[i].near_edited <= 1
        if edited == text:
            assert rows[i].near_edited == 1 and rows[i].fingerprint == rows[i].edited_fingerprint
    assert rows[0].fingerprint == rows[40].fingerprint
    assert order_minhash.compare_with_edit(docs.limit(0)).count() == 0


def test_half_replaced_texts_stay_near(stored):
    texts = [(i, " ".join(f"w{random.Random(1000 * i + j).randint(0, 10**6)}" for j in range(500))) for i in range(400)]
    rows = order_minhash.compare_with_edit(stored(texts, "doc_id long, text string")).collect()
    assert len(rows) == 400 and all(r.near_edited > r.near_next for r in rows)


def test_fingerprints_tell_how_often_and_in_what_order_lines_repeat(spark):
    one, other = (" ".join(f"{c}{i}" for i in range(40)) + " " for c in "ab")
    pairs = [(one * 3, one * 300), (one * 50 + other * 50, (one + other) * 50), (one * 50, one * 50)]
    df = order_minhash.with_signature(order_minhash.with_signature(spark.createDataFrame(pairs, "a string, b string"), "a", "x"), "b", "y")
    often, order, same = (r[0] for r in df.select(order_minhash.likeness(F.col("x"), F.col("y"))).collect())
    assert often < 0.2 and order < 0.85 and same == 1
