"""The text pipeline and the model against a plain-Python implementation on every corpus line."""

import math
import os
import random
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest
import regex

from topicpulse.plans import training as tr

WS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def parse(line):
    parts = line.split(",", 2)
    if line.strip(WS) == "":
        return None
    if len(parts) < 3:
        return None
    label = parts[1].strip(WS)
    if not re.fullmatch(r"[+-]?[0-9]+", label) or not -(2**31) <= int(label) < 2**31:
        return None
    return int(label), parts[2]


def clean(text):
    text = re.sub(r"\{%.+?%\}", " ", text)
    text = re.sub(r"@.+?( |$)", " ", text)
    text = re.sub(r"【.+?】", " ", text)
    return text.replace("\u200b", " ")


def words_of(text):
    tokens = regex.findall(r"\p{Han}|[[\p{L}\p{N}]--\p{Han}]+", clean(text), flags=regex.V1)
    tokens = [t for t in tokens if t.isalpha()]
    out, i = [], 0
    while i < len(tokens):
        if tokens[i] == "不" and i + 1 < len(tokens):
            out.append(tokens[i] + tokens[i + 1])
            i += 2
        else:
            out.append(tokens[i])
            i += 1
    return " ".join(out)


def terms_of(words, stop):
    return [t for t in regex.findall(r"[\p{L}\p{N}_]+", words.lower()) if t not in stop]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def corpus(request, data_root):
    d = os.path.join(data_root, request.param)
    lines = pd.read_parquet(os.path.join(d, "corpus_lines.parquet"))
    stop = {w.strip(WS) for w in pd.read_parquet(os.path.join(d, "stopwords.parquet")).word} - {""}
    rows = {}
    for r in lines.itertuples():
        parsed = parse(r.line)
        if parsed is not None:
            label, text = parsed
            words = words_of(text)
            rows[r.line_id] = (r.split, label, words, terms_of(words, stop))
    return d, rows


def test_words_and_terms(spark, corpus):
    d, rows = corpus
    got = {r.line_id: r.words for r in tr.preprocess_corpus(spark, d).collect()}
    assert got.keys() == rows.keys()
    diffs = [(k, got[k], rows[k][2]) for k in rows if got[k] != rows[k][2]]
    assert not diffs, diffs[:3]
    terms = {r.line_id: list(r.terms) for r in tr.extract_terms(spark, d).collect()}
    diffs = [(k, terms[k], rows[k][3]) for k in rows if terms[k] != rows[k][3]]
    assert not diffs, diffs[:3]


def test_model_scores(spark, corpus):
    d, rows = corpus
    train = [v for v in rows.values() if v[0] == "train"]
    docs = Counter(v[1] for v in train)
    counts = defaultdict(Counter)
    for _, label, _, terms in train:
        counts[label].update(terms)
    vocab = set().union(*counts.values())
    labels = sorted(docs)
    tokens = {c: sum(counts[c].values()) for c in labels}
    total = sum(docs.values())

    def joint(terms, c):
        lp = math.log(docs[c] / total)
        for t in terms:
            if t in vocab:
                lp += math.log((counts[c][t] + 1) / (tokens[c] + len(vocab)))
        return lp

    got = {r.line_id: (r.score, r.prediction) for r in tr.predict_test(spark, d).collect()}
    test = {k: v for k, v in rows.items() if v[0] == "test"}
    assert got.keys() == test.keys()
    for k, (_, _, _, terms) in test.items():
        j = [joint(terms, c) for c in labels]
        top = max(j)
        z = sum(math.exp(x - top) for x in j)
        score = math.exp(j[1] - top) / z
        pred = labels[j.index(top)]
        assert math.isclose(got[k][0], score, rel_tol=1e-9, abs_tol=1e-12), k
        assert got[k][1] == pred, k
    vocab_rows = tr.fit_vocabulary(spark, d).count()
    assert vocab_rows == len(vocab)


def test_generated_lines_parse_like_python(spark, table_dir):
    rng = random.Random(9)
    pieces = ["7", ",", "1", "-3", "+2", " ", "　", "x", "1.0", "99999999999", "", "好", "\t"]
    lines = ["".join(rng.choice(pieces) for _ in range(rng.randrange(0, 7))) for _ in range(500)]
    d = table_dir(corpus_lines=([(i, "train", s) for i, s in enumerate(lines)], "line_id long, split string, line string"))
    got = {r.line_id: (r.label, r.text) for r in tr.parse_labeled_corpus(spark, d).collect()}
    want = {i: parse(s) for i, s in enumerate(lines) if parse(s) is not None}
    assert got == want
