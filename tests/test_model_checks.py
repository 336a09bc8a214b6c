"""Cross-validation, explained scores and the comparison of two models, against plain Python."""

import math
from collections import Counter, defaultdict

import pytest

from topicpulse.functions.text import Preprocessing
from topicpulse.plans import collection, model_checks, training

SEG = Preprocessing(tokenizer="whitespace")


def cross_validate(lines, stop, k, smoothings):
    """Train one model for each fold and smoothing value; ``lines`` are ``(line_id, label, text, terms)``."""
    first = {}
    for i, _, text, _ in sorted(lines):
        first.setdefault(text, i)
    results = {}
    for a in smoothings:
        pairs = []
        for fold in range(k):
            train = [x for x in lines if first[x[2]] % k != fold]
            docs, counts = Counter(x[1] for x in train), defaultdict(Counter)
            for _, label, _, terms in train:
                counts[label].update(t for t in terms if t not in stop)
            vocabulary = set().union(*counts.values())
            for _, label, text, terms in (x for x in lines if first[x[2]] % k == fold and train):
                joint = {
                    c: math.log(docs[c] / len(train)) + math.fsum(math.log((counts[c][t] + a) / (counts[c].total() + a * len(vocabulary))) for t in terms if t in vocabulary)
                    for c in docs
                }
                top = max(joint.values())
                pairs.append((label, min(c for c in docs if math.isclose(joint[c], top, rel_tol=1e-12))))
        f1 = []
        for c in {c for p in pairs for c in p}:
            hits, size = sum(p == (c, c) for p in pairs), sum((p[0] == c) + (p[1] == c) for p in pairs)
            f1.append(2 * hits / size)
        if pairs:
            results[a] = (len(pairs), sum(x == y for x, y in pairs), math.fsum(f1) / len(f1))
    return results


@pytest.mark.parametrize("folder, k", [("sf0.001", 5), ("odd", 3)])
def test_cross_validation_equals_training_each_model(spark, data_root, folder, k):
    path = f"{data_root}/{folder}"
    terms = training.preprocess_corpus(spark, path).where("split = 'train'")
    words = {r.line_id: r.words.lower().split() for r in terms.collect()}
    parsed = training.parse_labeled_corpus(spark, path).where("split = 'train'").collect()
    lines = [(r.line_id, r.label, r.text, words[r.line_id]) for r in parsed]
    stop = {r.word for r in training.load_stopwords(spark, path).collect()}
    want = cross_validate(lines, stop, k, model_checks.SMOOTHINGS)
    rows = {r.smoothing: r for r in model_checks.cross_validate_model(spark, path, k).collect()}
    assert {a: (r.n_lines, r.n_correct, pytest.approx(r.macro_f1)) for a, r in rows.items()} == want
    assert [a for a, r in rows.items() if r.chosen] == [max(want, key=lambda a: (want[a][1], a))]
    assert all(math.isclose(r.accuracy, r.n_correct / r.n_lines) for r in rows.values())


def test_cross_validation_without_other_folds(spark, table_dir):
    lines = [(5, "train", "1,1,好"), (6, "train", "2,0,好"), (7, "test", "3,0,差")]
    folder = table_dir(corpus_lines=(lines, "line_id long, split string, line string"), stopwords=([("的",)], "word string"))
    assert model_checks.cross_validate_model(spark, folder, prep=SEG).count() == 0


def fold_probabilities(lines, stop, k):
    """``line_id: {class: probability}`` by one model for each fold with add-one smoothing."""
    first, found = {}, {}
    for i, _, text, _ in sorted(lines):
        first.setdefault(text, i)
    for fold in range(k):
        train = [x for x in lines if first[x[2]] % k != fold]
        docs, counts = Counter(x[1] for x in train), {c: Counter() for c in {x[1] for x in train}}
        for _, label, _, terms in train:
            counts[label].update(t for t in terms if t not in stop)
        vocabulary = set().union(*counts.values())
        for i, _, _, terms in (x for x in lines if first[x[2]] % k == fold and train):
            joint = {c: math.log(docs[c] / len(train)) + math.fsum(math.log((counts[c][t] + 1) / (counts[c].total() + len(vocabulary))) for t in terms if t in vocabulary) for c in docs}
            top = max(joint.values())
            total = math.fsum(math.exp(j - top) for j in joint.values())
            found[i] = {c: math.exp(j - top) / total for c, j in joint.items()}
    return found


def labelled_lines(spark, path):
    words = {r.line_id: r.words.lower().split() for r in training.preprocess_corpus(spark, path).collect()}
    rows = training.parse_labeled_corpus(spark, path).collect()
    stop = {r.word for r in training.load_stopwords(spark, path).collect()}
    return [(r.line_id, r.label, r.text, words[r.line_id]) for r in rows], {r.line_id: r.split for r in rows}, stop


@pytest.mark.parametrize("folder, k", [("sf0.001", 5), ("odd", 3)])
def test_doubtful_labels_equal_the_plain_version(spark, data_root, folder, k):
    lines, splits, stop = labelled_lines(spark, f"{data_root}/{folder}")
    found = fold_probabilities(lines, stop, k)
    own = defaultdict(list)
    for i, label, _, _ in lines:
        own[label].append(found[i].get(label, 0))
    want = {}
    for i, label, _, _ in lines:
        p, less = max((round(p, 9), -c) for c, p in found[i].items() if c != label)
        if p > round(found[i].get(label, 0), 9) and p >= math.fsum(own[-less]) / len(own[-less]) - 1e-9:
            want[i] = (splits[i], label, -less, pytest.approx(p, abs=1e-8))
    rows = model_checks.find_label_errors(spark, f"{data_root}/{folder}", k).collect()
    assert want and len(rows) == len(want) and {r.line_id: tuple(r)[1:] for r in rows} == want


@pytest.mark.parametrize("folder, k", [("sf0.001", 5), ("odd", 3)])
def test_calibration_equals_pooling_of_neighbours(spark, data_root, folder, k):
    lines, splits, stop = labelled_lines(spark, f"{data_root}/{folder}")
    lines = [x for x in lines if splits[x[0]] == "train"]
    found, positive = fold_probabilities(lines, stop, k), sorted({x[1] for x in lines})[1]
    at = defaultdict(lambda: [0, 0])
    for i, label, _, _ in lines:
        counts = at[round(found[i].get(positive, 0), 6)]
        counts[0], counts[1] = counts[0] + 1, counts[1] + (label == positive)
    steps = []
    for score, (n, hits) in sorted(at.items()):
        steps.append((score, score, n, hits))
        while len(steps) > 1 and steps[-2][3] * steps[-1][2] >= steps[-1][3] * steps[-2][2]:
            (low, _, n, hits), (_, high, m, more) = steps[-2:]
            steps[-2:] = [(low, high, n + m, hits + more)]
    rows = model_checks.calibrate_scores(spark, f"{data_root}/{folder}", k).orderBy("score_from").collect()
    assert [(r.score_from, r.score_to, r.n_lines, r.n_positive) for r in rows] == steps
    assert all(r.calibrated == r.n_positive / r.n_lines for r in rows)


def test_one_class_needs_no_calibration_and_has_no_doubtful_labels(spark, table_dir):
    lines = [(i, "train", f"{i},1,好{i}") for i in range(6)]
    folder = table_dir(corpus_lines=(lines, "line_id long, split string, line string"), stopwords=([("的",)], "word string"))
    assert model_checks.calibrate_scores(spark, folder).count() == model_checks.find_label_errors(spark, folder).count() == 0


def test_scores_are_calibrated_on_request(spark, data_root, tmp_path):
    path, stored = f"{data_root}/sf0.001", str(tmp_path / "model")
    training.store_model(spark, path, stored)
    steps = model_checks.calibrate_scores(spark, path, model_dir=stored).collect()
    model = collection.trained_model(spark, path, stored)
    key = lambda r: (r.page_id, r.post_pos)
    plain = {key(r): r.score for r in collection.score_posts(spark, path, model).collect()}
    shares = {key(r): r.score for r in collection.score_posts(spark, path, model, model_checks.load_calibration(stored)).collect()}
    assert plain.keys() == shares.keys()
    for k, score in plain.items():
        inside = [s.calibrated for s in steps if s.score_from <= score <= s.score_to]
        assert not inside or shares[k] == inside[0]
    in_order = [shares[k] for k in sorted(plain, key=plain.get)]
    assert in_order == sorted(in_order)


LIST = """<div id="pl_top_realtimehot"><table><tbody><tr><td>1<td><a>甲</a><span>9</span><tr><td>2<td><a>乙</a><span>8</span></tbody></table></div>"""
POST = """<div class="card-wrap" action-type="feed_list_item"><div class="card"><div class="card-feed"><div class="content">
<p class="txt" node-type="feed_list_content">%s</p></div></div></div></div>"""


def test_effects_add_up_to_the_log_odds(spark, table_dir):
    """Made-up pages: one topic with a single post, and one with three posts, two of them equal."""
    lines = ["1,好 开心 好", "1,喜欢 的 好", "0,不 喜欢 差", "1,开心"]
    page = lambda *posts: '<body><div class="m-main"><div class="m-wrap"><div class="m-con-l">' + "".join(POST % p for p in posts) + "</div></div></div></body>"
    searches = [(1, "甲", page("好 差 差 新词 的")), (2, "乙", page("好", "好", "开心 好 好"))]
    folder = table_dir(
        corpus_lines=([(i, "train", f"{i},{line}") for i, line in enumerate(lines)], "line_id long, split string, line string"),
        stopwords=([("的",)], "word string"),
        list_pages=([(7, None, "u", 200, LIST)], "snapshot_id long, fetched_at timestamp, url string, status int, html string"),
        search_pages=([(i, 7, None, t, "u", 200, h) for i, t, h in searches], "page_id long, snapshot_id long, fetched_at timestamp, title string, url string, status int, html string"),
    )
    model = training.train_model(spark, folder, SEG)
    rows = {(r.title, r.term): r for r in model_checks.explain_topic_scores(spark, folder, model).collect()}
    assert {k: (r["rank"], r.n, r.n_posts) for k, r in rows.items()} == {("甲", "好"): (1, 1, 1), ("甲", "差"): (1, 2, 1), ("乙", "好"): (2, 4, 3), ("乙", "开心"): (2, 1, 1)}
    # Class 1 has 6 tokens, 3 of them 好; class 0 has 2, one of them 差; there are 5 terms.
    assert rows["甲", "好"].weight == pytest.approx(math.log(4 / 11) - math.log(1 / 7)) and rows["甲", "差"].effect == pytest.approx(2 * (math.log(1 / 11) - math.log(2 / 7)))
    score = next(r.mean_score for r in collection.topic_mean_score(spark, folder, model).collect() if r.title == "甲")
    effects = math.fsum(r.effect for (title, _), r in rows.items() if title == "甲")
    assert effects + math.log(3 / 4) - math.log(1 / 4) == pytest.approx(math.log(score / (1 - score)))


def test_compared_models(spark, data_root, tmp_path):
    path, stored = f"{data_root}/sf0.001", str(tmp_path / "model")
    training.store_model(spark, path, stored)
    same = model_checks.compare_stored_models(spark, path, stored, stored)
    assert same.where("mean_current != mean_candidate or n_changed != 0").count() == 0
    means = {(r.snapshot_id, r["rank"]): (r.n_posts, pytest.approx(r.mean_score)) for r in collection.topic_mean_score(spark, path).collect()}
    rows = model_checks.compare_stored_models(spark, path).collect()
    assert {(r.snapshot_id, r["rank"]): (r.n_posts, r.mean_current) for r in rows} == means
    assert any(r.mean_current != r.mean_candidate for r in rows) and all(0 <= r.n_changed <= r.n_posts for r in rows)
