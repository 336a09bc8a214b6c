"""The worked four-line model, checked against hand-derived fractions."""

import math

import pytest
from pyspark.sql import functions as F

from topicpulse.functions.text import Preprocessing, vectorizer_terms
from topicpulse.operators import naive_bayes as nb
from topicpulse.plans import training as tr

# The worked example is pre-segmented: words are separated by spaces.
SEG = Preprocessing(tokenizer="whitespace")

CORPUS = "line_id long, split string, line string"
STOP = "word string"


@pytest.fixture()
def worked(table_dir):
    lines = [
        (1, "train", "1,1,好 好 开心"),
        (2, "train", "2,1,喜欢 的 好"),
        (3, "train", "3,1,开心"),
        (4, "train", "4,0,不 喜欢 差"),
        (5, "test", "5,1,好"),
        (6, "test", "6,0,不 喜欢"),
        (7, "test", "7,0,差 差"),
        (8, "test", "8,0,未知"),
    ]
    return table_dir(corpus_lines=(lines, CORPUS), stopwords=([("的",)], STOP))


def test_vocabulary_and_classes(spark, worked):
    vocab = {r.term: (r.n, r.n_docs) for r in tr.fit_vocabulary(spark, worked, prep=SEG).collect()}
    assert vocab == {"好": (3, 2), "开心": (2, 2), "喜欢": (1, 1), "不喜欢": (1, 1), "差": (1, 1)}
    classes = {r.label: r for r in tr.nb_class_stats(spark, worked, prep=SEG).collect()}
    assert classes[1].n_tokens == 6 and classes[0].n_tokens == 2
    assert classes[1].vocab_size == 5
    assert math.isclose(math.exp(classes[1].log_prior), 0.75)


def test_weights_sum_to_one(spark, worked):
    w = tr.nb_term_weights(spark, worked, prep=SEG).collect()
    assert len(w) == 10
    for label in (0, 1):
        assert math.isclose(sum(math.exp(r.log_prob) for r in w if r.label == label), 1.0)


def test_scores_and_predictions(spark, worked):
    got = {r.line_id: (r.score, r.prediction) for r in tr.predict_test(spark, worked, prep=SEG).collect()}
    expected = {5: (84 / 95, 1), 6: (21 / 43, 0), 7: (147 / 631, 0), 8: (0.75, 1)}
    for k, (score, pred) in expected.items():
        assert math.isclose(got[k][0], score, rel_tol=1e-12)
        assert got[k][1] == pred


def test_report(spark, worked):
    rows = {r.row: r for r in tr.train_evaluate_model(spark, worked, prep=SEG).collect()}
    assert set(rows) == {"0", "1", "macro avg", "weighted avg", "accuracy"}
    def close(r, p, rc, f, s):
        assert math.isclose(r.precision, p) and math.isclose(r.recall, rc)
        assert math.isclose(r.f1, f) and r.support == s
    close(rows["0"], 1, 2 / 3, 4 / 5, 3)
    close(rows["1"], 1 / 2, 1, 2 / 3, 1)
    close(rows["macro avg"], 3 / 4, 5 / 6, 11 / 15, 4)
    close(rows["weighted avg"], 7 / 8, 3 / 4, 23 / 30, 4)
    assert rows["accuracy"].precision is None and math.isclose(rows["accuracy"].f1, 0.75)
    assert rows["accuracy"].support == 4


def test_reload_gives_same_rows(spark, worked):
    reloaded = sorted(tuple(r) for r in tr.save_load_model(spark, worked, prep=SEG).collect())
    model = tr.train_model(spark, worked, SEG)
    before = sorted(tuple(r) for r in tr.model_rows(model).collect())
    assert reloaded == before


def test_corpus_parse_and_rejects(spark, table_dir):
    # Made-up corpus lines covering each reject reason.
    lines = [
        (1, "train", "7,1,a,b"), (2, "train", ""), (3, "train", "   "), (4, "train", "7,1"),
        (5, "train", "7,x,a"), (6, "test", "7, 1 ,t"), (7, "test", "7,1.0,t"),
        (8, "test", "7,99999999999,t"), (9, "test", "7,-2147483648,"), (10, "test", "7,+3,z"),
    ]
    d = table_dir(corpus_lines=(lines, CORPUS))
    ok = {r.line_id: (r.doc_id, r.label, r.text) for r in tr.parse_labeled_corpus(spark, d).collect()}
    assert ok == {1: ("7", 1, "a,b"), 6: ("7", 1, "t"), 9: ("7", -2147483648, ""), 10: ("7", 3, "z")}
    bad = {r.line_id: r.reason for r in tr.corpus_rejects(spark, d).collect()}
    assert bad == {2: "blank", 3: "blank", 4: "missing_field", 5: "bad_label", 7: "bad_label", 8: "bad_label"}


def test_salted_join_scores_like_broadcast(spark, worked):
    model = tr.train_model(spark, worked, SEG)
    test = tr.prepared_corpus(spark, worked, SEG).where("split = 'test' AND reason IS NULL")
    exploded = test.select("line_id", F.explode_outer(vectorizer_terms(F.col("words"))).alias("term"))
    a = {r.line_id: (r.score, r.prediction) for r in nb.score_terms(model, exploded, ["line_id"]).collect()}
    b = {r.line_id: (r.score, r.prediction) for r in
         nb.score_terms(model, exploded, ["line_id"], max_broadcast_weights=0, salt_buckets=3).collect()}
    assert a.keys() == b.keys()
    for key in a:
        assert math.isclose(a[key][0], b[key][0], rel_tol=1e-12) and a[key][1] == b[key][1]


def test_model_store_reuses_by_inputs(spark, worked, tmp_path):
    first = tr.training_fingerprint(spark, worked, SEG)
    assert tr.training_fingerprint(spark, worked, SEG) == first
    assert tr.training_fingerprint(spark, worked) != first
    a = tr.stored_model(spark, worked, SEG)
    b = tr.stored_model(spark, worked, SEG)
    assert a.terms.inputFiles() == b.terms.inputFiles()
    # Made-up corpus with one more line: a different fingerprint and a new model.
    lines = [(1, "train", "1,1,好 好 开心"), (2, "train", "2,0,差"), (3, "train", "3,0,差 差")]
    other = str(tmp_path / "other")
    spark.createDataFrame(lines, CORPUS).write.parquet(f"{other}/corpus_lines.parquet")
    spark.createDataFrame([("的",)], STOP).write.parquet(f"{other}/stopwords.parquet")
    assert tr.training_fingerprint(spark, other, SEG) != first
    c = tr.stored_model(spark, other, SEG)
    assert c.terms.inputFiles() != a.terms.inputFiles()
    assert sorted(r.label for r in c.classes.collect()) == [0, 1]


def test_scores_do_not_depend_on_the_join(spark):
    rows = [(i, i % 2, " ".join(f"w{(i * j) % 37}x{i}" if j == 1 else f"w{(i * j) % 37}" for j in range(1, 30))) for i in range(40)]
    train = spark.createDataFrame(rows, "line_id long, label int, words string")
    model = nb.fit(train, spark.createDataFrame([], "word string"))
    repeated = spark.createDataFrame([(100 * i + k, i, w) for i, _, w in rows for k in range(5)], "id long, line long, words string")
    terms = repeated.repartition(7).select("id", "line", F.explode(vectorizer_terms(F.col("words"))).alias("term"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        small, large = ({tuple(r) for r in nb.score_terms(model, terms, ["id", "line"], limit).collect()} for limit in (10**6, 0))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert small == large
    assert len({(line, score) for _, line, score, _ in large}) == len(rows)


def test_any_number_of_classes(spark, worked):
    # Made-up lines: class i has its own word twice and a word shared by all.
    rows = [(i, 7 * i - 100, f"own{i} own{i} shared") for i in range(120)]
    train = spark.createDataFrame(rows, "line_id long, label int, words string")
    model = nb.fit(train, spark.createDataFrame([], "word string"))
    texts = train.union(spark.createDataFrame([(999, 0, "unknown")], train.schema))
    by_rows = {r.line_id: r for r in nb.score_words(model, texts, ["line_id"]).collect()}
    assert {i: by_rows[i].prediction for i, _, _ in rows} == {i: label for i, label, _ in rows}
    assert by_rows[999].prediction == -100 and math.isclose(by_rows[999].score, 1 / 120)
    terms = texts.select("line_id", F.explode(vectorizer_terms(F.col("words"))).alias("term"))
    by_columns = nb.score_terms(model, terms, ["line_id"], max_class_columns=200).collect()
    assert {tuple(r) for r in by_columns} == {tuple(r) for r in by_rows.values()}


def test_model_without_classes_gives_nulls(spark):
    empty = spark.createDataFrame([], "line_id long, label int, words string")
    model = nb.fit(empty, spark.createDataFrame([], "word string"))
    texts = spark.createDataFrame([(1, "a b")], "line_id long, words string")
    assert [tuple(r) for r in nb.score_words(model, texts, ["line_id"]).collect()] == [(1, None, None)]


def test_own_tokenizer_in_training_and_scoring(spark, worked, tmp_path):
    own = Preprocessing(tokenizer=lambda text: F.split(F.trim(text), " +"))
    path = str(tmp_path / "model")
    tr.store_model(spark, worked, path, own)
    model = nb.NaiveBayesModel.load(spark, path, own)
    got = {tuple(r) for r in tr.predict_test(spark, worked, model).collect()}
    assert got == {tuple(r) for r in tr.predict_test(spark, worked, prep=SEG).collect()}
    for other in (None, SEG):
        with pytest.raises(ValueError):
            nb.NaiveBayesModel.load(spark, path, other)
