"""Word discovery and training on words."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from topicpulse.functions.text import Preprocessing, preprocess
from topicpulse.operators.naive_bayes import NaiveBayesModel
from topicpulse.operators.words import WordSplitter, discover_words
from topicpulse.plans import collection, training, words


def test_text_is_split_at_the_longest_listed_word(spark):
    splitter = WordSplitter(spark, ["中国", "中国人民", "人民", "不好", "𠀀中", "ab", "国a", ""])
    texts = ["我是中国人民", "中国人abc12中国", "我不好，不中国", "𠀀中国", "", None, "ab ab", "不 好"]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    rows = df.select("id", splitter(F.col("text")).alias("tokens"), preprocess(F.col("text"), Preprocessing(splitter)).alias("words")).orderBy("id").collect()
    assert [r.tokens for r in rows] == [
        ["我", "是", "中国人民"], ["中国", "人", "abc12", "中国"], ["我", "不好", "不", "中国"], ["𠀀中", "国"], [], None, ["ab", "ab"], ["不", "好"],
    ]
    assert [r.words for r in rows] == ["我 是 中国人民", "中国 人 中国", "我 不好 不中国", "𠀀中 国", "", None, "ab ab", "不好"]


def test_a_table_of_words_is_worked_out_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def listed(word):
        seen.add(1)
        return word != "人民"

    table = spark.createDataFrame([("中国",), ("人民",), ("葡萄",)], "word string").where(F.udf(listed, "boolean")("word"))
    assert WordSplitter.of_table(table).words == ("中国", "葡萄")
    assert seen.value == 3


def test_discovered_words_match_a_count_of_all_strings(spark):
    draw = random.Random(4)
    parts = ["葡萄", "葡萄", "中国人", "𠀀好", *"春夏秋冬早晚大小", "a", " ", "，", "\n"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(12))) for _ in range(400)] + ["春夏" * 3000, None, "葡萄"]
    n, sides = Counter(), defaultdict(lambda: (set(), set()))
    for number, text in enumerate(t or "" for t in texts):
        for i in range(len(text)):
            for k in range(1, 5):
                word = text[i : i + k]
                if len(word) == k and all(c >= "一" and c != "，" for c in word):
                    n[word] += 1
                    sides[word][0].add(text[i - 1] if i else number)  # each start and end counts
                    sides[word][1].add(text[i + k] if i + k < len(text) else number)
    characters = sum(v for w, v in n.items() if len(w) == 1)
    want = {}
    for word in n:
        cohesion = min((n[word] * characters / (n[word[:k]] * n[word[k:]]) for k in range(1, len(word))), default=0)
        if cohesion >= 8 and min(map(len, sides[word])) >= 4:
            want[word] = (n[word], pytest.approx(cohesion), min(map(len, sides[word])))
    found = discover_words(spark.createDataFrame([(t,) for t in texts], "text string"), min_cohesion=8, min_variety=4)
    assert {"葡萄", "𠀀好"} <= want.keys() and {r.word: (r.n, r.cohesion, r.variety) for r in found.collect()} == want
    assert discover_words(spark.createDataFrame([], "text string")).count() == 0


def test_model_on_words(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    report = lambda df: {tuple(r) for r in df.collect()}
    plain = report(training.train_evaluate_model(spark, folder))
    assert report(words.train_word_model(spark, folder, words=[])) == plain
    path = str(tmp_path / "model")
    assert {r[0] for r in report(words.train_word_model(spark, folder, ["喜欢", "今天"], model_dir=path))} == {r[0] for r in plain}
    model = NaiveBayesModel.load(spark, path)
    assert model.prep.tokenizer.words == ("今天", "喜欢")
    text = spark.createDataFrame([("我今天不喜欢",)], "text string").select(preprocess(F.col("text"), model.prep)).first()[0]
    assert text == "我 今天 不喜欢"
    assert collection.score_posts(spark, folder, collection.trained_model(spark, folder, path)).where("score is null").count() == 0
