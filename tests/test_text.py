import pytest
from pyspark.sql import functions as F

from topicpulse.functions import text as T


def one(spark, col_fn, value, schema="t string"):
    return spark.createDataFrame([(value,)], schema).select(col_fn(F.col("t")).alias("o")).first().o


@pytest.mark.parametrize(
    "raw, cleaned",
    [
        ("a{%x%}b{%y%}c", "a b c"),
        ("【新闻】好", " 好"),
        ("【】好", "【】好"),
        ("a @bob hi", "a  hi"),
        ("@张三：很好看", " "),
        ("mail a@b.c ok", "mail a ok"),
        ("a @bob\n", "a  \n"),
        ("a @bob\nnext x", "a @bob\nnext x"),
        ("a @b\rc d", "a  d"),
        ("#话题#", "#话题#"),
        ("a\u200bb", "a b"),
    ],
)
def test_clean_text(spark, raw, cleaned):
    assert one(spark, T.clean_text, raw) == cleaned


@pytest.mark.parametrize(
    "raw, words",
    [
        ("我 不 喜欢", "我 不喜欢"),
        ("不 ， 好", "不好"),
        ("不 不 好", "不不 好"),
        ("不 不 不 好", "不不 不好"),
        ("好 不", "好 不"),
        ("要不 好", "要不 好"),
        ("22 岁 a1 OK", "岁 OK"),
        ("", ""),
    ],
)
def test_letters_and_negation_on_spaced_tokens(spark, raw, words):
    def steps(c):
        toks = T.letter_tokens(F.filter(F.split(c, " "), lambda t: t != ""))
        return F.array_join(T.fuse_negation(toks), " ")

    assert one(spark, steps, raw) == words


def test_tokenize_han_and_runs(spark):
    # Han characters split one by one; other letter/digit runs stay whole.
    assert one(spark, T.tokenize, "ab中文cd12，Ｑ版 x²") == ["ab", "中", "文", "cd12", "Ｑ", "版", "x²"]


def test_letter_tokens_drop_any_digit(spark):
    got = one(spark, lambda c: T.letter_tokens(T.tokenize(c)), "a1 ok 岁 x٣ Ａ")
    assert got == ["ok", "岁", "Ａ"]


def test_negator_parameter(spark):
    got = one(spark, lambda c: F.array_join(T.fuse_negation(F.split(c, " "), "nicht"), " "), "ich nicht gut nicht")
    assert got == "ich nichtgut nicht"


def test_strip_unicode_keeps_zero_width(spark):
    assert one(spark, T.strip_unicode, "\u3000\t x y \n") == "x y"
    assert one(spark, T.strip_unicode, "\ufeffa\u200b") == "\ufeffa\u200b"


def test_split_sentences(spark):
    got = one(spark, lambda c: F.filter(T.split_sentences(c), lambda p: p != ""), "好。。 差 ！ok.?？")
    assert got == ["好", "差", "ok.?"]


def test_vectorizer_terms_lowercase(spark):
    assert one(spark, T.vectorizer_terms, "OK 不喜欢 a_b") == ["ok", "不喜欢", "a_b"]


def test_words_are_the_fused_letter_tokens(spark):
    texts = ["a1b ab 不 好x9", "〇々不x１", "不", "", "é̀2 ab1c d𠀀e 不不好", "x_y-z 3d d3 不{%a%}吃"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = df.select(T.preprocess(F.col("text")).alias("words"), F.array_join(T.preprocess_tokens(F.col("text")), " ").alias("joined")).collect()
    assert [r.words for r in rows] == [r.joined for r in rows]
