"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept and
the folder of tables, and returns a table. Between stages, the documents are
written to the shared folder and read again, so a lost executor costs at most
one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicpulse.llm import language, line_quality, packing, passages, simhash
from topicpulse.llm.jobs import BYTE_LEVEL, tokenizer_file
from topicpulse.session import load_table, materialize

#: A text is kept if some learnt language knows this share of its n-grams.
KNOWN_SHARE = 0.3

#: A text is kept if its lines are at least this good on average.
GOOD_SHARE = 0.5

SEQUENCE_TOKENS, END_ID = 1024, 0


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those in none of the languages that the documents are labelled with."""
    judged = language.identify(docs.withColumnRenamed("lang", "_lang"), language.learn(docs))
    return judged.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= KNOWN_SHARE)).withColumnRenamed("_lang", "lang").select(docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of low quality, as learnt from the table ``labels``."""
    model = line_quality.learn(docs, load_table(spark, data_dir, "labels"))
    return line_quality.rate(docs, model).where(F.col("score") >= GOOD_SHARE).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=4, distance=4)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 35 words that stand elsewhere too; a document without text left stays as an empty one."""
    return passages.remove_repeats(docs, 35).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    pieces = packing.token_pieces(docs.select("doc_id", "text"), tokenizer_file(BYTE_LEVEL), SEQUENCE_TOKENS, END_ID)
    return packing.pack(pieces, SEQUENCE_TOKENS)


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = load_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs
