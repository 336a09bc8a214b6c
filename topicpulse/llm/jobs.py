"""Jobs over a folder of tables: each applies one operator to a whole table and returns a digest of its results."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicpulse.llm import bpe, language, line_quality, mixing, neighbours, ngram_model, order_minhash, packing, passages, simhash, token_store
from topicpulse.session import load_table, new_work_dir

def fold(of: int) -> Column:
    """A fixed split of the documents into ``of`` parts by their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of


BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer's JSON file in ``folder``, by default that of the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    path = tokenizer_file(BYTE_LEVEL)
    encoded = bpe.encode(load_table(spark, data_dir, "documents").select("doc_id", "text"), path)
    digest = encoded.select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256")
    )
    return bpe.decode(digest, path).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 1024 tokens."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    return packing.pack(packing.token_pieces(docs, tokenizer_file(BYTE_LEVEL), 1024, end_id=0), 1024)


def write_token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids and list them as read back from the files."""
    path = new_work_dir(spark, "token-store")
    token_store.write(load_table(spark, data_dir, "documents"), path, tokenizer_file(WORD_LEVEL), end_id=2)
    return token_store.read(spark, path, with_ids=False).withColumnRenamed("key", "doc_id")


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts and a digest of each document without the passages of 35 words that also stand elsewhere."""
    cleaned = passages.remove_repeats(load_table(spark, data_dir, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def score_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents; a fifth of them is held out from learning."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text", F.coalesce(fold(5) == 1, F.lit(False)).alias("held_out"))
    return ngram_model.score(docs, ~F.col("held_out")).drop("text")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a third of them is held out from learning."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text", "lang", F.coalesce(fold(3) == 1, F.lit(False)).alias("held_out"))
    return language.learn_and_identify(docs, F.col("held_out")).select("doc_id", "held_out", "lang_pred", "score")


def rate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; the labels of a third of them are held out from learning."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    model = line_quality.learn(docs, load_table(spark, data_dir, "labels").where(fold(3) != 1))
    rated = line_quality.rate(docs, model)
    return rated.select("doc_id", F.coalesce(fold(3) == 1, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest id of its group of near-duplicates."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    return simhash.near_duplicates(docs).withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return neighbours.nearest(load_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def fingerprint_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edit-sensitive fingerprints of every document and of an edited form of it, with their likeness."""
    return order_minhash.compare_with_edit(load_table(spark, data_dir, "documents"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix takes of each document when the sources weigh 1, 2 and 3 in turn."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    mixed = mixing.allot(docs, mixing.cycled_weights(docs, [1, 2, 3]), max_repeats=3)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", F.transform("draws", lambda d: d["shard"]).alias("shards"))
