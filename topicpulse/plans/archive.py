"""An archive of collected posts that keeps each post once, however many sweeps of the list collect it again.

Every run adds a folder with the posts of the pages that are new to the
archive; readers merge them. A run counts once its name stands in ``runs``,
which is written last, so a run that broke off leaves nothing behind that is
read. Runs on one archive must not overlap in time.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicpulse.operators import naive_bayes as nb
from topicpulse.operators import text_jobs as tj
from topicpulse.operators import topics as tp
from topicpulse.plans.collection import trained_model
from topicpulse.session import ensure_partitions, load_table, materialize, new_work_dir
from topicpulse.sources import pages as pg


def _finished(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """The rows that finished runs wrote to ``table``; None before the first of them."""
    try:
        runs = spark.read.parquet(f"{root}/runs")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return spark.read.parquet(f"{root}/{table}").join(F.broadcast(runs), "run", "left_semi")


def add_pages(pages: DataFrame, root: str, model: nb.NaiveBayesModel, layout: pg.PageLayout = pg.DEFAULT_LAYOUT) -> None:
    """Take the posts of search pages into the archive at ``root``; pages that it already holds change nothing.

    Pages that fail extraction are listed in ``<root>/rejects`` and tried again when they come again.
    """
    spark = pages.sparkSession
    known = _finished(spark, root, "pages")
    new = pages if known is None else pages.join(known, "page_id", "left_anti")
    parsed = materialize(pg.parse_search_pages(ensure_partitions(new, "page_id"), layout), "new-pages")

    texts = tp.post_texts(pg.posts_from_parsed(parsed), "fetched_at")
    post_id = F.sha2(F.concat(F.sha2("title", 256), F.sha2("text", 256)), 256)
    posts = texts.groupBy(post_id.alias("post_id")).agg(
        F.any_value("title").alias("title"), F.any_value("text").alias("text"),
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"), F.count_distinct("page_id").alias("n_pages"),
    )
    posts = materialize(posts, "new-posts")
    scores = nb.score_words(model, tj.with_words(posts, prep=model.prep), ["post_id"]).select("post_id", "score")

    run = f"run-{uuid.uuid4().hex}"
    posts.join(scores, "post_id").write.parquet(f"{root}/posts/run={run}")
    pg.rejects_from_parsed(None, parsed).write.parquet(f"{root}/rejects/run={run}")
    pg.passing_pages(parsed).select("page_id").write.parquet(f"{root}/pages/run={run}")
    spark.createDataFrame([(run,)], "run string").coalesce(1).write.mode("append").parquet(f"{root}/runs")


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """``title, text, first_seen, last_seen, n_pages, score`` of each archived post; the score is that of its last sighting."""
    posts = _finished(spark, root, "posts")
    if posts is None:
        raise ValueError(f"there is no archive at {root}")
    return posts.groupBy("post_id").agg(
        F.any_value("title").alias("title"), F.any_value("text").alias("text"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        F.sum("n_pages").alias("n_pages"), F.max_by("score", F.struct("last_seen", "run")).alias("score"),
    ).drop("post_id")


def archive_posts(spark: SparkSession, data_dir: str, archive_dir: str | None = None, model: nb.NaiveBayesModel | None = None) -> DataFrame:
    """Take all search pages of the folder into the archive at ``archive_dir`` (by default a new one) and return it."""
    root = archive_dir or new_work_dir(spark, "archive")
    add_pages(load_table(spark, data_dir, "search_pages"), root, model or trained_model(spark, data_dir))
    return read_archive(spark, root)
