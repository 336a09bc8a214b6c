"""Trending topics: filtering and ranking list rows, and pairing topics with their posts.

A list fetch holds a few dozen rows, so the per-fetch windows below are
small partitions; pairing topics with pages and posts is a chain of
equi-joins that Catalyst and AQE plan (broadcast where a side is small at
run time, sort-merge otherwise).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicpulse.functions.text import strip_unicode

# Default prefix of the topic search URL; the hashtag is written %23...%23.
DEFAULT_SEARCH_PREFIX = "https://search.example/posts?q="


def drop_promoted(rows: DataFrame) -> DataFrame:
    """Rows with heat text; rows without it are adverts. Heat is never parsed as a number."""
    return rows.where(F.col("hot_score").isNotNull())


def drop_pinned(rows: DataFrame) -> DataFrame:
    """Rows after the first of each list; the first row is a pinned entry."""
    return rows.where(F.col("row_pos") > 0)


def rank_kept(rows: DataFrame) -> DataFrame:
    """Kept (non-advert) rows numbered 1..n per list fetch by position, with no gaps."""
    order = Window.partitionBy("snapshot_id").orderBy("row_pos")
    return drop_promoted(rows).select(
        "snapshot_id", F.row_number().over(order).alias("rank"), "row_pos", "title", "hot_score"
    )


def rank_by_position(rows: DataFrame) -> DataFrame:
    """Rows numbered by position from 0 over all rows, then without row 0 and adverts (gaps kept)."""
    return drop_promoted(drop_pinned(rows)).select(
        "snapshot_id", F.col("row_pos").alias("num"), "title", "hot_score"
    )


def search_url(title, prefix: str = DEFAULT_SEARCH_PREFIX):
    """The topic's hashtag search URL; the title goes in exactly as extracted."""
    return F.concat(F.lit(prefix + "%23"), title, F.lit("%23&Refer=top"))


def post_texts(posts: DataFrame, *more: str) -> DataFrame:
    """One text per post: the full text if present, else the short one, stripped of white space.

    Columns named in ``more`` are kept as well.
    """
    text = strip_unicode(F.coalesce(F.col("full_text"), F.col("short_text")))
    return posts.select("page_id", "snapshot_id", "title", "post_pos", text.alias("text"), *more)


def chosen_pages(passing: DataFrame) -> DataFrame:
    """For each (snapshot_id, title): the passing page fetched first, ties to the smallest page_id.

    A min over a struct is a partial aggregate, so retries of one topic are
    combined map-side.
    """
    first_fetch = F.min(F.struct("fetched_at", "page_id"))
    return passing.groupBy("snapshot_id", "title").agg(
        first_fetch["page_id"].alias("page_id"), first_fetch["fetched_at"].alias("fetched_at")
    )


def topic_posts(kept: DataFrame, passing: DataFrame, texts: DataFrame) -> DataFrame:
    """``snapshot_id, row_pos, title, page_id, fetched_at, post_pos, text`` for kept topics.

    ``kept`` holds ``snapshot_id, row_pos, title`` (and may carry more);
    titles match exactly. Pages of titles not kept in that fetch are ignored;
    two kept rows with one title share its page.
    """
    pages = chosen_pages(passing)
    paired = kept.join(pages, ["snapshot_id", "title"], "inner")
    posts = texts.select("page_id", "post_pos", "text")
    return paired.join(posts, "page_id", "inner")
