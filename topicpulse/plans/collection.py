"""Collection jobs over stored pages (``list_pages``, ``search_pages``) and the trained model.

The producer's path: list page -> kept topics (rank without gaps) -> the
topic's search page -> posts -> score -> encoded events. The crawler's
path keeps the same posts but skips row 0 and reports a mean per topic.
Pages are parsed once per job and written to the shared folder, because
their rows feed both the outputs and the quarantine of failing pages.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicpulse.functions.text import DEFAULT_SENTENCE_DELIMITERS, Preprocessing
from topicpulse.functions.text import split_sentences as split_pieces
from topicpulse.functions.wire import encode_payload, local_time_text, producer_key
from topicpulse.operators import naive_bayes as nb
from topicpulse.operators import text_jobs as tj
from topicpulse.operators import topics as tp
from topicpulse.operators.calibration import apply as calibrate
from topicpulse.plans.training import stored_model
from topicpulse.session import checked_broadcast, ensure_partitions, load_table, materialize, new_work_dir
from topicpulse.sources import pages as pg
from topicpulse.sources.pages import DEFAULT_LAYOUT, PageLayout
from topicpulse.sources.wire import DEFAULT_TOPIC, publish_to_kafka


def _list_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_partitions(load_table(spark, data_dir, "list_pages"), "snapshot_id")


def _search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_partitions(load_table(spark, data_dir, "search_pages"), "page_id")


def parsed_list_pages(spark: SparkSession, data_dir: str, layout: PageLayout = DEFAULT_LAYOUT) -> DataFrame:
    return pg.parse_list_pages(_list_pages(spark, data_dir), layout)


def parsed_search_pages(spark: SparkSession, data_dir: str, stored: bool = True,
                        layout: PageLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Parsed search pages; with ``stored`` they are written once to the shared folder."""
    parsed = pg.parse_search_pages(_search_pages(spark, data_dir), layout)
    return materialize(parsed, "search_pages_parsed") if stored else parsed


def extract_trending(spark: SparkSession, data_dir: str, layout: PageLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Ordered title, heat text and link of every list row of every distinct list fetch."""
    return pg.trending_from_parsed(parsed_list_pages(spark, data_dir, layout))


def extract_posts(spark: SparkSession, data_dir: str, layout: PageLayout = DEFAULT_LAYOUT) -> DataFrame:
    """One row per feed post of every search page that passes extraction."""
    posts = pg.posts_from_parsed(parsed_search_pages(spark, data_dir, stored=False, layout=layout))
    return posts.select("page_id", "snapshot_id", "title", "post_pos", "short_text", "full_text")


def page_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List fetches and search pages that yield nothing usable, with the first failing reason."""
    return pg.rejects_from_parsed(
        parsed_list_pages(spark, data_dir), parsed_search_pages(spark, data_dir, stored=False)
    )


def recover_rejected_pages(spark: SparkSession, data_dir: str, layout: pg.LooseLayout = pg.LooseLayout()) -> DataFrame:
    """Topics and posts of rejected pages, found by other selectors, to fill gaps after a change of layout.

    ``source, id, pos, text, heat``: one row per list row (its title and heat) or
    post. Only the pages that :func:`page_rejects` lists are parsed again, each once.
    """
    rejects = materialize(page_rejects(spark, data_dir).where("reason != 'missing'").select("source", "id"), "rejects")
    lists = load_table(spark, data_dir, "list_pages").select(F.lit("list").alias("source"), F.col("snapshot_id").alias("id"), "html")
    searches = load_table(spark, data_dir, "search_pages").select(F.lit("search").alias("source"), F.col("page_id").alias("id"), "html")
    pages = lists.unionByName(searches).join(checked_broadcast(rejects), ["source", "id"], "left_semi")
    return pg.recover_rows(pages.dropDuplicates(["source", "id"]).repartition(spark.sparkContext.defaultParallelism, "id"), layout)


def drop_promoted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rows with heat text (adverts dropped)."""
    return tp.drop_promoted(extract_trending(spark, data_dir))


def drop_pinned_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rows after the pinned first row."""
    return tp.drop_pinned(extract_trending(spark, data_dir))


def rank_kept_topics(spark: SparkSession, data_dir: str, layout: PageLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Kept topics numbered 1..n per list fetch, as the producer numbers them."""
    return tp.rank_kept(extract_trending(spark, data_dir, layout))


def rank_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept topics numbered by raw position, as the crawler numbers them."""
    return tp.rank_by_position(extract_trending(spark, data_dir))


def trending_topics(spark: SparkSession, data_dir: str, prefix: str = tp.DEFAULT_SEARCH_PREFIX) -> DataFrame:
    """Kept topics with rank, heat, fetch time and the search URL of their posts."""
    fetches = load_table(spark, data_dir, "list_pages").select("snapshot_id", "fetched_at").dropDuplicates(
        ["snapshot_id"]
    )
    ranked = rank_kept_topics(spark, data_dir).join(fetches, "snapshot_id", "inner")
    return ranked.select(
        "snapshot_id", "fetched_at", "rank", "title", "hot_score",
        tp.search_url(F.col("title"), prefix).alias("search_url"),
    )


def post_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One stripped text per extracted post (full text preferred)."""
    return tp.post_texts(extract_posts(spark, data_dir))


def _topic_posts(parsed: DataFrame, kept: DataFrame) -> DataFrame:
    texts = tp.post_texts(pg.posts_from_parsed(parsed))
    return tp.topic_posts(kept, pg.passing_pages(parsed), texts)


def topic_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kept topic (adverts dropped, row 0 kept) paired with the posts of its chosen page."""
    kept = drop_promoted_rows(spark, data_dir).select("snapshot_id", "row_pos", "title")
    pairs = _topic_posts(parsed_search_pages(spark, data_dir), kept)
    return pairs.select("snapshot_id", "row_pos", "title", "page_id", "post_pos", "text")


def preprocess_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post texts run through the corpus preprocessing."""
    return tj.with_words(post_texts(spark, data_dir)).select("page_id", "post_pos", "words")


def split_sentences(spark: SparkSession, data_dir: str,
                    delimiters: str = DEFAULT_SENTENCE_DELIMITERS) -> DataFrame:
    """Non-empty, stripped sentences of every post text."""
    return tj.explode_sentences(post_texts(spark, data_dir), ["page_id", "post_pos"], "text", delimiters)


def trained_model(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                  prep: Preprocessing | None = None) -> nb.NaiveBayesModel:
    """The model saved in ``model_dir``; by default that of this folder's corpus (trained if not stored yet).

    With ``model_dir``, the corpus isn't read. A model with a tokenizer
    function needs ``prep`` with that function.
    """
    return nb.NaiveBayesModel.load(spark, model_dir, prep) if model_dir else stored_model(spark, data_dir, prep)


def _scored(model: nb.NaiveBayesModel, df: DataFrame, keys: list[str], text_col: str = "text") -> DataFrame:
    words = tj.with_words(df, text_col, prep=model.prep)
    return nb.score_words(model, words, keys)


def score_posts(spark: SparkSession, data_dir: str, model: nb.NaiveBayesModel | None = None,
                calibration: IsotonicRegressionModel | None = None) -> DataFrame:
    """Score and predicted label of every post of every passing search page; with ``calibration``, scores are shares of positive texts."""
    model = model or trained_model(spark, data_dir)
    texts = post_texts(spark, data_dir)
    scored = _scored(model, texts, ["page_id", "post_pos", "snapshot_id", "title"])
    return calibrate(calibration, scored) if calibration else scored


def _sentences_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    texts = post_texts(spark, data_dir)
    pieces = F.filter(split_pieces(F.col("text")), lambda p: p != "")
    return texts.select("page_id", "post_pos", F.posexplode_outer(pieces).alias("sentence_pos", "sentence"))


def sentence_scores(spark: SparkSession, data_dir: str, model: nb.NaiveBayesModel | None = None) -> DataFrame:
    """Score of every sentence of every post."""
    model = model or trained_model(spark, data_dir)
    sentences = split_sentences(spark, data_dir)
    scored = _scored(model, sentences, ["page_id", "post_pos", "sentence_pos"], "sentence")
    return scored.select("page_id", "post_pos", "sentence_pos", "score")


def sentence_mean_score(spark: SparkSession, data_dir: str, model: nb.NaiveBayesModel | None = None) -> DataFrame:
    """Mean sentence score per post; 0.5 for a post without sentences.

    Posts without sentences keep one row with a null sentence through the
    scoring aggregate, so no join back to the posts is needed.
    """
    model = model or trained_model(spark, data_dir)
    scored = _scored(model, _sentences_outer(spark, data_dir).fillna({"sentence": ""}),
                     ["page_id", "post_pos", "sentence_pos"], "sentence")
    real = F.col("sentence_pos").isNotNull()
    return scored.groupBy("page_id", "post_pos").agg(
        F.count(F.when(real, 1)).cast("int").alias("n_sentences"),
        F.coalesce(F.avg(F.when(real, F.col("score"))), F.lit(0.5)).alias("score"),
    )


def _producer_topic_posts(spark: SparkSession, data_dir: str, parsed: DataFrame,
                          layout: PageLayout = DEFAULT_LAYOUT) -> DataFrame:
    ranked = rank_kept_topics(spark, data_dir, layout).select("snapshot_id", "rank", "row_pos", "title")
    return _topic_posts(parsed, ranked)


def ranked_topic_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kept topic with its gap-free rank, paired with the posts of its chosen page."""
    return _producer_topic_posts(spark, data_dir, parsed_search_pages(spark, data_dir))


def topic_mean_score(spark: SparkSession, data_dir: str, model: nb.NaiveBayesModel | None = None,
                     calibration: IsotonicRegressionModel | None = None) -> DataFrame:
    """Mean post score per kept topic by the producer's rules (row 0 kept when it has heat).

    With ``calibration``, the mean is the expected share of positive posts.
    """
    model = model or trained_model(spark, data_dir)
    pairs = ranked_topic_posts(spark, data_dir)
    scored = _scored(model, pairs, ["snapshot_id", "rank", "title", "post_pos"])
    scored = calibrate(calibration, scored) if calibration else scored
    return scored.groupBy("snapshot_id", "rank", "title").agg(
        F.count(F.lit(1)).alias("n_posts"), F.avg("score").alias("mean_score")
    )


def _quarantine(spark: SparkSession, data_dir: str, parsed: DataFrame, run: str, layout: PageLayout) -> None:
    rejects = pg.rejects_from_parsed(parsed_list_pages(spark, data_dir, layout), parsed)
    rejects.write.mode("errorifexists").parquet(f"{run}/page_rejects")


def topic_report(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                 model_dir: str | None = None, prep: Preprocessing | None = None,
                 layout: PageLayout = DEFAULT_LAYOUT) -> DataFrame:
    """The crawler's report: mean post score per kept topic, skipping row 0 and adverts.

    Failing pages are written to ``<run_dir>/page_rejects``. The model is that
    of ``model_dir``, or else of the folder's own corpus.
    """
    run = run_dir or new_work_dir(spark, "topic_report")
    model = trained_model(spark, data_dir, model_dir, prep)
    parsed = parsed_search_pages(spark, data_dir, layout=layout)
    _quarantine(spark, data_dir, parsed, run, layout)
    kept = tp.drop_promoted(tp.drop_pinned(extract_trending(spark, data_dir, layout))).select(
        "snapshot_id", "row_pos", "title"
    )
    pairs = _topic_posts(parsed, kept)
    scored = _scored(model, pairs, ["snapshot_id", "row_pos", "title", "post_pos"])
    return scored.groupBy("snapshot_id", "row_pos", "title").agg(
        F.count(F.lit(1)).alias("n_posts"), F.avg("score").alias("mean_score")
    )


def score_events(model: nb.NaiveBayesModel, pairs: DataFrame) -> DataFrame:
    """Scored, encoded events of producer topic posts (``snapshot_id, rank, title, post_pos, fetched_at, text``)."""
    scored = _scored(model, pairs, ["snapshot_id", "rank", "title", "post_pos", "fetched_at"])
    time_text = local_time_text(F.col("fetched_at"))
    return scored.select(
        "snapshot_id", F.col("rank").cast("int").alias("rank"), "title",
        F.col("post_pos").cast("int").alias("post_pos"),
        F.col("score").alias("sentiment_score"),
        time_text.alias("time"),
        producer_key().alias("key"),
        encode_payload(F.col("title"), time_text, F.col("score")).alias("value"),
        "fetched_at",
    )


def pages_to_score_events(spark: SparkSession, data_dir: str, publish_dir: str | None = None,
                          run_dir: str | None = None, kafka_servers: str | None = None,
                          kafka_topic: str = DEFAULT_TOPIC, model_dir: str | None = None,
                          prep: Preprocessing | None = None, layout: PageLayout = DEFAULT_LAYOUT) -> DataFrame:
    """The producer: one scored, encoded event per post of each kept topic.

    Events are published to ``publish_dir`` (Kafka's record columns
    ``key, value`` plus their fields, as Parquet) and, with
    ``kafka_servers``, also to the Kafka topic; failing pages go to
    ``<run_dir>/page_rejects``. The model is that of ``model_dir``, or else of
    the folder's own corpus. The result is read back from the published folder.
    """
    run = run_dir or new_work_dir(spark, "pages_to_events")
    publish_dir = publish_dir or f"{run}/published"
    model = trained_model(spark, data_dir, model_dir, prep)
    parsed = parsed_search_pages(spark, data_dir, layout=layout)
    _quarantine(spark, data_dir, parsed, run, layout)
    events = score_events(model, _producer_topic_posts(spark, data_dir, parsed, layout))
    events.write.mode("errorifexists").parquet(publish_dir)
    published = spark.read.parquet(publish_dir)
    if kafka_servers:
        publish_to_kafka(published, kafka_servers, kafka_topic)
    return published.drop("fetched_at")


def topic_sentiment_trend(spark: SparkSession, data_dir: str,
                          model: nb.NaiveBayesModel | None = None) -> DataFrame:
    """Each kept topic's mean post score next to its mean in the previous list fetch.

    ``snapshot_id, fetched_at, rank, title, n_posts, mean_score,
    prev_snapshot_id, prev_mean_score, change``. The previous fetch is the
    list fetch just before this one in fetch time (ties by snapshot_id);
    the previous values are null when the title had no scored posts there.
    Fetches are ordered within each day, and a table of one row per day links
    the days. Topics meet their previous values through an equi-join on
    (title, fetch), so no title's history is gathered in one task.
    """
    means = topic_mean_score(spark, data_dir, model)
    fetches = load_table(spark, data_dir, "list_pages").select("snapshot_id", "fetched_at").distinct()
    fetches = fetches.withColumn("day", F.to_date("fetched_at"))
    days = fetches.groupBy("day").agg(F.max(F.struct("fetched_at", "snapshot_id"))["snapshot_id"].alias("last"))
    days = days.select("day", F.lag("last").over(Window.orderBy("day")).alias("last_before"))
    within = F.lag("snapshot_id").over(Window.partitionBy("day").orderBy("fetched_at", "snapshot_id"))
    chain = fetches.withColumn("within", within).join(days, "day", "inner").select(
        "snapshot_id", "fetched_at", F.coalesce("within", "last_before").alias("prev_snapshot_id")
    )
    current = means.join(chain, "snapshot_id", "inner")
    previous = means.groupBy("snapshot_id", "title").agg(
        (F.sum(F.col("mean_score") * F.col("n_posts")) / F.sum("n_posts")).alias("prev_mean_score")
    ).withColumnRenamed("snapshot_id", "prev_snapshot_id")
    joined = current.join(previous, ["prev_snapshot_id", "title"], "left")
    return joined.select(
        "snapshot_id", "fetched_at", "rank", "title", "n_posts", "mean_score", "prev_snapshot_id",
        "prev_mean_score", (F.col("mean_score") - F.col("prev_mean_score")).alias("change"),
    )


def model_drift(spark: SparkSession, data_dir: str, model: nb.NaiveBayesModel | None = None) -> DataFrame:
    """Per list fetch and class: the share of its topics' posts predicted as that class, beside the prior.

    ``snapshot_id, fetched_at, label, n_posts, n_predicted, share, prior,
    share_minus_prior``. Posts are those of the kept topics (producer
    rules); every class of the model has a row, also with no prediction.
    A share far from the training prior flags collected text that no
    longer looks like the training corpus.
    """
    model = model or trained_model(spark, data_dir)
    pairs = ranked_topic_posts(spark, data_dir)
    scored = _scored(model, pairs, ["snapshot_id", "rank", "post_pos"])
    per_fetch = scored.groupBy("snapshot_id").agg(F.count(F.lit(1)).alias("n_posts"))
    counts = scored.groupBy("snapshot_id", F.col("prediction").alias("label")).agg(
        F.count(F.lit(1)).alias("n_predicted")
    )
    priors = model.classes.select("label", F.exp("log_prior").alias("prior"))
    fetches = load_table(spark, data_dir, "list_pages").select("snapshot_id", "fetched_at").distinct()
    labels = model.classes.agg(F.collect_list("label")).scalar()
    grid = per_fetch.withColumn("labels", labels).select("snapshot_id", "n_posts", F.explode("labels").alias("label"))
    rows = grid.join(counts, ["snapshot_id", "label"], "left").join(priors, "label", "inner")
    n = F.coalesce(F.col("n_predicted"), F.lit(0)).cast("long")
    return rows.join(fetches, "snapshot_id", "inner").select(
        "snapshot_id", "fetched_at", F.col("label").cast("int").alias("label"), "n_posts",
        n.alias("n_predicted"), (n / F.col("n_posts")).alias("share"), "prior",
        (n / F.col("n_posts") - F.col("prior")).alias("share_minus_prior"),
    )


def page_layout_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per list fetch: whether list rows were found, and how many rows, kept rows and adverts.

    ``snapshot_id, fetched_at, status, has_rows, n_rows, n_kept, n_promoted,
    reason``. A fetch whose page lost its list rows (login wall, error page
    or changed layout) shows ``has_rows`` false and its reject reason.
    """
    parsed = parsed_list_pages(spark, data_dir)
    per_fetch = parsed.groupBy("snapshot_id").agg(
        F.first("status", ignorenulls=True).alias("status"),
        F.count("row_pos").alias("n_rows"),
        F.count(F.when(F.col("row_pos").isNotNull() & F.col("hot_score").isNotNull(), 1)).alias("n_kept"),
        F.count(F.when(F.col("row_pos").isNotNull() & F.col("hot_score").isNull(), 1)).alias("n_promoted"),
        F.max("reason").alias("reason"),
    )
    fetches = load_table(spark, data_dir, "list_pages").select("snapshot_id", "fetched_at").distinct()
    return per_fetch.join(fetches, "snapshot_id", "inner").select(
        "snapshot_id", "fetched_at", "status", (F.col("n_rows") > 0).alias("has_rows"),
        "n_rows", "n_kept", "n_promoted", "reason",
    )


def post_language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per list fetch: how much of its posts' text is Han, Latin letters, digits or other characters.

    ``snapshot_id, n_posts, n_chars, han_share, latin_share, digit_share,
    other_share`` over every post of the fetch's passing search pages. It
    shows what the tokenizer is fed: Han text becomes one token per
    character, other letters and digits become word runs. Counts are
    summed per fetch with partial aggregation.
    """
    texts = post_texts(spark, data_dir)

    def count(pattern: str):
        return F.length(F.regexp_replace("text", pattern, ""))

    per_post = texts.select(
        "snapshot_id",
        F.length("text").alias("n"),
        count(r"\P{IsHan}").alias("han"),
        count(r"\P{IsLatin}").alias("latin"),
        count(r"\P{Nd}").alias("digit"),
    )
    sums = per_post.groupBy("snapshot_id").agg(
        F.count(F.lit(1)).alias("n_posts"), F.sum("n").alias("n_chars"),
        F.sum("han").alias("han"), F.sum("latin").alias("latin"), F.sum("digit").alias("digit"),
    )
    total = F.col("n_chars")

    def share(col):
        return F.when(total > 0, col / total)

    return sums.select(
        "snapshot_id", "n_posts", F.col("n_chars").cast("long").alias("n_chars"),
        share(F.col("han")).alias("han_share"), share(F.col("latin")).alias("latin_share"),
        share(F.col("digit")).alias("digit_share"),
        share(total - F.col("han") - F.col("latin") - F.col("digit")).alias("other_share"),
    )


def topic_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title: when it first and last trended as a kept topic, in how many list fetches, and its best rank.

    ``title, first_seen, last_seen, n_fetches, best_rank, median_rank``.
    A title kept twice in one fetch counts that fetch once. One grouped
    aggregate with map-side combining, so a title on every fetch is no
    burden on one task.
    """
    ranked = rank_kept_topics(spark, data_dir)
    fetches = load_table(spark, data_dir, "list_pages").select("snapshot_id", "fetched_at").distinct()
    per_fetch = ranked.join(fetches, "snapshot_id", "inner").groupBy("title", "snapshot_id", "fetched_at").agg(
        F.min("rank").alias("rank")
    )
    return per_fetch.groupBy("title").agg(
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"),
        F.count(F.lit(1)).alias("n_fetches"), F.min("rank").alias("best_rank"),
        F.percentile_approx("rank", 0.5, 10_000).alias("median_rank"),
    )
