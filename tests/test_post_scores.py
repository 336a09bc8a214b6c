"""Post, sentence and topic scores on made-up pages, against fractions worked out by hand.

Both classes have half of the lines and 3 of 6 words, and there are 4 terms.
So "good" weighs 3/7 against 1/7, "fine" 2/7 against 1/7, and "bad" and "sad"
the other way round.
"""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from topicpulse.plans import collection as co
from topicpulse.sources.pages import PageLayout

T0 = datetime(2026, 3, 1, 8, 0, 0)

ROWS = [("P", "9"), ("A", "8"), ("Advert", None), ("A", "7"), ("Quiet", "6")]


def list_page(rows):
    cells = (f"<tr><td></td><td><a href='/t'>{t}</a>{f'<span>{h}</span>' if h else ''}</td></tr>" for t, h in rows)
    return f"<div id='pl_top_realtimehot'><table><tbody>{''.join(cells)}</tbody></table></div>"


def search_page(*posts):
    card = (
        "<div class='card-wrap' action-type='feed_list_item'><div class='card'><div class='card-feed'>"
        "<div class='content'><p class='txt' node-type='feed_list_content'>{}</p></div></div></div></div>"
    )
    cards = "".join(card.format(p) for p in posts) or "<p>none</p>"
    return f"<html><body><div class='m-main'><div class='m-wrap'><div class='m-con-l'>{cards}</div></div></div></body></html>"


@pytest.fixture()
def tables(table_dir):
    pages = [
        (1, "P", 1, search_page("sad")),
        (2, "A", 1, "<html><body>try again</body></html>"),
        (3, "A", 2, search_page("good", "bad。fine", "。")),
        (4, "A", 3, search_page("bad")),
        (5, "Quiet", 1, search_page()),
    ]
    corpus = [(1, "train", "1,1,good good"), (2, "train", "2,1,fine"), (3, "train", "3,0,bad"), (4, "train", "4,0,bad sad")]
    return table_dir(
        corpus_lines=(corpus, "line_id long, split string, line string"),
        stopwords=([("the",)], "word string"),
        list_pages=([(1, T0, "u", 200, list_page(ROWS))], "snapshot_id long, fetched_at timestamp, url string, status int, html string"),
        search_pages=(
            [(i, 1, T0 + timedelta(seconds=s), title, "u", 200, html) for i, title, s, html in pages],
            "page_id long, snapshot_id long, fetched_at timestamp, title string, url string, status int, html string",
        ),
    )


def rows(df, *columns):
    return sorted(tuple(round(v, 12) if isinstance(v, float) else v for v in r) for r in df.select(*columns).collect())


def close(*expected):
    return sorted(tuple(round(v, 12) if isinstance(v, float) else v for v in r) for r in expected)


def test_posts(spark, tables):
    assert rows(co.preprocess_posts(spark, tables), "page_id", "post_pos", "words") == [
        (1, 0, "sad"), (3, 0, "good"), (3, 1, "bad fine"), (3, 2, ""), (4, 0, "bad"),
    ]
    assert rows(co.score_posts(spark, tables), "page_id", "post_pos", "score") == close(
        (1, 0, 1 / 3), (3, 0, 3 / 4), (3, 1, 2 / 5), (3, 2, 1 / 2), (4, 0, 1 / 4)
    )


def test_sentences(spark, tables):
    assert rows(co.sentence_scores(spark, tables), "page_id", "post_pos", "sentence_pos", "score") == close(
        (1, 0, 0, 1 / 3), (3, 0, 0, 3 / 4), (3, 1, 0, 1 / 4), (3, 1, 1, 2 / 3), (4, 0, 0, 1 / 4)
    )
    assert rows(co.sentence_mean_score(spark, tables), "page_id", "post_pos", "n_sentences", "score") == close(
        (1, 0, 1, 1 / 3), (3, 0, 1, 3 / 4), (3, 1, 2, 11 / 24), (3, 2, 0, 1 / 2), (4, 0, 1, 1 / 4)
    )


def test_topics(spark, tables):
    """The first page of A fails, so its second one counts, for both of its ranks; Quiet has no posts."""
    mean = (3 / 4 + 2 / 5 + 1 / 2) / 3
    assert rows(co.topic_mean_score(spark, tables), "rank", "title", "n_posts", "mean_score") == close(
        (1, "P", 1, 1 / 3), (2, "A", 3, mean), (3, "A", 3, mean)
    )
    assert rows(co.topic_report(spark, tables), "row_pos", "title", "n_posts", "mean_score") == close((1, "A", 3, mean), (3, "A", 3, mean))
    events = co.pages_to_score_events(spark, tables)
    posts = [(0, 3 / 4), (1, 2 / 5), (2, 1 / 2)]
    assert rows(events, "rank", "title", "post_pos", "sentiment_score") == close(
        (1, "P", 0, 1 / 3), *((rank, "A", *post) for rank in (2, 3) for post in posts)
    )


def test_changed_page_layout(spark, tables, tmp_path):
    folder = str(tmp_path / "renamed")
    # The same pages with made-up new names in their markup.
    new = PageLayout(list_root="hot", feed_path=("main", "feed"), post="item", post_action="post",
                     post_path=("box", "words"), text="line", short_type="brief")
    names = {"pl_top_realtimehot": "hot", "<div class='m-main'><div class='m-wrap'><div class='m-con-l'>": "<div class='main'><div class='feed'><div>",
             "card-wrap": "item", "feed_list_item": "post", "class='card'": "class='box'", "class='content'": "class='words'",
             "class='txt'": "class='line'", "feed_list_content": "brief"}
    for name in ("corpus_lines", "stopwords", "list_pages", "search_pages"):
        table = spark.read.parquet(f"{tables}/{name}.parquet")
        if "html" in table.columns:
            for old, changed in names.items():
                table = table.withColumn("html", F.replace("html", F.lit(old), F.lit(changed)))
        table.write.parquet(f"{folder}/{name}.parquet")
    columns = ["rank", "title", "post_pos", "sentiment_score"]
    published = rows(co.pages_to_score_events(spark, folder, layout=new), *columns)
    assert published == rows(co.pages_to_score_events(spark, tables), *columns) and len(published) > 0
    reported = rows(co.topic_report(spark, folder, layout=new), "title", "mean_score")
    assert reported == rows(co.topic_report(spark, tables), "title", "mean_score")
    assert co.extract_posts(spark, folder).count() == 0
