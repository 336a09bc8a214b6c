import gc
import os
from datetime import datetime

import pytest

from topicpulse.plans import collection as co
from topicpulse.session import ensure_partitions
from topicpulse.sources import pages
from topicpulse.sources.html_tree import parse_html
from topicpulse.sources.pages import feed_posts, trending_rows

LIST_PAGE = """<div id="pl_top_realtimehot"><table><tbody>
<tr><td></td><td><a href="/p">P</a><span>999</span></td></tr>
<tr><td></td><td><a href="/a">A</a><span>500</span></td></tr>
<tr><td></td><td><a href="/x">X</a></td></tr>
<tr><td></td><td><a href="/y">Y</a><span></span></td></tr>
<tr><td></td><td><a href="/b">B</a><span>剧集 300</span></td></tr>
</tbody></table></div>"""

SEARCH_PAGE = """<html><body><div class="m-main"><div class="m-wrap"><div class="m-con-l">
<div class="card-wrap" action-type="feed_list_item">
  <div class="card"><div class="card-feed"><div class="content">
    <p class="txt" node-type="feed_list_content"> <a>#A#</a> x &amp; y </p>
  </div></div></div></div>
<div class="card-wrap">not a post</div>
<div class="card-wrap" action-type="feed_list_item">
  <div class="card"><div class="card-feed"><div class="content">
    <p class="txt" node-type="feed_list_content">short</p>
    <p class="txt" node-type="feed_list_content_full">long<br>text</p>
  </div></div></div></div>
</div></div></div></body></html>"""


def test_list_page_rows():
    rows = trending_rows(LIST_PAGE)
    assert [r[0] for r in rows] == ["P", "A", "X", "Y", "B"]
    assert [r[1] for r in rows] == ["999", "500", None, None, "剧集 300"]
    assert rows[0][2] == "/p"


def test_list_page_unclosed_and_upper_case_cells():
    html = ('<div id="pl_top_realtimehot"><table><tbody><tr><TD>1<TD><a href="/q">Q &amp; R</a>'
            '<span> </span><tr><td>2</td><td><a>\nS\n</a><span>7</span></tbody></table></div>')
    assert trending_rows(html) == [("Q & R", " ", "/q"), ("\nS\n", "7", None)]


def test_list_page_without_table():
    assert trending_rows("<html><body><h1>Service Unavailable</h1></body></html>") == []


def test_search_page_posts():
    assert feed_posts(SEARCH_PAGE) == (None, [(" #A# x & y ", None), ("short", "longtext")])


def test_search_page_rejects():
    assert feed_posts("<html><body><div class='m-main'></div></body></html>")[0] == "no_container"
    bad = SEARCH_PAGE.replace('<p class="txt" node-type="feed_list_content">short</p>', "")
    assert feed_posts(bad)[0] == "bad_card"
    empty = '<html><body><div class="m-main"><div class="m-wrap"><div class="m-con-l"><p>none</p></div></div></div></body></html>'
    assert feed_posts(empty) == (None, [])


def test_script_text_does_not_close_paragraph():
    html = SEARCH_PAGE.replace("short</p>", "sh<script>var s='</p>';</script>ort</p>")
    assert feed_posts(html)[1][1][0] == "shvar s='</p>';ort"


@pytest.fixture()
def page_tables(table_dir):
    t = datetime(2026, 3, 1, 8, 0, 0)
    lists = [(1, t, "u", 200, LIST_PAGE), (1, t, "u", 200, LIST_PAGE), (2, t, "u", None, None)]
    searches = [
        (10, 1, t.replace(minute=5), "P", "s", 200, SEARCH_PAGE),
        (11, 1, t.replace(minute=1), "A", "s", 200, SEARCH_PAGE),
        (12, 1, t.replace(minute=9), "A", "s", 200, SEARCH_PAGE.replace("short", "later")),
        (13, 1, t.replace(minute=0), "B", "s", 200, "<html><body>login</body></html>"),
        (14, 1, t.replace(minute=2), "X", "s", 200, SEARCH_PAGE),
    ]
    return table_dir(
        list_pages=(lists, "snapshot_id long, fetched_at timestamp, url string, status int, html string"),
        search_pages=(searches, "page_id long, snapshot_id long, fetched_at timestamp, title string, "
                                "url string, status int, html string"),
    )


def test_topic_jobs(spark, page_tables):
    d = page_tables
    assert co.extract_trending(spark, d).count() == 5
    assert {(r.title, r.rank) for r in co.rank_kept_topics(spark, d).collect()} == {("P", 1), ("A", 2), ("B", 3)}
    assert {(r.title, r.num) for r in co.rank_by_position(spark, d).collect()} == {("A", 1), ("B", 4)}
    pairs = co.topic_posts(spark, d).collect()
    # P and A have pages; A takes its earliest page; B's page fails; X is an advert.
    assert sorted((r.title, r.page_id, r.post_pos, r.text) for r in pairs) == [
        ("A", 11, 0, "#A# x & y"), ("A", 11, 1, "longtext"), ("P", 10, 0, "#A# x & y"), ("P", 10, 1, "longtext"),
    ]
    rejects = {(r.source, r.id): r.reason for r in co.page_rejects(spark, d).collect()}
    assert rejects == {("list", 2): "missing", ("search", 13): "no_container"}
    urls = {r.title: r.search_url for r in co.trending_topics(spark, d).collect()}
    assert urls["P"] == "https://search.example/posts?q=%23P%23&Refer=top"


def test_self_closing_slash_does_not_close_div():
    html = SEARCH_PAGE.replace('<div class="m-con-l">', '<div class="m-con-l"><div class="x"/>')
    assert feed_posts(html) == (None, [(" #A# x & y ", None), ("short", "longtext")])


def test_output_chunks_do_not_change_rows(spark, data_root, monkeypatch):
    d = os.path.join(data_root, "sf0.01")
    whole = sorted(tuple(r) for r in co.extract_posts(spark, d).collect())
    trending = sorted(tuple(r) for r in co.extract_trending(spark, d).collect())
    monkeypatch.setattr(pages, "PAGES_PER_OUTPUT", 3)
    assert sorted(tuple(r) for r in co.extract_posts(spark, d).collect()) == whole
    assert sorted(tuple(r) for r in co.extract_trending(spark, d).collect()) == trending


def test_text_handed_over_in_pieces_is_one_node():
    html = '<table><tr><td><a>AT&amp;T <3 you</a></td><td><a>one<!-- x -->two</a></td></tr></table>'
    links = [el for el in parse_html(html).descendants() if el.tag == "a"]
    assert [el.children for el in links] == [["AT&T <3 you"], ["one", "two"]]


def test_the_tree_of_a_page_is_freed_when_its_rows_are_found():
    gc.collect()
    gc.disable()
    try:
        assert len(trending_rows(LIST_PAGE)) == 5 and len(feed_posts(SEARCH_PAGE)[1]) == 2
        assert len(pages.loose_rows("search", SEARCH_PAGE)) == 2
        assert gc.collect() == 0
    finally:
        gc.enable()


def test_workers_get_few_pages_at_a_time(spark, page_tables):
    for job in (co.extract_posts, co.extract_trending, co.page_rejects):
        plan = job(spark, page_tables)._jdf.queryExecution().toString()
        assert "BatchEvalPython" in plan and "MapInPandas" not in plan


def test_rows_of_one_row_group_are_spread_over_tasks(spark, tmp_path):
    path = str(tmp_path / "ids")
    spark.range(10_000).coalesce(1).write.parquet(path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    spark.conf.set("spark.sql.files.openCostInBytes", "1k")
    try:
        ids = spark.read.parquet(path)
        assert ids.rdd.getNumPartitions() >= 4
        tasks = ensure_partitions(ids, "id", 4).rdd.glom().map(len).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert sum(tasks) == 10_000 and max(tasks) < 5_000
