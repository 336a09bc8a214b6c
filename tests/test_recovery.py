"""Rejected pages read again with loose selectors. All markup is made up."""

from topicpulse.plans import collection

LISTS = "snapshot_id long, fetched_at timestamp, url string, status int, html string"
SEARCHES = "page_id long, snapshot_id long, fetched_at timestamp, title string, url string, status int, html string"

MOVED_LIST = """<div id="pl_top_hotlist"><section><table><tr><th>rank</th><th>topic</th></tr>
<tr><td>1<td><a href="/a"> 甲 </a><span>12</span><tr><td>2<td><a></a><tr><td>only one</td></tr></table></section></div>
<table><tr><td>3<td><a>outside</a></table>"""
USUAL_LIST = '<div id="pl_top_realtimehot"><table><tbody><tr><td>1<td><a>usual</a><span>1</span></table></div><div id="pl_top_hotlist"><tr><td>1<td><a>no</a></div>'


def post(body, kind="feed_list_content", action="feed_list_item"):
    return f'<div class="card-wrap big" action-type="{action}"><article>{"".join(f"<p class=txt node-type={k}>{t}</p>" for k, t in ((kind, body),))}</article></div>'


def test_content_of_another_layout_is_found(spark, table_dir):
    both = '<div class="card-wrap" action-type="feed_list_item"><p class=txt node-type=feed_list_content>short<p class=txt node-type=feed_list_content_full>　 full <b>text</b> </div>'
    moved = f'<main><div class="m-con-l"><div class="m-con-l">{post(" one ")}{both}{post("", "other")}{post("advert", action="x")}</div></div>{post("outside")}</main>'
    inner = '<div class="card-wrap" action-type="feed_list_item">no text</div>'
    bad_card = f'<div class="m-main"><div class="m-wrap"><div class="m-con-l">{inner}{post("two", "feed_list_content_full")}</div></div></div>'
    empty = '<div class="m-main"><div class="m-wrap"><div class="m-con-l">nothing found</div></div></div>'
    lists = [(1, None, "u", 200, MOVED_LIST), (1, None, "u", 200, MOVED_LIST), (2, None, "u", 200, USUAL_LIST), (3, None, "u", None, None), (4, None, "u", 500, "")]
    searches = [(i, 1, None, "t", "u", 200, html) for i, html in enumerate([moved, bad_card, empty, None, "<p>login</p>"], 1)]
    folder = table_dir(list_pages=(lists, LISTS), search_pages=(searches, SEARCHES))
    rows = collection.recover_rejected_pages(spark, folder).collect()
    assert sorted((tuple(r) for r in rows), key=str) == [
        ("list", 1, 0, " 甲 ", "12"), ("list", 1, 1, None, None),
        ("search", 1, 0, "one", None), ("search", 1, 1, "full text", None), ("search", 2, 0, "two", None),
    ]


def test_rejected_pages_of_the_tables(spark, data_root):
    rows = collection.recover_rejected_pages(spark, f"{data_root}/sf0.1").collect()
    rejects = {(r.source, r.id) for r in collection.page_rejects(spark, f"{data_root}/sf0.1").collect() if r.reason != "missing"}
    assert rows and {(r.source, r.id) for r in rows} <= rejects
