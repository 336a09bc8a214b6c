"""Extraction of trending rows and feed posts from stored HTML pages.

Spark's ``xpath`` needs well-formed XML, which these pages are not, so each
page is parsed by a Python function with :mod:`topicpulse.sources.html_tree`.
Pages are large, so workers get them a hundred at a time and not in Arrow
batches, which hold thousands: a worker's memory doesn't grow with the table.
Pages are spread over tasks by hashing their unique id first (see
:func:`topicpulse.session.ensure_partitions`).

Both extractors emit one table that carries either content rows or, for a
page that yields nothing usable, a single row with a ``reason``. A page that
parses but has no list rows (``no_rows``) or no feed post is also marked, so
callers can tell "failed" from "empty" without parsing twice.
"""

from __future__ import annotations

import gc
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicpulse.functions.text import strip_unicode
from topicpulse.sources import html_tree
from topicpulse.sources.html_tree import Element, first, parse_html

@dataclass(frozen=True)
class PageLayout:
    """Where the pages hold their content; change it when the site changes its markup.

    ``list_root`` is the id of the element around the trending table.
    Posts lie in nested ``div`` elements with the classes of ``feed_path``;
    each is a ``div`` with the class ``post`` and the action type
    ``post_action``, and its text lies below the classes of ``post_path``,
    in paragraphs of the class ``text`` with the given node types.
    """

    list_root: str = "pl_top_realtimehot"
    feed_path: tuple[str, ...] = ("m-main", "m-wrap", "m-con-l")
    post: str = "card-wrap"
    post_action: str = "feed_list_item"
    post_path: tuple[str, ...] = ("card", "card-feed", "content")
    text: str = "txt"
    short_type: str = "feed_list_content"
    full_type: str = "feed_list_content_full"


DEFAULT_LAYOUT = PageLayout()

# Pages whose rows a worker puts out before it looks for objects that refer to each other; element trees are freed page by page.
PAGES_PER_OUTPUT = 500

TRENDING_ROWS = "row_pos int, title string, hot_score string, href string, reason string"
POST_ROWS = "post_pos int, short_text string, full_text string, reason string"


def trending_rows(html: str, layout: PageLayout = DEFAULT_LAYOUT) -> list[tuple[str | None, str | None, str | None]]:
    """(title, hot_score, href) for each list row of a trending-list page, in document order.

    Rows are ``tr`` children of a ``tbody`` child of a ``table`` child of the
    element with the layout's root id. In the second ``td`` of a row,
    the title is the first direct text node of an ``a`` child and the heat
    the first direct text node of a ``span`` child; neither is trimmed.
    """
    root = parse_html(html)
    rows = []
    for tr in root.descendants():
        tbody = tr.parent
        if tr.tag != "tr" or tbody is None or tbody.tag != "tbody":
            continue
        table = tbody.parent
        if table is None or table.tag != "table" or table.parent is None:
            continue
        if table.parent.attrs.get("id") != layout.list_root:
            continue
        cells = _cells(tr)
        rows.append(_entry(cells[1]) if len(cells) >= 2 else (None, None, None))
    return rows


def _cells(tr: Element) -> list[Element]:
    return [c for c in tr.elements() if c.tag == "td"]


def _entry(cell: Element) -> tuple[str | None, str | None, str | None]:
    """(title, hot_score, href) of a list row's second cell."""
    links = [c for c in cell.elements() if c.tag == "a"]
    title = href = hot = None
    for a in links:
        title = a.first_text()
        if title is not None:
            href = a.attrs.get("href")
            break
    if title is None and links:
        href = links[0].attrs.get("href")
    for span in (c for c in cell.elements() if c.tag == "span"):
        hot = span.first_text()
        if hot is not None:
            break
    return title, hot, href


def _feed_container(root: Element, path: tuple[str, ...]) -> Element | None:
    # A page without a <body> tag has an implied body holding its content.
    body = first(root.descendants(), "body") or root
    node = body
    for cls in path:
        if node is None:
            return None
        node = first(node.descendants(), "div", cls)
    return node


def feed_posts(html: str, layout: PageLayout = DEFAULT_LAYOUT) -> tuple[str | None, list[tuple[str, str | None]]]:
    """(reason, [(short_text, full_text), ...]) of a search page.

    reason is ``no_container`` when an element of the feed's path is
    missing and ``bad_card`` when a feed post lacks its card, feed, content
    or short paragraph; then no post is returned.
    """
    root = parse_html(html)
    container = _feed_container(root, layout.feed_path)
    if container is None:
        return "no_container", []
    posts = []
    for item in container.descendants():
        if item.tag != "div" or not item.has_class(layout.post):
            continue
        if item.attrs.get("action-type") != layout.post_action:
            continue
        node = item
        for cls in layout.post_path:
            node = first(node.descendants(), "div", cls) if node is not None else None
        short = first(node.descendants(), "p", layout.text, node_type=layout.short_type) if node else None
        if short is None:
            return "bad_card", []
        full = first(node.descendants(), "p", layout.text, node_type=layout.full_type)
        posts.append((short.text(), full.text() if full is not None else None))
    return None, posts


def _trending_or_reason(html: str | None, layout: PageLayout) -> list[tuple]:
    if html is None:
        return [(None, None, None, None, "missing")]
    rows = [(pos, title, hot, href, None) for pos, (title, hot, href) in enumerate(trending_rows(html, layout))]
    return rows or [(None, None, None, None, "no_rows")]


def _posts_or_reason(html: str | None, layout: PageLayout) -> list[tuple]:
    if html is None:
        return [(None, None, None, "missing")]
    reason, posts = feed_posts(html, layout)
    # A page with containers and no post is empty, not rejected.
    return [(pos, short, full, None) for pos, (short, full) in enumerate(posts)] or [(None, None, None, reason)]


def _rows_of_pages(parse: Callable[..., list[tuple]], schema: str, *cols: str) -> Column:
    """A generator of the rows that ``parse`` finds in each page, with the columns of ``schema``."""
    _ship_parsers()
    done = 0

    def rows(*page):
        nonlocal done
        done += 1
        if done % PAGES_PER_OUTPUT == 0:
            gc.collect()
        return parse(*page)

    return F.inline_outer(F.udf(rows, f"array<struct<{schema.replace(' ', ':').replace(',:', ',')}>>", useArrow=False)(*cols))


@dataclass(frozen=True)
class LooseLayout:
    """Selectors that find content at any depth, for pages of another layout.

    List rows are ``tr`` elements with two cells inside an element with the id
    ``list_root``. Posts are ``div`` elements with the class ``post`` and the
    action type ``post_action`` inside a ``div`` of the class ``feed``, with a
    paragraph of the class ``text`` and one of the two node types.
    """

    list_root: str = "pl_top_hotlist"
    feed: str = "m-con-l"
    post: str = "card-wrap"
    post_action: str = "feed_list_item"
    text: str = "txt"
    short_type: str = "feed_list_content"
    full_type: str = "feed_list_content_full"


def _within(root: Element, inside: Callable[[Element], bool]) -> Iterator[Element]:
    """Elements below one that ``inside`` holds for, each once, in document order."""
    covered = set()
    for node in root.descendants():
        if id(node.parent) in covered or (node.parent is not None and inside(node.parent)):
            covered.add(id(node))
            yield node


def loose_rows(source: str, html: str, layout: LooseLayout = LooseLayout()) -> list[tuple[str | None, str | None]]:
    """(text, heat) of each list row or post of a page, found by loose selectors."""
    root = parse_html(html)
    if source == "list":
        rows = (_cells(n) for n in _within(root, lambda n: n.attrs.get("id") == layout.list_root) if n.tag == "tr")
        return [_entry(cells[1])[:2] for cells in rows if len(cells) >= 2]
    posts = []
    for node in _within(root, lambda n: n.tag == "div" and n.has_class(layout.feed)):
        if node.tag == "div" and node.has_class(layout.post) and node.attrs.get("action-type") == layout.post_action:
            texts = (first(node.descendants(), "p", layout.text, node_type=kind) for kind in (layout.full_type, layout.short_type))
            found = next((p for p in texts if p is not None), None)
            if found is not None:
                posts.append((found.text(), None))
    return posts


def recover_rows(pages: DataFrame, layout: LooseLayout = LooseLayout()) -> DataFrame:
    """``source, id, pos, text, heat`` found by loose selectors in pages ``source, id, html``; ``pos`` counts from 0 per page."""
    def parse(source: str, html: str) -> list[tuple]:
        return [(i, *row) for i, row in enumerate(loose_rows(source, html, layout))]

    found = pages.select("source", "id", _rows_of_pages(parse, "pos int, text string, heat string", "source", "html")).where("pos is not null")
    return found.withColumn("text", F.when(F.col("source") == "list", F.col("text")).otherwise(strip_unicode(F.col("text"))))


def _ship_parsers() -> None:
    """Send the page parsers to Python workers by value.

    Workers then need only PySpark and the standard library, not an
    installed copy of this package.
    """
    for module in (html_tree, sys.modules[__name__]):
        cloudpickle.register_pickle_by_value(module)


def parse_list_pages(pages: DataFrame, layout: PageLayout = DEFAULT_LAYOUT) -> DataFrame:
    """List rows of every distinct snapshot, with a reason row for pages without rows.

    A snapshot stored more than once is parsed once: copies are identical
    rows, so a distinct over the page row removes them with a hash
    aggregate that combines copies map-side, before the shuffle.
    """
    distinct = pages.select("snapshot_id", "status", "html").distinct()
    rows = _rows_of_pages(lambda html: _trending_or_reason(html, layout), TRENDING_ROWS, "html")
    return distinct.select("snapshot_id", "status", rows).select("snapshot_id", "row_pos", "title", "hot_score", "href", "status", "reason")


def parse_search_pages(pages: DataFrame, layout: PageLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Feed posts of every search page, with a row per page that has no post (reason null if empty)."""
    rows = _rows_of_pages(lambda html: _posts_or_reason(html, layout), POST_ROWS, "html")
    return pages.select("page_id", "snapshot_id", "title", "fetched_at", "status", rows).select(
        "page_id", "snapshot_id", "title", "fetched_at", "post_pos", "short_text", "full_text", "status", "reason"
    )


def trending_from_parsed(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).drop("reason", "status")


def posts_from_parsed(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("post_pos").isNotNull()).drop("reason", "status")


def passing_pages(parsed: DataFrame, *more: str) -> DataFrame:
    """``page_id, snapshot_id, title, fetched_at`` (and ``more``) of the search pages that passed extraction.

    A passing page has exactly one row with post_pos 0 (its first post) or
    null (no post), so no de-duplication shuffle is needed.
    """
    one_row = F.col("post_pos").isNull() | (F.col("post_pos") == 0)
    return parsed.where(F.col("reason").isNull() & one_row).select(
        "page_id", "snapshot_id", "title", "fetched_at", *more
    )


def rejects_from_parsed(list_parsed: DataFrame | None, search_parsed: DataFrame | None) -> DataFrame:
    """``source, id, status, reason`` for every failing list snapshot and search page."""
    parts = []
    if list_parsed is not None:
        parts.append(list_parsed.where(F.col("reason").isNotNull()).select(
            F.lit("list").alias("source"), F.col("snapshot_id").alias("id"), "status", "reason"))
    if search_parsed is not None:
        parts.append(search_parsed.where(F.col("reason").isNotNull()).select(
            F.lit("search").alias("source"), F.col("page_id").alias("id"), "status", "reason"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
