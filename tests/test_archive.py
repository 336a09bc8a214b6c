"""The post archive against a plain version, and in several runs."""

from collections import defaultdict

import pytest

from topicpulse.plans import archive, collection
from topicpulse.session import load_table


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_archive_keeps_each_post_once(spark, data_root, tmp_path, folder):
    path, root = f"{data_root}/{folder}", str(tmp_path / "archive")
    pages = load_table(spark, path, "search_pages")
    fetched = {r.page_id: r.fetched_at for r in pages.select("page_id", "fetched_at").collect()}
    model = collection.trained_model(spark, path)
    scores = {(r.page_id, r.post_pos): r.score for r in collection.score_posts(spark, path, model).collect()}
    seen, score = defaultdict(set), {}
    for r in collection.post_texts(spark, path).collect():
        seen[r.title, r.text].add(r.page_id)
        score[r.title, r.text] = scores[r.page_id, r.post_pos]
    want = {k: (min(fetched[p] for p in ids), max(fetched[p] for p in ids), len(ids), pytest.approx(score[k])) for k, ids in seen.items()}

    # Later pages first, then all of them, and all once more.
    for part in (pages.where("page_id % 3 = 2"), pages, pages):
        archive.add_pages(part, root, model)
    # A run that broke off before its end.
    spark.read.parquet(f"{root}/posts").drop("run").write.parquet(f"{root}/posts/run=broken")
    rows = archive.read_archive(spark, root).collect()
    assert len(rows) == len(want) and {(r.title, r.text): tuple(r)[2:] for r in rows} == want
    rejected = {r.id for r in collection.page_rejects(spark, path).where("source = 'search' and reason != 'missing'").collect()}
    assert rejected <= {r.id for r in spark.read.parquet(f"{root}/rejects").collect()}


def test_missing_archive(spark, tmp_path):
    with pytest.raises(ValueError, match="no archive"):
        archive.read_archive(spark, str(tmp_path / "none"))
