import math

import pytest
from pyspark.sql import functions as F

from topicpulse.llm import mixing

SCHEMA = "doc_id long, source string, text string, block string, taken string"


def water_level(sizes, weights, repeats):
    """Share all words by weight, cap the sources that get too much, and share again until none is above."""
    open_, target = {s for s in sizes if weights[s] > 0 and sizes[s]}, dict.fromkeys(sizes, 0.0)
    left = float(sum(sizes.values()))
    while open_:
        each = left / sum(weights[s] for s in open_)
        above = {s for s in open_ if each * weights[s] > repeats * sizes[s]}
        for s in above or open_:
            target[s] = repeats * sizes[s] if above else each * weights[s]
        left -= sum(target[s] for s in above)
        open_ = open_ - above if above else set()
    return target


def texts():
    rows = [(i, "abc"[i % 3] if i % 10 else None, " ".join(["w"] * (i % 23)), "x", "y") for i in range(600)]
    rows += [(1000, "long", "word\n" * 50_000, "x", "y"), (1001, "tiny", "one  two", "x", "y"), (1002, "empty", None, "x", "y"), (1003, "a", "", "x", "y")]
    return rows + [(7, "b", "the same key again", "x", "y")]


@pytest.mark.parametrize("blocks", [{}, {"block_words": 100, "shard_blocks": 5}])
def test_sources_reach_their_targets(spark, blocks):
    docs = spark.createDataFrame(texts(), SCHEMA)
    weights = mixing.cycled_weights(docs, [1, 2, 3])
    assert {r.source: r.weight for r in weights.collect()} == {"a": 1, "b": 2, "c": 3, "empty": 1, "long": 2, "tiny": 3, None: 1}
    rows = mixing.allot(docs, weights, **blocks).collect()
    assert len(rows) == len(texts()) and rows[0].block == "x"
    sizes = {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        assert r.size == len((r.text or "").split()) and r.taken == sum(d.words for d in r.draws) <= 3 * r.size
    expected = water_level(sizes, {r.source: r.weight for r in weights.collect()}, 3)
    for source, target in expected.items():
        of = [r for r in rows if r.source == source]
        assert math.isclose(of[0].target, target, abs_tol=1e-6) and of[0].source_size == sizes[source]
        assert abs(sum(r.taken for r in of) - target) <= 2
    again = mixing.allot(docs.repartition(5), weights, **blocks).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))


def test_mixed_documents_are_shuffled_and_cut(spark):
    docs = spark.createDataFrame([(i, "ab"[i % 2], f"{i}\t b  c d", "", "") for i in range(200)], SCHEMA)
    weights = spark.createDataFrame([("a", 1.0), ("b", 0.0)], "source string, weight double")
    rows = mixing.mix(docs, weights, block_words=40, shard_blocks=4, max_repeats=1.505).collect()
    assert {r.source for r in rows} == {"a"} and sum(r.words for r in rows) == 602
    assert all(len(r.text.split()) == r.words and r.text.startswith(f"{r.doc_id}\t") for r in rows)
    for shard in {r.shard for r in rows}:
        places = sorted((r.position, r.doc_id) for r in rows if r.shard == shard)
        assert [p for p, _ in places] == list(range(len(places))) and [d for _, d in places] != sorted(d for _, d in places)


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert mixing.allot(docs, mixing.cycled_weights(docs, [1])).count() == 0


def test_blocks_are_dealt_as_if_shuffled(spark):
    quotas = spark.createDataFrame([([1000, 50, 0, 301],)], "quotas array<bigint>")
    shards = mixing.shard_quotas(quotas, 13).collect()
    assert sorted(r.shard for r in shards) == list(range(13))
    assert [sum(c) for c in zip(*[r.quotas for r in shards])] == [1000, 50, 0, 301]
    assert {sum(r.quotas) for r in shards} == {103, 104}
    chance = (F.col("id") + 0.5) / 5000
    drawn = spark.range(5000).select(mixing.hypergeometric(F.lit(30).cast("long"), F.lit(50).cast("long"), F.lit(20).cast("long"), chance).alias("x"))
    for x, n in drawn.groupBy("x").count().collect():
        assert abs(n - 5000 * math.comb(30, x) * math.comb(50, 20 - x) / math.comb(80, 20)) <= 1
