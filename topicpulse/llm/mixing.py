"""Mixing sources to target weights, in SQL functions only.

Every source's documents stand in an order set by a hash of their key and are
cut into blocks of about equal size. A source gives as many whole passes over
its blocks as its target holds, and the first blocks of one more pass. All
these draws are dealt among output shards by a splitting tree: each node halves
its shards, and the number of blocks of each source that go left follows the
multivariate hypergeometric distribution, as if all blocks had been shuffled.
So every shard knows its exact quota of each source without a shuffle of the
documents over all shards; inside a shard, documents are shuffled locally.

What is gathered: one row for each source, and for each shard one number per
source, so there may be thousands of sources, not millions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicpulse.llm.columns import set_aside
from topicpulse.session import checked_broadcast, materialize

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def first_words(text: Column, count: Column) -> Column:
    """The text up to the end of its ``count``-th word, white space as it is."""
    pieces = F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    return F.array_join(F.slice(pieces, F.lit(1), count.cast("int")), "")


def _mark(source: str) -> Column:
    """A source as text that is never null."""
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))


def cycled_weights(docs: DataFrame, weights: Sequence[float], source: str = "source") -> DataFrame:
    """``source, weight``: the sources in code point order, null last, get the weights in turn."""
    order = F.row_number().over(Window.orderBy(F.col(source).asc_nulls_last())) - 1
    return docs.select(source).distinct().select(source, F.get(F.array(*map(F.lit, weights)), order % len(weights)).alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, max_repeats: float, source: str = "source") -> DataFrame:
    """``mark, source_size, target`` from the sources' sizes (``mark, source_size``) and weights.

    The sources share the sum of all sizes by weight. None gets more than
    ``max_repeats`` times its size; what is over is shared again by the others.
    A source without a positive weight gets nothing.
    """
    weight = F.when(F.col("weight") > 0, F.col("weight").cast("double")).otherwise(0.0)
    known = sizes.join(weights.select(_mark(source).alias("mark"), weight.alias("weight")).dropDuplicates(["mark"]), "mark", "left").fillna(0.0, ["weight"])
    cap = F.col("source_size") * F.lit(float(max_repeats))
    # In this order, sources that reach their cap come first. What is left after
    # those before a source, per weight left, rises up to the first one below its cap.
    order = Window.orderBy(F.when(F.col("weight") > 0, cap / F.col("weight")).asc_nulls_last(), "mark")
    before = F.sum(F.when(F.col("weight") > 0, cap)).over(order.rowsBetween(Window.unboundedPreceding, -1))
    weight_left = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy())
    share = F.when(F.col("weight") > 0, (total - F.coalesce(before, F.lit(0.0))) / weight_left)
    levels = known.withColumn("share", share).withColumn("share", F.max("share").over(Window.partitionBy()))
    return levels.select("mark", "source_size", F.coalesce(F.least(cap, F.col("share") * F.col("weight")), F.lit(0.0)).alias("target"))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body names it."""
    return F.transform(F.array(value), body)[0]


def hypergeometric(wanted: Column, others: Column, drawn: Column, chance: Column) -> Column:
    """How many of ``drawn`` things are among the ``wanted`` ones, at the quantile ``chance`` (0 to 1).

    Chances are summed from the low end up. Counts further from the mean than
    12 standard deviations and 20 are left out; they are rarer than a double can tell.
    """
    total = wanted + others
    mean = drawn * wanted / F.greatest(total, F.lit(1))
    spread = F.sqrt(mean * others / F.greatest(total, F.lit(1))) * 12 + 20
    low = F.greatest(F.lit(0).cast("long"), drawn - others, F.floor(mean - spread).cast("long"))
    high = F.least(wanted, drawn, F.ceil(mean + spread).cast("long"))

    def following(chance_of: Column, x: Column) -> Column:
        ratio = (wanted - x).cast("double") * (drawn - x) / ((x + 1).cast("double") * (others - drawn + x + 1))
        return chance_of * ratio

    def within(counts: Column) -> Column:
        start = F.struct(F.lit(1.0).alias("now"), F.lit(0.0).alias("sum"))
        whole = F.aggregate(counts, start, lambda s, x: F.struct(following(s["now"], x).alias("now"), (s["sum"] + s["now"]).alias("sum")), lambda s: s["sum"])
        start = F.struct(F.lit(1.0).alias("now"), (whole * chance).alias("left"), F.lit(0).cast("long").alias("passed"))

        def step(s: Column, x: Column) -> Column:
            left = s["left"] - s["now"]
            return F.struct(following(s["now"], x).alias("now"), left.alias("left"), (s["passed"] + F.when(left >= 0, 1).otherwise(0)).alias("passed"))

        return F.least(counts[0] + F.aggregate(counts, start, step, lambda s: s["passed"]), F.element_at(counts, -1))

    return _let(F.sequence(low, high), within)


def split_quotas(quotas: Column, room: Column, seed: Column) -> Column:
    """The part of each quota that falls to one side with ``room`` for so many blocks in all."""
    start = F.struct(
        F.aggregate(quotas, F.lit(0).cast("long"), lambda s, n: s + n).alias("total"), room.cast("long").alias("room"), F.array().cast("array<bigint>").alias("taken")
    )

    def step(s: Column, n: Column) -> Column:
        chance = F.pmod(F.xxhash64(seed, F.size(s["taken"])), F.lit(1 << 52)) / F.lit(float(1 << 52))
        return _let(
            hypergeometric(n, s["total"] - n, s["room"], chance),
            lambda x: F.struct((s["total"] - n).alias("total"), (s["room"] - x).alias("room"), F.array_append(s["taken"], x).alias("taken")),
        )

    return F.aggregate(quotas, start, step, lambda s: s["taken"])


def shard_quotas(quotas: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``shard, quotas``: one row with an array of block counts, dealt among ``shards`` shards of equal room.

    Each level of the tree is one step of the plan, so its depth is the
    logarithm of the number of shards.
    """
    total = F.aggregate("quotas", F.lit(0).cast("long"), lambda s, n: s + n)
    nodes = quotas.select("quotas", total.alias("all"), F.lit(0).cast("long").alias("first"), F.lit(shards).cast("long").alias("width"))
    for level in range((shards - 1).bit_length()):
        if level == 8:
            nodes = nodes.repartition("first")
        half = F.expr("width div 2")
        room = F.expr(f"(first + width div 2) * all div {shards} - first * all div {shards}")
        left = F.when(F.col("width") > 1, split_quotas(F.col("quotas"), room, F.xxhash64(F.lit(seed), F.col("first"), F.col("width")))).otherwise(F.col("quotas"))
        split = nodes.withColumn("left", left)
        here = F.struct(F.col("left").alias("quotas"), F.col("first").alias("first"), F.greatest(half, F.lit(1)).alias("width"))
        there = F.struct(F.zip_with("quotas", "left", lambda n, x: n - x).alias("quotas"), (F.col("first") + half).alias("first"), (F.col("width") - half).alias("width"))
        nodes = split.select("all", F.inline(F.when(F.col("width") > 1, F.array(here, there)).otherwise(F.array(here))))
    return nodes.select(F.col("first").alias("shard"), "quotas")


def allot(docs: DataFrame, weights: DataFrame, max_repeats: float = 3.0, block_words: int = 100_000, shard_blocks: int = 256,
          seed: int = 0, key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """Add what a mix by ``weights`` (``source, weight``) takes of each document.

    New columns: ``size`` and ``source_size`` in words, the source's ``target``,
    ``taken``, the words taken of the document with repeats, and ``draws``, an
    array of ``shard, pass, words``. A source's taken words add up to its
    rounded target; one document is cut for that. A null text is empty, and an
    empty one is never drawn. Null is a source like any other. Documents with
    equal keys stand at one place of the order; if it is cut there, each of
    them gives its part, rounded down. The same rows give the same mix.
    """
    place = F.xxhash64(F.lit(seed), F.col(key)).bitwiseAND(F.lit((1 << 63) - 1))
    block = F.expr("(shiftright(place, 31) * blocks) div 4294967296")
    measured = materialize(docs.select(_mark(source).alias("mark"), place.alias("place"), word_count(F.col(text)).alias("size")), "sizes")
    plan = source_targets(measured.groupBy("mark").agg(F.sum("size").alias("source_size")), weights, max_repeats, source)
    plan = plan.withColumn("quota", F.round("target").cast("long")).withColumn("blocks", F.expr(f"source_size div {block_words} + 1"))
    plan = materialize(
        plan.withColumn("passes", F.when(F.col("source_size") > 0, F.expr("quota div source_size")).otherwise(0))
        .withColumn("rest", F.col("quota") - F.col("passes") * F.col("source_size")), "source-plan"
    )

    # All draws of blocks: every pass, and in the last one the blocks that begin before the rest ends.
    placed = measured.where("size > 0").join(checked_broadcast(plan), "mark").withColumn("block", block)
    running = F.sum("words").over(Window.partitionBy("mark").orderBy("block"))
    filled = placed.groupBy("mark", "block", "passes", "rest").agg(F.sum("size").alias("words")).withColumn("before", running - F.col("words"))
    drawn = filled.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("passes"))).alias("pass")).where("pass < passes or before < rest")
    permuted = F.row_number().over(Window.partitionBy("mark").orderBy(F.xxhash64(F.lit(seed), "block", "pass"), "block", "pass")) - 1
    drawn = materialize(drawn.withColumn("number", permuted.cast("long")), "draws")

    shards = max(1, -(-drawn.count() // shard_blocks))
    counts = drawn.groupBy("mark").count().agg(F.sort_array(F.collect_list(F.struct("mark", F.col("count").alias("n")))).alias("sources"))
    quotas = shard_quotas(counts.select(F.col("sources.n").alias("quotas")), shards, seed)
    named = quotas.withColumn("marks", counts.select("sources.mark").scalar())
    dealt = named.select("shard", F.inline(F.arrays_zip(F.col("marks").alias("mark"), F.col("quotas").alias("n"))))
    upto = F.sum("n").over(Window.partitionBy("mark").orderBy("shard"))
    dealt = dealt.withColumn("upto", upto).where("n > 0").select("mark", "shard", F.explode(F.expr("sequence(upto - n, upto - 1)")).alias("number"))
    draws = drawn.join(dealt, ["mark", "number"]).groupBy("mark", "block").agg(F.sort_array(F.collect_list(F.struct("pass", "shard"))).alias("draws"))

    # Where the last pass ends inside a block: the place of the document that is cut, and its part.
    last = drawn.where("pass = passes and before + words > rest").select("mark", "block", "before", "rest")
    inside = placed.drop("rest").join(checked_broadcast(last), ["mark", "block"]).groupBy("mark", "place", "before", "rest").agg(F.sum("size").alias("here"))
    start = F.col("before") + F.sum("here").over(Window.partitionBy("mark").orderBy("place")) - F.col("here")
    cut = inside.withColumn("start", start).where("start < rest and start + here >= rest").select("mark", F.col("place").alias("cut"), F.least("here", F.expr("rest - start")).alias("part"), "here")

    aside, back = set_aside(docs, {"size", "source_size", "target", "taken", "draws"})
    result = docs.select(*aside, _mark(source).alias("mark"), place.alias("place"), word_count(F.col(text)).alias("size"))
    plan = checked_broadcast(materialize(plan.join(cut, "mark", "left"), "source-cuts"))
    result = result.join(plan, "mark").withColumn("block", block).join(draws, ["mark", "block"], "left")
    in_rest = F.when(F.col("cut").isNull() | (F.col("place") < F.col("cut")), F.col("size")).when(F.col("place") == F.col("cut"), F.expr("size * part div here")).otherwise(0)
    words = F.transform("draws", lambda d: F.struct(d["shard"].alias("shard"), d["pass"].alias("pass"), F.when(d["pass"] < F.col("passes"), F.col("size")).otherwise(in_rest).cast("long").alias("words")))
    result = result.withColumn("draws", F.coalesce(F.filter(words, lambda d: d["words"] > 0), F.array().cast("array<struct<shard:bigint,pass:bigint,words:bigint>>")))
    taken = F.aggregate("draws", F.lit(0).cast("long"), lambda s, d: s + d["words"])
    return result.select(*back, "size", "source_size", "target", taken.alias("taken"), "draws")


def mix(docs: DataFrame, weights: DataFrame, seed: int = 0, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The mixed documents: a row for each draw of :func:`allot`, with ``shard``, ``position`` in it and ``words``.

    A document that is cut keeps its first words. ``position`` numbers the rows of a shard from 0 in random order.
    """
    docs = docs.drop("shard", "position", "pass", "words")
    each = allot(docs, weights, seed=seed, key=key, text=text, **options).select("*", F.inline("draws")).drop("draws", "taken")
    shuffled = Window.partitionBy("shard").orderBy(F.xxhash64(F.lit(seed), F.col(key), "pass"), "pass", key)
    cut = F.when(F.col("words") < F.col("size"), first_words(F.col(text), F.col("words"))).otherwise(F.col(text))
    return each.withColumn("position", F.row_number().over(shuffled) - 1).withColumn(text, cut)
