"""Hard negatives: rows of other labels that score almost as high as an anchor's positives.

Scores are inner products, found by a vertical scan. A shard keeps its vectors
by dimension. For each anchor, dimensions are read in the order of the anchor's
own magnitudes, a few at a time. The least and the greatest value of each
unread dimension bound what it can still add, so every candidate's score lies
between two bounds; candidates that can't reach the answer any more leave the
scan. After the last dimension the remaining scores are exact.

The first scan finds each anchor's best rows of its own label. Their scores set
the windows in which the second scan looks for rows of other labels.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicpulse.llm.columns import filled_up
from topicpulse.session import materialize

#: Most components of a shard's vectors, and of the anchors that meet them at once.
SHARD_VALUES = 8_000_000

#: Dimensions read between two looks at the bounds.
STEP = 8

#: Components are integers of at most this size, so that scores fit a long.
LARGEST = 1 << 28

FOUND = "anchor_id long, aim long, id long, score long"


class Shard:
    """Integer vectors by dimension, with the value range of each."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.columns = ids, np.ascontiguousarray(vectors.T)
        self.low, self.high = self.columns.min(1), self.columns.max(1)
        self.members = {label: np.flatnonzero(labels == label) for label in set(labels)}

    def scan(self, anchor: np.ndarray, alive: np.ndarray, keep: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The rows left of ``alive``, with their scores; ``keep`` tells from both bounds which rows stay."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.stack([anchor * self.low, anchor * self.high])[:, order]
        least, most = (np.append(np.cumsum(e[::-1])[::-1], 0) for e in (ends.min(0), ends.max(0)))
        score = np.zeros(len(alive), np.int64)
        for start in range(0, len(order), STEP):
            for d in order[start : start + STEP]:
                score += anchor[d] * self.columns[d][alive]
            end = min(start + STEP, len(order))
            stay = keep(score + least[end], score + most[end])
            alive, score = alive[stay], score[stay]
        return alive, score

    def best(self, key: int, label: str, anchor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows of the anchor's label but itself."""

        def keep(low: np.ndarray, high: np.ndarray) -> np.ndarray:
            return high >= np.partition(low, -k)[-k] if len(low) > k else np.ones(len(low), bool)

        same = self.members.get(label, np.zeros(0, np.int64))
        return self._first(*self.scan(anchor, same[self.ids[same] != key], keep), k)

    def inside(self, label: str, anchor: np.ndarray, windows: list[tuple[int, int]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores, ids and scores of the ``k`` best rows of other labels in it."""

        def keep(low: np.ndarray, high: np.ndarray) -> np.ndarray:
            stay = np.zeros(len(low), bool)
            for bottom, top in windows:
                sure = low[(low >= bottom) & (high <= top)]
                enough = np.partition(sure, -k)[-k] if len(sure) > k else bottom
                stay |= (high >= enough) & (low <= top)
            return stay

        others = [rows for name, rows in self.members.items() if name != label]
        alive, score = self.scan(anchor, np.concatenate([np.zeros(0, np.int64), *others]), keep)
        within = [(score >= bottom) & (score <= top) for bottom, top in windows]
        return [self._first(alive[w], score[w], k) for w in within]

    def _first(self, rows: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        order = np.lexsort((self.ids[rows], -score))[:k]
        return self.ids[rows[order]], score[order]


def _meet(stored: DataFrame, asking: DataFrame, search: Callable[[Shard, int, str, np.ndarray, list[int]], list[tuple]], grid: tuple[int, int, int]) -> DataFrame:
    """Let every anchor search every shard. Anchors come in blocks, so that neither side outgrows a task."""
    shards, blocks, width = grid
    place = F.xxhash64("id")
    all_shards, all_blocks = (F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")) for n in (shards, blocks))
    stored = stored.select("id", "label", "v", F.lit(None).cast("array<bigint>").alias("aims"), F.pmod(place, F.lit(shards)).alias("shard"), F.explode(all_blocks).alias("block"))
    asking = asking.select("id", "label", "v", "aims", F.explode(all_shards).alias("shard"), F.pmod(place, F.lit(blocks)).alias("block"))

    def run(group: pa.Table) -> pa.Table:
        asks = np.array(group["aims"].is_valid())
        found = []
        if not asks.all() and asks.any():
            ids, labels, vectors = group["id"].to_numpy(), np.array(group["label"].to_pylist(), object), filled_up(group["v"], width, np.int64)
            shard = Shard(ids[~asks], labels[~asks], vectors[~asks])
            for i in np.flatnonzero(asks):
                for aim, keys, scores in search(shard, int(ids[i]), labels[i], vectors[i], group["aims"][int(i)].as_py()):
                    found += [(ids[i], aim, key, score) for key, score in zip(keys, scores)]
        columns = list(zip(*found)) or [()] * 4
        return pa.table({name: pa.array(column, pa.int64()) for name, column in zip(("anchor_id", "aim", "id", "score"), columns)})

    return stored.unionByName(asking).groupBy("shard", "block").applyInArrow(run, FOUND)


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "aim").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256,
         key: str = "vec_id", label: str = "label", vector: str = "embedding", shard_values: int = SHARD_VALUES) -> DataFrame:
    """Hard negatives of every row where ``is_anchor`` holds, for each of its ``positives`` best rows of equal label.

    Components become ``floor(scale * x)`` and scores are their inner products;
    ties go to the smaller key. A negative is one of the ``negatives`` best rows of
    another label that score no higher than the positive, and at least ``percent``
    per cent of it; below a positive score of 0 there are none. Returns
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Rows with a null key, label or vector take no part, nor do those with a null,
    non-finite or huge component (from 2 ** 28 on, scaled). Shorter vectors count
    as if filled up with zeros. Of several rows with one key, the one with the
    smallest label and vector counts.
    """
    scaled = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale))
    fine = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < LARGEST))
    rows = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull()).where(fine)
    rows = rows.select(F.col(key).cast("long").alias("id"), F.col(label).cast("string").alias("label"), scaled.cast("array<int>").alias("v"), F.coalesce(is_anchor, F.lit(False)).alias("asks"))
    rows = materialize(rows.groupBy("id").agg(F.min(F.struct("label", "v", "asks")).alias("row")).select("id", "row.*"), "vectors")
    total, asked, width = rows.agg(F.count("*"), F.count_if("asks"), F.max(F.size("v"))).first()
    width = max(width or 0, 1)
    fits = max(1, shard_values // width)
    # As many shards as there are cores, unless they would be tiny, and at least as many as memory asks for.
    spread = min(vectors.sparkSession.sparkContext.defaultParallelism, -(-total // 4096))
    grid = max(1, spread, -(-total // fits)), max(1, -(-asked // fits)), width

    anchors = rows.where("asks").select("id", "label", "v")
    near = _meet(rows, anchors.withColumn("aims", F.array().cast("array<bigint>")), lambda shard, i, name, v, _: [(0, *shard.best(i, name, v, positives))], grid)
    near = materialize(_top(near, positives).select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    def inside(shard: Shard, i: int, name: str, v: np.ndarray, aims: list[int]) -> list[tuple]:
        return [(aim, *found) for aim, found in zip(aims, shard.inside(name, v, [(-(-percent * aim // 100), aim) for aim in aims], negatives))]

    aims = near.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("positive_score").alias("aims"))
    hard = _top(_meet(rows, anchors.join(aims, "id"), inside, grid), negatives)
    hard = hard.select("anchor_id", F.col("aim").alias("positive_score"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    return near.join(hard, ["anchor_id", "positive_score"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
