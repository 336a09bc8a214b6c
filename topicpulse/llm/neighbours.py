"""Nearest neighbours by Euclidean distance with a vantage-point tree for each shard.

A node of the tree splits its vectors by their distance to one of them, the
vantage point. By the triangle inequality, a side can't hold anything nearer
than the gap between the query's own distance and that of the side. A side is
skipped if its gap, times the relaxation factor, is no smaller than the
distance of the k-th neighbour found so far. With a factor of one the search
is exact; larger factors skip more and may miss neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicpulse.llm.columns import filled_up

LEAF = 256

#: Gaps are differences of rounded distances; this keeps rounding from making one too large.
SLACK = 1 - 1e-9

#: Vectors in a shard, on average.
SHARD_VECTORS = 20_000


def usable(vector: Column) -> Column:
    """True for vectors with finite components only, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


class Tree:
    """Vectors in tree order; a node is a run of them with its vantage point first."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.order = np.argsort(ids, kind="stable")
        self.vectors = vectors
        self.nodes: dict[int, tuple] = {}
        waiting = [(1, 0, len(ids))]
        while waiting:
            node, start, end = waiting.pop()
            if end - start <= LEAF:
                self.nodes[node] = (start, end, None)
                continue
            run = self.order[start:end]
            apart = np.sqrt(((vectors[run] - vectors[run[0]]) ** 2).sum(1))
            sorted_ = np.argsort(apart, kind="stable")
            self.order[start:end], apart = run[sorted_], apart[sorted_]
            middle = (end - start) // 2
            self.nodes[node] = (start, end, (run[0], apart[0], apart[middle - 1], apart[middle], apart[-1]))
            waiting += [(2 * node, start, start + middle), (2 * node + 1, start + middle, end)]
        self.ids = ids[self.order]
        self.sorted = vectors[self.order]

    def nearest(self, query_ids: np.ndarray, queries: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` nearest of each query but itself; missing ones are at infinity."""
        found = np.full((len(queries), k), np.iinfo(np.int64).max)
        reach = np.full((len(queries), k), np.inf)

        def visit(node: int, who: np.ndarray, gap: np.ndarray) -> None:
            keep = gap * (factor * SLACK) <= reach[who, -1]
            who = who[keep]
            if not len(who):
                return
            start, end, split = self.nodes[node]
            if split is None:
                for at in range(0, len(who), 64):
                    some = who[at : at + 64]
                    apart = np.sqrt(((queries[some][:, None, :] - self.sorted[start:end]) ** 2).sum(2))
                    apart[query_ids[some][:, None] == self.ids[start:end]] = np.inf
                    distance = np.hstack([reach[some], apart])
                    names = np.hstack([found[some], np.broadcast_to(self.ids[start:end], apart.shape)])
                    best = np.lexsort((names, distance))[:, :k]
                    reach[some], found[some] = np.take_along_axis(distance, best, 1), np.take_along_axis(names, best, 1)
                return
            point, low, inner, outer, high = split
            own = np.sqrt(((queries[who] - self.vectors[point]) ** 2).sum(1))
            near, far = np.maximum(np.maximum(own - inner, low - own), 0), np.maximum(np.maximum(outer - own, own - high), 0)
            first = near <= far
            for side, gaps, chosen in ((0, near, first), (1, far, ~first), (1, far, first), (0, near, ~first)):
                visit(2 * node + side, who[chosen], gaps[chosen])

        visit(1, np.arange(len(queries)), np.zeros(len(queries)))
        return found, reach


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, factor: float = 1.0, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors of each row where ``is_query`` holds, among all other rows.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the
    distance in double precision. Ties go to the smaller key. Vectors that are
    null, all zero or hold a null or a non-finite component take no part;
    shorter vectors count as if filled up with zeros. A key is one vector: of several rows with
    one key, each is a candidate, but none for a query with that key.
    """
    rows = vectors.where(F.col(key).isNotNull() & usable(F.col(vector))).select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"), is_query.alias("asks"))
    total, width = rows.agg(F.count("*"), F.max(F.size("v"))).first()
    shards = max(1, -(-total // SHARD_VECTORS))
    # A vector lies in one shard; only the queries are copied, to every shard.
    stored = rows.select("id", "v", F.lit(False).alias("asks"), F.pmod(F.xxhash64("id", "v"), F.lit(shards)).alias("shard"))
    asking = rows.where("asks").select("id", "v", "asks", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Build each shard's tree from its vectors, which come first, and answer its queries as they come."""
        shard, ids, vectors, tree = None, [], [], None
        for batch in batches:
            numbers, asks = batch["shard"].to_numpy(), batch["asks"].to_numpy(zero_copy_only=False)
            borders = np.flatnonzero((np.diff(numbers) != 0) | (np.diff(asks.astype(np.int8)) != 0)) + 1
            for start, end in zip([0, *borders], [*borders, len(numbers)]):
                if not end:
                    continue
                part = pa.Table.from_batches([batch.slice(start, end - start)])
                names, values = part["id"].to_numpy(), filled_up(part["v"], width, np.float64)
                if numbers[start] != shard:
                    shard, ids, vectors, tree = numbers[start], [], [], None
                if not asks[start]:
                    ids.append(names)
                    vectors.append(values)
                    continue
                if tree is None and ids:
                    tree = Tree(np.concatenate(ids), np.concatenate(vectors))
                    ids, vectors = [], []
                if tree is not None:
                    found, reach = tree.nearest(names, values, k, factor)
                    there = np.isfinite(reach)
                    yield pa.RecordBatch.from_pydict({"query_id": np.repeat(names, there.sum(1)), "vec_id": found[there], "score": reach[there]})

    sorted_ = stored.unionByName(asking).repartitionById(shards, F.col("shard").cast("int")).sortWithinPartitions("shard", "asks")
    near = sorted_.mapInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
