"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints that differ in at most ``d`` bits agree closely on at least
one of several parts of their bits. Bits that tend to agree share a part, so
that frequent patterns stay in few parts. Each fingerprint then gets its own
distance allowance for every part, chosen by dynamic programming so that the
estimated number of candidates is smallest; the allowances of all parts add
up to what keeps the search exact. Candidates are found by probing and are
checked on all bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from topicpulse.llm.columns import binary, extend, steps, with_fields
from topicpulse.llm.components import connected_components
from topicpulse.session import materialize

SEED = 42

#: Parts that the 64 bits are dealt into.
PARTS = 3

#: Leading bits of a part whose frequencies are counted for the estimates.
COUNTED_BITS = 12

#: Rows that one task compares, on average.
SHARD_ROWS = 1_000_000

#: From this many comparisons on, rows of one probe are linked by search, not pair by pair.
SEARCH_FROM = 2_000


def fingerprint(text: bytes, shingle: int) -> int:
    """A bit is 1 if it is set in over half of the hashes of the text's shingles.

    A-Z are folded; words are runs without ASCII white space. A text with
    fewer words than ``shingle`` is one shingle, one without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.append(0, ends[:-1])
    n = max(1, len(words) - shingle + 1)
    last = ends[min(shingle, len(words)) - 1 :] - 1
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[:n].tolist(), last.tolist())], "<u8")
    set_ = np.zeros(64, np.int64)
    for at in range(0, n, 100_000):  # bounds the unpacked bits of a long text
        set_ += np.unpackbits(hashes[at : at + 100_000].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_ > n, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle: int, text: str = "text") -> DataFrame:
    """Add ``fingerprint`` as a long that holds the 64 bits. A null text has no words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, text):
            prints = np.array([fingerprint(t, shingle) for t in binary(batch[text])], np.uint64)
            yield extend(batch, {"fingerprint": pa.array(prints.view(np.int64))})

    return docs.mapInArrow(run, with_fields(docs, "fingerprint long"))


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def part_bits(prints: DataFrame) -> list[list[int]]:
    """Deal the bits into parts so that bits of high correlation meet, from counts over all fingerprints."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((64, 64), np.int64)
        for batch in batches:
            values = np.ascontiguousarray(batch["fingerprint"].to_numpy())
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            both += np.rint(bits.T @ bits).astype(np.int64)
        a, b = np.indices(both.shape)
        yield pa.RecordBatch.from_arrays([pa.array(x.ravel().astype(np.int64)) for x in (a, b, both)], names=["a", "b", "n"])

    counts = np.zeros((64, 64))
    for a, b, n in prints.select("fingerprint").mapInArrow(run, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n")).collect():
        counts[a, b] = n
    total = max(1, prints.count())
    share = np.diag(counts) / total
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(counts / total - np.outer(share, share)) / np.outer(spread, spread)
    free, parts = set(range(64)), []
    for left in range(PARTS, 0, -1):
        size = -(-len(free) // left)
        part = [max(sorted(free), key=lambda i: sum(related[i, j] for j in free if j != i))]
        free.remove(part[0])
        while len(part) < size:
            part.append(max(sorted(free), key=lambda i: related[i, part].sum()))
            free.remove(part[-1])
        parts.append(part)
    return parts


def gather_bits(values: np.ndarray, bits: list[int]) -> np.ndarray:
    """The chosen bits of each value, packed together; the first one becomes the highest."""
    out = np.zeros(len(values), np.uint64)
    for bit in bits:
        out = (out << np.uint64(1)) | ((values >> np.uint64(bit)) & np.uint64(1))
    return out


def estimated_costs(frequency: np.ndarray, width: int, distance: int) -> np.ndarray:
    """Probes plus expected candidates of a part, by leading bits and by allowance (none, 0, 1, ...).

    ``frequency`` counts fingerprints by the part's leading bits; the other
    bits are taken as even.
    """
    counted = len(frequency).bit_length() - 1
    at = np.arange(len(frequency))
    rings = [frequency.astype(float)]
    for k in range(distance):  # fingerprints whose leading bits differ in exactly k + 1 places
        near = sum(rings[k][at ^ (1 << b)] for b in range(counted))
        rings.append((near - (counted - k + 1) * (rings[k - 1] if k else 0)) / (k + 1))
    rest = width - counted
    within = lambda d: sum(comb(rest, i) for i in range(d + 1)) / 2.0**rest
    costs = [np.zeros(len(frequency))]
    for allowed in range(distance + 1):
        found = sum(rings[k] * within(allowed - k) for k in range(min(allowed, counted) + 1))
        costs.append(sum(comb(width, i) for i in range(allowed + 1)) + found)
    return np.stack(costs, 1)


def allot(costs: list[np.ndarray], distance: int) -> np.ndarray:
    """The cheapest allowance of each part (-1: not searched) for every fingerprint.

    ``costs[p][i, u]`` is the cost of allowance ``u - 1``. If no part agreed
    within its allowance, the differences would add up to more than
    ``distance``, because the allowances plus one add up to ``distance + 1``.
    """
    n, budget = len(costs[0]), distance + 1
    best = np.full((n, budget + 1), np.inf)
    best[:, 0] = 0
    choices = []
    for cost in costs:
        options = np.full((n, budget + 1, budget + 1), np.inf)
        for spent in range(budget + 1):
            for given in range(spent + 1):
                options[:, spent, given] = best[:, spent - given] + cost[:, given]
        choices.append(options.argmin(2))
        best = options.min(2)
    left, out = np.full(n, budget), []
    for choice in reversed(choices):
        given = choice[np.arange(n), left]
        out.append(given - 1)
        left = left - given
    return np.stack(out[::-1], 1)


def links(prints: DataFrame, distance: int) -> DataFrame:
    """Enough pairs of distinct fingerprints within ``distance`` bits to connect all that are linked.

    ``prints`` has one row for each ``fingerprint``. Returns ``a`` and ``b``.
    """
    parts = part_bits(prints)
    leading = [part[:COUNTED_BITS] for part in parts]
    frequency = np.zeros((PARTS, 1 << COUNTED_BITS))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((PARTS, 1 << COUNTED_BITS), np.int64)
        for batch in batches:
            values = batch["fingerprint"].to_numpy().view(np.uint64)
            for i, bits in enumerate(leading):
                found[i] += np.bincount(gather_bits(values, bits).astype(np.int64), minlength=found.shape[1])
        part, value = np.nonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(value), pa.array(found[part, value])], names=["part", "value", "n"])

    counted = prints.select("fingerprint").mapInArrow(count, "part long, value long, n long").groupBy("part", "value").agg(F.sum("n"))
    for part, value, n in counted.collect():  # at most PARTS x 2^COUNTED_BITS rows
        frequency[part, value] = n
    costs = [estimated_costs(f, len(bits), distance) for f, bits in zip(frequency, parts)]
    masks = [[np.array([sum(1 << b for b in chosen) for d in range(allowed + 1) for chosen in combinations(range(len(bits)), d)], np.uint64) for allowed in range(distance + 1)] for bits in parts]

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 5000):
                values = batch["fingerprint"].slice(start, 5000).to_numpy().view(np.uint64)
                places = [gather_bits(values, bits).astype(np.int64) for bits in leading]
                allowances = allot([cost[place] for cost, place in zip(costs, places)], distance)
                for part, bits in enumerate(parts):
                    keys = gather_bits(values, bits)
                    rows = [(keys, values, np.zeros(len(keys), bool))]
                    for allowed in range(distance + 1):
                        who = np.flatnonzero(allowances[:, part] == allowed)
                        near = keys[who][:, None] ^ masks[part][allowed]
                        rows.append((near.ravel(), np.repeat(values[who], near.shape[1]), np.ones(near.size, bool)))
                    key, value, asks = (np.concatenate(c) for c in zip(*rows))
                    key = key | np.uint64(part << 56)
                    yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(value.view(np.int64)), pa.array(asks)], names=["key", "fingerprint", "asks"])

    shards = max(1, 50 * prints.count() // SHARD_ROWS)
    probes = prints.select("fingerprint").mapInArrow(probe, "key long, fingerprint long, asks boolean").withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(shards)))

    def verify(shard: pa.Table) -> pa.Table:
        key, value, asks = shard["key"].to_numpy(), shard["fingerprint"].to_numpy().view(np.uint64), shard["asks"].to_numpy()
        order = np.lexsort((asks, key))  # within a key, those stored come before those that ask
        key, value, asks = key[order], value[order], asks[order]
        starts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        sizes = np.diff(np.append(starts, len(key)))
        stored = np.add.reduceat((~asks).astype(np.int64), starts)
        work = stored * (sizes - stored)
        few = np.repeat((work > 0) & (work <= SEARCH_FROM), sizes) & asks
        who, n = np.flatnonzero(few), np.repeat(stored, sizes)[few]
        first = np.repeat(starts, sizes)[few]
        a = np.repeat(value[who], n)
        b = value[np.repeat(first - np.cumsum(n) + n, n) + np.arange(len(a))]
        near = (distances(a, b) <= distance) & (a != b)
        found = [np.stack([a[near], b[near]], 1)]
        for i in np.flatnonzero(work > SEARCH_FROM):
            found.append(connecting_pairs(np.unique(value[starts[i] : starts[i] + sizes[i]]), distance))
        pairs = np.sort(np.concatenate(found).view(np.int64), 1)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return probes.groupBy("shard").applyInArrow(verify, "a long, b long")


def connecting_pairs(values: np.ndarray, distance: int) -> np.ndarray:
    """Pairs within ``distance`` that connect ``values`` as all such pairs would, fewer than there are values."""
    waiting, found = values, []
    while len(waiting):
        reached, waiting = [waiting[0]], waiting[1:]
        while reached and len(waiting):
            centre = reached.pop()
            near = distances(waiting, centre) <= distance
            if near.any():
                found.append(np.stack([np.full(near.sum(), centre), waiting[near]], 1))
                reached.extend(waiting[near])
                waiting = waiting[~near]
    return np.concatenate([np.zeros((0, 2), np.uint64), *found])


def rooted(marked: DataFrame, first: Column, distance: int) -> DataFrame:
    """Each distinct ``fingerprint`` with the ``root`` of its group, a fingerprint too, and the smallest ``first`` of its rows."""
    prints = materialize(marked.groupBy("fingerprint").agg(F.min(first).alias("_first")), "distinct-fingerprints")
    roots = connected_components(links(prints, distance)).withColumnRenamed("node", "fingerprint")
    return prints.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``distance`` bits.

    Returns the columns of ``docs`` but the text, ``fingerprint`` (a long) and
    ``component_id``, the smallest ``key`` of the group. Equal fingerprints
    are linked, those of texts without words too. A null key never names a
    group that has another one.
    """
    marked = materialize(with_fingerprints(docs, shingle, text).drop(text), "fingerprints")
    prints = rooted(marked, F.col(key), distance)
    named = prints.groupBy("root").agg(F.min("_first").alias("component_id"))
    groups = prints.join(named, "root").select("fingerprint", "component_id")
    return marked.drop("component_id").join(groups, "fingerprint").select(*[c for c in marked.columns if c not in ("fingerprint", "component_id")], "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep one row of each group: that of the smallest ``key``, the first in the input if there are several.

    Keys may be null or stand on several rows. Rows are told apart by numbers
    that are stored with them, since a second scan may split the input
    differently.
    """
    numbered = materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    marked = materialize(with_fingerprints(numbered.select(key, "_row", text), shingle, text).drop(text), "fingerprints")
    # A row with a null key stands for its group only if no other row has one.
    first = F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("key"), F.col("_row").alias("row"))
    kept = rooted(marked, first, distance).groupBy("root").agg(F.min("_first")["row"].alias("_row"))
    return numbered.join(kept.select("_row"), "_row", "left_semi").drop("_row")
