"""Token ids on disk as directly addressable codes.

An id is split into chunks of eight bits. The lowest chunks of all ids form
the first level; a bitmap marks the ids that continue, and their next chunks
form the second level, and so on. A directory of bit counts turns a position
into the position one level up, so that any token can be read without
decoding its neighbours.

A store is a Parquet table of segments. A segment holds the codes of whole
consecutive documents, with their keys and ends; Spark's writer commits each
one once, whatever executors are lost meanwhile.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicpulse.llm.columns import steps
from topicpulse.llm.tokens import MergingEncoder, worker_encoder

#: Bytes of bitmap that one entry of a rank directory covers.
RANK_BYTES = 64

#: Ids after which a segment ends with the current document.
SEGMENT_TOKENS = 2_000_000

_BITS = np.array([bin(b).count("1") for b in range(256)], np.uint8)


def encode_levels(ids: np.ndarray) -> bytes:
    """Level count, then per level: number of chunks, chunks, continuation bitmap, rank directory."""
    levels, rest = [], ids.astype(np.uint32)
    while True:
        more = rest > 0xFF
        bitmap = np.packbits(more, bitorder="little")
        bitmap = np.append(bitmap, np.zeros(-len(bitmap) % RANK_BYTES, np.uint8))
        counts = _BITS[bitmap].reshape(-1, RANK_BYTES).sum(1, dtype=np.uint32)
        ranks = np.concatenate([[0], np.cumsum(counts)[:-1]]) if len(counts) else counts
        levels.append(struct.pack("<Q", len(rest)) + (rest & 0xFF).astype(np.uint8).tobytes() + bitmap.tobytes() + ranks.astype("<u4").tobytes())
        if not more.any():
            return struct.pack("<I", len(levels)) + b"".join(levels)
        rest = rest[more] >> 8


class Levels:
    """Random access to the ids behind :func:`encode_levels`; reads the buffer in place."""

    def __init__(self, data: bytes | memoryview):
        self.levels, at = [], 4
        for _ in range(struct.unpack_from("<I", data)[0]):
            n = struct.unpack_from("<Q", data, at)[0]
            blocks = -(-n // (8 * RANK_BYTES))
            chunks = np.frombuffer(data, np.uint8, n, at + 8)
            bitmap = np.frombuffer(data, np.uint8, blocks * RANK_BYTES, at + 8 + n)
            at += 8 + n + len(bitmap)
            self.levels.append((chunks, bitmap, np.frombuffer(data, "<u4", blocks, at)))
            at += 4 * blocks

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def take(self, positions: np.ndarray) -> np.ndarray:
        """The ids at any positions."""
        positions = np.asarray(positions, np.int64)
        ids, who = np.zeros(len(positions), np.uint32), np.arange(len(positions))
        for depth, (chunks, bitmap, ranks) in enumerate(self.levels):
            ids[who] |= chunks[positions].astype(np.uint32) << np.uint32(8 * depth)
            byte, bit = positions >> 3, positions & 7
            more = (bitmap[byte] >> bit.astype(np.uint8)) & 1 == 1
            if not more.any():
                break
            who, positions, byte, bit = who[more], positions[more], byte[more], bit[more]
            block = byte // RANK_BYTES
            inside = np.arange(RANK_BYTES) < (byte % RANK_BYTES)[:, None]
            before = (_BITS[bitmap.reshape(-1, RANK_BYTES)[block]] * inside).sum(1, dtype=np.int64)
            positions = ranks[block] + before + _BITS[bitmap[byte] & ((1 << bit) - 1)]
        return ids

    def slice(self, start: int, stop: int) -> np.ndarray:
        """The ids of a run of positions: one rank for each level, then whole runs."""
        parts = []
        for chunks, bitmap, ranks in self.levels:
            parts.append((chunks[start:stop], np.unpackbits(bitmap[start >> 3 : (stop + 7) >> 3], bitorder="little")[start & 7 :][: stop - start]))
            start, stop = self._rank(bitmap, ranks, start), self._rank(bitmap, ranks, stop)
            if start == stop:
                break
        above = np.zeros(0, np.uint32)
        for chunks, more in reversed(parts):
            ids = chunks.astype(np.uint32)
            ids[more == 1] |= above << np.uint32(8)
            above = ids
        return above

    @staticmethod
    def _rank(bitmap: np.ndarray, ranks: np.ndarray, position: int) -> int:
        byte, bit = position >> 3, position & 7
        if byte == len(bitmap):  # the end of a full last block
            block = len(ranks) - 1
            return int(ranks[block]) + int(_BITS[bitmap[block * RANK_BYTES :]].sum()) if block >= 0 else 0
        block = byte // RANK_BYTES
        whole = int(_BITS[bitmap[block * RANK_BYTES : byte]].sum())
        return int(ranks[block]) + whole + int(_BITS[int(bitmap[byte]) & ((1 << bit) - 1)])


def write(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Tokenise ``docs`` and write them to a new store at ``path`` in ascending order of ``key``.

    Each document's ids are followed by ``end_id``; a null or empty text has
    only that. ``key`` is a long; null keys come first and rows with equal
    keys are ordered by a hash of their text. Other columns are not stored.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(MergingEncoder, definition.value)
        part, number, keys, ids, total = TaskContext.get().partitionId(), 0, [], [], 0

        def segment() -> pa.RecordBatch:
            ends = np.cumsum([len(x) for x in ids])
            row = {"part": part, "segment": number, "n_tokens": total, "keys": keys, "ends": ends.tolist(), "codes": encode_levels(np.concatenate(ids))}
            return pa.RecordBatch.from_pylist([row], schema=layout)

        for batch in steps(batches, "text", 4_000_000):
            flat, sizes = encoder.encode(batch["text"])
            for k, found in zip(batch["key"].to_pylist(), np.split(flat, np.cumsum(sizes)[:-1])):
                keys.append(k)
                ids.append(np.append(found, end_id).astype(np.uint32))
                total += len(ids[-1])
                if total >= SEGMENT_TOKENS:
                    yield segment()
                    number, keys, ids, total = number + 1, [], [], 0
        if keys:
            yield segment()

    layout = pa.schema([("part", pa.int32()), ("segment", pa.int32()), ("n_tokens", pa.int64()), ("keys", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("codes", pa.binary())])
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    order = [F.col("key").asc_nulls_first(), F.xxhash64("text")]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(run, "part int, segment int, n_tokens long, keys array<long>, ends array<long>, codes binary").write.parquet(path)


def segments(spark: SparkSession, path: str) -> DataFrame:
    """The segments of a store, with ``first``: the number of ids before each."""
    stored = spark.read.parquet(path)
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("n"))  # one row for each writing task
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    inside = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("segment")) - F.col("n_tokens")
    starts = stored.select("part", "segment", inside.alias("inside")).join(F.broadcast(before), "part")
    return stored.join(starts.select("part", "segment", (F.col("before") + F.col("inside")).alias("first")), ["part", "segment"])


def read(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """The documents of a store: ``key``, ``start`` (ids before it), ``n_tokens``, ``ids_crc32``, ``ids``.

    The checksum covers the ids as little-endian unsigned 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                codes, begin, first = Levels(batch["codes"][row].as_buffer()), 0, batch["first"][row].as_py()
                keys, ends = batch["keys"][row].as_py(), batch["ends"][row].as_py()
                starts, sums, arrays = [], [], []
                for end in ends:
                    ids = codes.slice(begin, end)
                    starts.append(first + begin)
                    sums.append(zlib.crc32(ids.astype("<u4").tobytes()))
                    arrays.append(ids.astype(np.int32) if with_ids else None)
                    begin = end
                columns = [pa.array(keys, pa.int64()), pa.array(starts, pa.int64()), pa.array(np.diff([0, *ends]), pa.int64()), pa.array(sums, pa.int64())]
                if with_ids:
                    columns.append(pa.array(arrays, pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, names=names)

    fields = "key long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    names = [f.strip().split(" ")[0] for f in fields.split(",")]
    return segments(spark, path).select("first", "keys", "ends", "codes").mapInArrow(run, fields)


def tokens_at(spark: SparkSession, path: str, positions: DataFrame) -> DataFrame:
    """The id at each ``position`` (0-based, over the whole store) of ``positions``.

    Positions outside the store and nulls give no row.
    """
    found = segments(spark, path).withColumnRenamed("n_tokens", "_n").alias("s")
    width = SEGMENT_TOKENS
    # A segment covers few multiples of the width, so positions meet their segments by equal keys.
    slots = found.select("first", "_n", "codes", F.explode(F.sequence(F.floor(F.col("first") / width), F.floor((F.col("first") + F.col("_n") - 1) / width))).alias("_slot"))
    asked = positions.select(F.col("position").cast("long").alias("position")).withColumn("_slot", F.floor(F.col("position") / width))
    near = asked.groupBy("_slot").agg(F.collect_set("position").alias("asked")).join(slots, "_slot")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                first, n = batch["first"][row].as_py(), batch["_n"][row].as_py()
                at = np.array(batch["asked"][row].as_py(), np.int64)
                at = at[(at >= first) & (at < first + n)]
                yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(Levels(batch["codes"][row].as_buffer()).take(at - first).astype(np.int64))], names=["position", "id"])

    return near.select("first", "_n", "asked", "codes").mapInArrow(run, "position long, id long")
