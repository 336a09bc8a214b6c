"""Questions about the whole corpus, asked and answered in bulk.

Documents are dealt into blocks of bounded size. A block sends each of its
distinct keys once, with what it has counted, to the shard that owns the key;
the shard sums up what all blocks have sent and answers every one of them.
However often a word or passage occurs, a shard gets it from a block at most
once. Messages hold packed arrays, so a row of Spark stands for thousands of
keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from topicpulse.llm.columns import release_memory

#: Bytes of text in a block, on average. A longer text makes a larger block.
BLOCK_BYTES = 16_000_000

MESSAGE = "to int, sender int, kind int, parts array<binary>"
_LAYOUT = pa.schema([("to", pa.int32()), ("sender", pa.int32()), ("kind", pa.int32()), ("parts", pa.list_(pa.binary()))])


def deal(docs: DataFrame, text: str, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """``docs`` with a column ``_block``, and the number of blocks.

    Rows are dealt by their position in the input, so equal rows and keys
    spread out. ``docs`` must be read from storage: a task that runs again has
    to see the same rows in the same order.
    """
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = max(1, -(-total // block_bytes))
    return docs.withColumn("_block", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(blocks)).cast("int")), blocks


def pack_messages(rows: Iterable[tuple[int, int, int, list[np.ndarray]]]) -> pa.Table:
    rows = [(to, sender, kind, [p.tobytes() for p in parts]) for to, sender, kind, parts in rows]
    return pa.Table.from_arrays([pa.array(list(c), t) for c, t in zip(zip(*rows), _LAYOUT.types)] if rows else [pa.array([], t) for t in _LAYOUT.types], schema=_LAYOUT)


def unpack(table: pa.Table, kind: int, types: list[str]) -> dict[tuple[int, int], list[np.ndarray]]:
    """The parts of each message of one kind, by receiver and sender."""
    rows = zip(*(table[n].to_pylist() for n in ("kind", "to", "sender")), table["parts"].to_pylist())
    return {(to, sender): [np.frombuffer(p, t) for p, t in zip(parts, types)] for k, to, sender, parts in rows if k == kind}


def ask(blocks: DataFrame, question: Callable[[pa.Table], pa.Table], answer: Callable[[pa.Table], pa.Table], heard: DataFrame | None = None) -> DataFrame:
    """Messages from the shards to the blocks.

    ``question`` turns a block into messages to shards; with ``heard``, it also
    gets what the block was told before. ``answer`` turns all messages to one
    shard into messages back.
    """

    def reply(messages: pa.Table) -> pa.Table:
        release_memory()
        return answer(messages)

    if heard is None:
        questions = blocks.groupBy("_block").applyInArrow(question, MESSAGE)
    else:
        questions = told(blocks, heard, question, MESSAGE)
    return questions.groupBy("to").applyInArrow(reply, MESSAGE)


def told(blocks: DataFrame, heard: DataFrame, run: Callable[[pa.Table, pa.Table], pa.Table], schema) -> DataFrame:
    """Apply ``run`` to each block together with the messages it got."""

    def visit(block: pa.Table, messages: pa.Table) -> pa.Table:
        release_memory()
        return run(block, messages)

    return blocks.groupBy("_block").cogroup(heard.groupBy("to")).applyInArrow(visit, schema)


def split_by_shard(keys: np.ndarray, shards: int) -> np.ndarray:
    """Where each shard's run begins in rising 64-bit keys, with the end."""
    borders = [-(-(s << 64) // shards) for s in range(1, shards)]
    return np.concatenate([[0], np.searchsorted(keys, np.array(borders, np.uint64)), [len(keys)]]).astype(np.int64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def hash_words(texts: list[bytes], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of every word, text after text, and the number of words of each.

    Words are parted by ASCII white space; ``lower`` folds A-Z first.
    """
    hashes, counts = [np.zeros(0, np.uint64)], []
    for text in texts:
        words = (text.lower() if lower else text).split()
        hashes.append(np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words)))
        counts.append(len(words))
    return np.concatenate(hashes), np.array(counts, np.int64)
