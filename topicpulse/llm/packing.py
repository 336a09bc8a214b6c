"""Packing tokenised documents into sequences of fixed length with little padding.

Documents are cut at the sequence length. The pieces are dealt at random into
groups of bounded size, and each group is packed on its own by first fit
decreasing. A tournament tree over the free room of the sequences finds the
first one that a piece fits into in logarithmic time.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from topicpulse.llm.columns import steps, with_fields
from topicpulse.llm.tokens import MergingEncoder, worker_encoder
from topicpulse.session import materialize

#: Pieces that one task packs together, on average.
GROUP_PIECES = 20_000


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence number and the offset in it of each piece.

    Pieces go in by falling length, equal ones in the order given, each into
    the first sequence with room. No length may exceed ``capacity``.
    """
    order = np.argsort(-lengths, kind="stable")
    leaves = 1 << max(0, math.ceil(math.log2(max(1, len(lengths)))))
    room = [capacity] * (2 * leaves)  # room[k]: the most room in any sequence below node k
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i, n in zip(order.tolist(), lengths[order].tolist()):
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < n:
                node += 1
        sequence[i], offset[i] = node - leaves, capacity - room[node]
        room[node] -= n
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
    return sequence, offset


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int, text: str = "text") -> DataFrame:
    """Each document's ids followed by ``end_id``, cut into pieces of at most ``capacity`` ids.

    Returns the columns of ``docs`` but the text, and per piece ``start``
    (ids of the document before it), ``length``, ``ids_crc32`` (checksum of
    its ids as little-endian unsigned 32-bit integers) and ``doc_tokens``.
    A null or empty text is one piece that holds only the end id.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    schema = with_fields(docs, "start long, length long, ids_crc32 long, doc_tokens long")
    schema = StructType([f for f in schema.fields if f.name != text])
    kept = schema.names[:-4]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(MergingEncoder, definition.value)
        for batch in steps(batches, text, 4_000_000):
            rows, out = [], []
            flat, sizes = encoder.encode(batch[text])
            for row, found in enumerate(np.split(flat, np.cumsum(sizes)[:-1])):
                ids = np.append(found, end_id).astype("<u4")
                for start in range(0, len(ids), capacity):
                    piece = ids[start : start + capacity]
                    rows.append(row)
                    out.append((start, len(piece), zlib.crc32(piece.tobytes()), len(ids)))
            columns = [batch[name].take(pa.array(rows)) for name in kept]
            yield pa.RecordBatch.from_arrays([*columns, *(pa.array(c, pa.int64()) for c in zip(*out))], names=schema.names)

    return docs.mapInArrow(run, schema)


def pack(pieces: DataFrame, capacity: int, group_pieces: int = GROUP_PIECES, seed: int = 7) -> DataFrame:
    """Add ``sequence_id`` and ``offset``: where each piece lies.

    ``pieces`` needs an integer column ``length`` of at most ``capacity``. It
    is stored once in the shared folder, so that a lost executor can't deal
    the rows anew. The sequences of a group are numbered from the group's
    number times 2^32. An empty table gives an empty table.
    """
    stored = materialize(pieces, "pieces")
    groups = max(1, math.ceil(stored.count() / group_pieces))
    dealt = stored.withColumn("_group", F.pmod(F.xxhash64(F.monotonically_increasing_id(), F.lit(seed)), F.lit(groups)))

    def run(group: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = first_fit_decreasing(group["length"].to_numpy(), capacity)
        return group.assign(sequence_id=(int(group["_group"].iloc[0]) << 32) + sequence, offset=offset).drop(columns="_group")

    return dealt.groupBy("_group").applyInPandas(run, with_fields(stored, "sequence_id long, offset long"))
