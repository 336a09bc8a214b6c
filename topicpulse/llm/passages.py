"""Removing passages that also stand elsewhere.

Two copies of a passage lie at arbitrary offsets in their documents. Positions
whose remainder is in a difference cover of the period are anchors: for any
two offsets, some shift below the period puts both on an anchor. So short
windows are hashed at anchors only, a quarter of all positions, and any
repeated long window holds a repeated anchor. Around repeated anchors the
match is extended to the full length and checked as such.
"""

from __future__ import annotations

import re
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from topicpulse.llm.blocks import ask, deal, hash_words, mix, pack_messages, split_by_shard, told, unpack
from topicpulse.llm.columns import binary, with_fields

#: Every difference modulo 21 is a difference of two of these.
PERIOD, COVER = 21, (3, 6, 7, 12, 14)

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

#: A word with the white space after it.
_PIECES = re.compile(rb"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2^64, from 1 on."""
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers)


class Words:
    """The words of a block's texts as hashes, with hashes of windows over them."""

    def __init__(self, texts: list[bytes]):
        self.hashes, self.counts = hash_words(texts)
        ends = np.cumsum(self.counts)
        self.position = np.arange(len(self.hashes)) - np.repeat(ends - self.counts, self.counts)
        self.left = np.repeat(self.counts, self.counts) - self.position
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.hashes * _powers(_BASE, len(self.hashes)))])
        self.back = _powers(_INVERSE, len(self.hashes))

    def windows(self, at: np.ndarray, length: int) -> np.ndarray:
        """A hash of the ``length`` words from each position, which must lie in one text."""
        return mix((self.sums[at + length] - self.sums[at]) * self.back[at])


def remove_repeats(docs: DataFrame, window: int = 35, text: str = "text") -> DataFrame:
    """Cut from each text the words of every ``window`` consecutive words that also start elsewhere.

    Words are runs without ASCII white space. "Elsewhere" is any other
    position of any document, the same one included; all copies go, and
    windows are judged on the input. Adds ``n_words`` and ``n_removed``.
    White space after a removed word goes with it; a text without repeats
    stays as it is. A null text stays null and has no words. ``window`` must
    be at least 21.

    Equality is that of 64-bit hashes of the words and of the window.
    """
    if window < PERIOD:
        raise ValueError(f"window must be at least {PERIOD} words")
    short = window - PERIOD + 1
    cover = np.isin(np.arange(PERIOD), COVER)
    blocks, shards = deal(docs, text)

    def question(block: int, keys: np.ndarray) -> pa.Table:
        keys, counts = np.unique(keys, return_counts=True)
        borders = split_by_shard(keys, shards)
        return pack_messages((s, block, 0, [keys[a:b], np.packbits(counts[a:b] > 1)]) for s, (a, b) in enumerate(zip(borders, borders[1:])) if b > a)

    def answer(messages: pa.Table) -> pa.Table:
        """Tell each block which of its keys have more than one occurrence in all."""
        sent = unpack(messages, 0, ["u8", "u1"])
        all_keys = np.concatenate([keys for keys, _ in sent.values()])
        more = np.concatenate([np.unpackbits(bits, count=len(keys)) for keys, bits in sent.values()])
        order = np.argsort(all_keys, kind="stable")
        ordered = all_keys[order]
        same = np.append(ordered[1:] == ordered[:-1], False)
        repeated = np.zeros(len(order), bool)
        repeated[order] = same | np.append(False, same[:-1])
        repeated |= more == 1
        ends = np.cumsum([len(keys) for keys, _ in sent.values()])
        return pack_messages((block, shard, 0, [keys[repeated[end - len(keys) : end]]]) for ((shard, block), (keys, _)), end in zip(sent.items(), ends))

    def heard(messages: pa.Table) -> np.ndarray:
        return np.sort(np.concatenate([np.zeros(0, np.uint64), *(keys for (keys,) in unpack(messages, 0, ["u8"]).values())]))

    def anchors(words: Words) -> np.ndarray:
        return np.flatnonzero(cover[words.position % PERIOD] & (words.left >= short))

    def ask_anchors(table: pa.Table) -> pa.Table:
        words = Words(binary(table[text].combine_chunks()))
        return question(table["_block"][0].as_py(), words.windows(anchors(words), short))

    def ask_windows(table: pa.Table, messages: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pack_messages([])
        words = Words(binary(table[text].combine_chunks()))
        at = anchors(words)
        at = at[member(words.windows(at, short), heard(messages))]
        starts = np.zeros(len(words.hashes) + PERIOD, np.int32)  # a window may begin up to the period before its anchor
        np.add.at(starts, np.maximum(0, at - PERIOD + 1), 1)
        np.add.at(starts, at + 1, -1)
        near = np.flatnonzero((np.cumsum(starts)[: len(words.hashes)] > 0) & (words.left >= window))
        return question(table["_block"][0].as_py(), words.windows(near, window))

    def cut(table: pa.Table, messages: pa.Table) -> pa.Table:
        texts = binary(table[text].combine_chunks())
        words = Words(texts)
        at = np.flatnonzero(words.left >= window)
        at = at[member(words.windows(at, window), heard(messages))]
        covered = np.zeros(len(words.hashes) + 1, np.int32)
        covered[at] += 1
        np.subtract.at(covered, at + window, 1)
        gone = np.cumsum(covered)[:-1] > 0
        ends = np.cumsum(words.counts)
        removed = np.concatenate([[0], np.cumsum(gone)])
        removed = removed[ends] - removed[ends - words.counts]
        for row in np.flatnonzero(removed):
            kept = ~gone[ends[row] - words.counts[row] : ends[row]]
            lead = len(texts[row]) - len(texts[row].lstrip())
            texts[row] = texts[row][:lead] + b"".join(compress(_PIECES.findall(texts[row]), kept))
        null = table[text].combine_chunks().is_null().to_pylist()
        new = {text: pa.array([None if n else t.decode() for n, t in zip(null, texts)], table.schema.field(text).type), "n_words": pa.array(words.counts), "n_removed": pa.array(removed)}
        return pa.Table.from_arrays([new[n] if n in new else table[n] for n in schema.names], names=schema.names)

    schema = with_fields(docs, "n_words long, n_removed long")
    repeated_anchors = ask(blocks, ask_anchors, answer)
    repeated_windows = ask(blocks, ask_windows, answer, repeated_anchors)
    return told(blocks, repeated_windows, cut, schema)


def member(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which values are in the rising array ``ordered``."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values
