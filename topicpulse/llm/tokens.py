"""Token ids of whole texts, worked out once for each distinct word of a batch.

Encoding a text as one string costs about a second per megabyte. Words
repeat, though, and a byte-pair encoder never merges across the borders of
its split pattern. So a batch of texts is cut at spaces, each distinct chunk
is encoded once, and the ids are put together again by position. The results
are those of the tokenizers library for the whole text.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: White space as the tokenizers' split patterns see it (the Unicode property White_Space).
SPACES = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

LETTER, NUMBER, SPACE, OTHER = range(4)


@cache
def character_classes() -> np.ndarray:
    """The class of every code point in the split patterns."""
    first = {"L": LETTER, "N": NUMBER}
    classes = np.array([first.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    classes[SPACES] = SPACE
    return classes


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class Definition:
    """A byte-pair model of the tokenizers library, read from the text of its JSON file.

    Two kinds are known: byte-level text, where a space belongs to the word
    after it, and lower-case words with an end mark, where white space is
    dropped.
    """

    def __init__(self, text: str):
        parsed = json.loads(text)
        model = parsed["model"]
        self.vocabulary: dict[str, int] = model["vocab"]
        self.merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.added: dict[str, int] = {x["content"]: x["id"] for x in parsed.get("added_tokens", [])}
        self.end_mark: str = model.get("end_of_word_suffix") or ""
        self.keeps_space = (parsed.get("pre_tokenizer") or {}).get("type") == "ByteLevel" and not parsed.get("normalizer")


class Merger:
    """Applies merges to many pieces at once: in each round, every piece makes its first merge of lowest rank."""

    def __init__(self, definition: Definition):
        ids = definition.vocabulary
        self.made = np.array([ids[a + b] for a, b in definition.merges], np.int32)
        keys = np.array([(ids[a] << 24) | ids[b] for a, b in definition.merges], np.int64)
        self.tables = []
        rank = np.arange(len(keys), dtype=np.int32)
        while len(keys):  # keys that share a slot go on to the next, smaller table
            bits = max(8, int(len(keys)).bit_length() + 4)
            slots = self._slots(keys, bits)
            table_keys, table_ranks = np.full(1 << bits, -1, np.int64), np.full(1 << bits, len(self.made), np.int32)
            table_keys[slots], table_ranks[slots] = keys, rank
            left = table_keys[slots] != keys
            self.tables.append((bits, table_keys, table_ranks))
            keys, rank = keys[left], rank[left]

    def _slots(self, keys: np.ndarray, bits: int) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15 + 2 * len(self.tables))
        return (mixed >> np.uint64(64 - bits)).astype(np.int64)

    def _ranks(self, keys: np.ndarray) -> np.ndarray:
        ranks = np.full(len(keys), len(self.made), np.int32)
        for number, (bits, table_keys, table_ranks) in enumerate(self.tables):
            mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15 + 2 * number)
            slots = (mixed >> np.uint64(64 - bits)).astype(np.int64)
            ranks = np.where(table_keys[slots] == keys, table_ranks[slots], ranks)
        return ranks

    def merge(self, symbols: np.ndarray, piece: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces and the piece of each; ``piece`` rises along ``symbols``."""
        none, whole = len(self.made), piece
        final = np.full(len(symbols), -1, np.int32)
        place = np.arange(len(symbols), dtype=np.int32)
        ranks = np.full(len(symbols), none, np.int32)
        ranks[:-1] = self._ranks((symbols[:-1].astype(np.int64) << 24) | symbols[1:])
        ends = np.append(piece[1:] != piece[:-1], True)[: len(piece)]
        ranks[ends] = none
        while len(symbols):
            last = np.flatnonzero(ends)
            starts = np.concatenate([[0], last[:-1] + 1])
            lowest = np.minimum.reduceat(ranks, starts)
            sizes = last - starts + 1
            complete = lowest == none
            if complete.any():
                done = np.repeat(complete, sizes)
                final[place[done]] = symbols[done]
                keep = ~done
                symbols, ranks, place, ends = symbols[keep], ranks[keep], place[keep], ends[keep]
                lowest, sizes = lowest[~complete], sizes[~complete]
                if not len(symbols):
                    break
            at = np.flatnonzero(ranks == np.repeat(lowest, sizes))
            if len(at) > len(sizes):  # only the first merge of each piece
                owner = np.searchsorted(np.cumsum(sizes), at, side="right")
                at = at[np.append(True, owner[1:] != owner[:-1])]
            symbols[at] = self.made[ranks[at]]
            ends[at] = ends[at + 1]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            new = at - np.arange(len(at))
            symbols, ranks, place, ends = symbols[keep], ranks[keep], place[keep], ends[keep]
            # Only the pairs around a merge have changed.
            for pair in (new, new[new > 0] - 1):
                inside = pair[~ends[pair]]
                ranks[pair] = none
                ranks[inside] = self._ranks((symbols[inside].astype(np.int64) << 24) | symbols[inside + 1])
        kept = final >= 0
        return final[kept], whole[kept]


class TextEncoder:
    """Encodes batches of texts; :meth:`chunk_ids` encodes their distinct chunks."""

    def __init__(self, text: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.definition = Definition(text)
        self.library = Tokenizer.from_str(text)
        self.library.no_truncation()
        self.library.no_padding()
        marks = ["[" + "".join(f"\\x{{{ord(c):x}}}" for c in mark[:1]) + "]" + "".join(f"\\x{{{ord(c):x}}}" for c in mark[1:]) for mark in self.definition.added]
        if self.definition.keeps_space:
            marks.append(" [" + "".join(f"\\x{{{c:x}}}" for c in SPACES) + "]")
        self.unusual = "|".join(marks)

    def whole(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of texts in which white space follows a space or that hold an added token's mark."""
        return [np.array(x.ids, np.int32) for x in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, text after text, and the number of ids of each. A null is an empty text."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if not len(texts):
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        unusual = pc.match_substring_regex(texts, self.unusual) if self.unusual else pa.array(np.zeros(len(texts), bool))
        chunks = pc.split_pattern(pc.if_else(unusual, "", texts), " ")
        firsts = chunks.offsets.to_numpy()[:-1] - chunks.offsets[0].as_py()
        coded = chunks.flatten().dictionary_encode()
        codes = coded.indices.to_numpy().copy()
        inner, inner_counts = self.chunk_ids(coded.dictionary, True)
        first_texts = coded.dictionary.take(pa.array(codes[firsts]))
        outer, outer_counts = self.chunk_ids(first_texts, False)
        codes[firsts] = len(inner_counts) + np.arange(len(firsts))
        ids, counts = np.concatenate([inner, outer]), np.concatenate([inner_counts, outer_counts])
        lists = pa.LargeListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)])), pa.array(ids))
        flat, sizes = lists.take(pa.array(codes)).flatten().to_numpy(), np.add.reduceat(counts[codes], firsts)
        rows = np.flatnonzero(unusual.to_numpy(zero_copy_only=False))
        if len(rows):
            parts = np.split(flat, np.cumsum(sizes)[:-1])
            for row, found in zip(rows, self.whole(texts.take(pa.array(rows)).to_pylist())):
                parts[row], sizes[row] = found, len(found)
            flat = np.concatenate(parts)
        return flat, sizes

    def chunk_ids(self, chunks: pa.Array, after_space: bool) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all chunks and the number of each; a chunk holds no space, but may follow one."""
        raise NotImplementedError


class MergingEncoder(TextEncoder):
    """Encodes all distinct chunks of a batch together, by merging."""

    def __init__(self, text: str):
        super().__init__(text)
        ids, end = self.definition.vocabulary, self.definition.end_mark
        self.merger = Merger(self.definition)
        self.inner = np.array([ids[c] for c in byte_characters()], np.int32)
        self.last = np.array([ids[c + end] for c in byte_characters()], np.int32)

    def chunk_ids(self, chunks: pa.Array, after_space: bool) -> tuple[np.ndarray, np.ndarray]:
        keeps = self.definition.keeps_space
        # Apostrophes may begin a split-off ending; the library takes care of those few chunks.
        quoted = np.flatnonzero(pc.match_substring(chunks, "'").to_numpy(zero_copy_only=False))
        lists = pa.LargeListArray.from_arrays(pa.array([0, len(chunks)], pa.int64()), chunks)
        joined = pc.binary_join(lists, pa.scalar(" ", chunks.type))[0].as_py() + " "
        if not keeps:
            joined = unicodedata.normalize("NFC", joined).replace("Σ", "σ").lower()
        points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        border = points == 0x20  # stands after each chunk; moved before it below
        chunk = np.cumsum(border) - border
        if keeps:  # the space before a chunk joins its first piece
            points, border, chunk = np.roll(points, 1), np.roll(border, 1), np.roll(chunk, 1) + np.roll(border, 1)
            chunk[0] = 0
        kind = character_classes()[points]
        if keeps:
            follows = np.append(kind[1:], SPACE)
            alone = border & np.append(border[1:], True)
            kind = np.where(border & ~alone, follows, kind)
        change = np.append(True, (kind[1:] != kind[:-1]) | (chunk[1:] != chunk[:-1]))
        if keeps:  # the last of several spaces stands alone before a word
            within = np.append(chunk[1:] == chunk[:-1], False)
            change |= (kind == SPACE) & within & (np.append(kind[1:], SPACE) != SPACE)
            drop = border & (not after_space)
        else:
            change |= kind == NUMBER
            drop = kind == SPACE
        piece = np.cumsum(change)
        sizes = 1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000)
        keep = np.repeat(~drop, sizes)
        data = np.frombuffer((" " + joined[:-1] if keeps else joined).encode(), np.uint8)[keep]
        piece, chunk = np.repeat(piece, sizes)[keep], np.repeat(chunk, sizes)[keep]
        ends = np.append(piece[1:] != piece[:-1], True)[: len(piece)]
        flat, of = self.merger.merge(np.where(ends, self.last[data], self.inner[data]), piece)
        chunk_of_piece = np.zeros(int(piece[-1]) + 1 if len(piece) else 1, np.int64)
        chunk_of_piece[piece] = chunk
        owner = chunk_of_piece[of]
        counts = np.bincount(owner, minlength=len(chunks))
        if len(quoted):
            space = " " if after_space and keeps else ""
            found = self.whole([space + c for c in chunks.take(pa.array(quoted)).to_pylist()])
            parts = np.split(flat, np.cumsum(counts)[:-1])
            for row, ids in zip(quoted, found):
                parts[row], counts[row] = ids, len(ids)
            flat = np.concatenate(parts)
        return flat.astype(np.int32), counts


_ENCODERS: dict[tuple[str, int], TextEncoder] = {}


def worker_encoder(make: Callable[[str], TextEncoder], definition: str) -> TextEncoder:
    """One encoder per worker process, kept from task to task."""
    key = (make.__name__, hash(definition))
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = make(definition)
    return _ENCODERS[key]
