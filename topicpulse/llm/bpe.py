"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

For every prefix of a piece of text exactly one token can be the last of its
encoding. An automaton over the vocabulary lists the tokens that end at each
position, longest first; the first one that is compatible with the last token
of the prefix before it is stored. Following the stored tokens back from the
end gives the encoding, without replaying merges.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from topicpulse.llm.columns import extend, steps, with_fields
from topicpulse.llm.tokens import SPACES, Definition, TextEncoder, byte_characters, worker_encoder

_SPACE = "".join(f"\\u{c:04x}" for c in SPACES)

#: The split pattern of byte-level tokenizers.
SPLIT = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"

#: Distinct pieces, and pairs of tokens, that one worker remembers; when there are more, it starts afresh.
REMEMBERED = 250_000


class PrefixEncoder:
    """Exact byte-pair encoding of single pieces, for a vocabulary built by merges."""

    def __init__(self, definition: Definition):
        vocabulary, pairs = definition.vocabulary, definition.merges
        self.rank = {(vocabulary[a], vocabulary[b]): r for r, (a, b) in enumerate(pairs)}
        self.made = {vocabulary[a + b]: (r, vocabulary[a], vocabulary[b]) for r, (a, b) in enumerate(pairs)}
        self.automaton = ahocorasick.Automaton()
        for token, i in vocabulary.items():
            if i in self.made or len(token) == 1:
                self.automaton.add_word(token, (i, len(token)))
        self.automaton.make_automaton()
        self.letters = dict(enumerate(byte_characters()))
        self.checked: dict[tuple[int, int], bool] = {}

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging keeps these neighbours apart.

        Goes back in time through the tokens that touched the border: no
        pair of them may have a merge that was due while both stood there.
        Equal merges are applied from the left.
        """
        never = len(self.rank)
        left_used = right_used = never
        while True:
            due = self.rank.get((left, right), never)
            if due < left_used and due <= right_used and due < never:
                return False
            left_made, right_made = self.made.get(left), self.made.get(right)
            if left_made is None and right_made is None:
                return True
            if right_made is None or left_made is not None and left_made[0] > right_made[0]:
                left_used, _, left = left_made
            else:
                right_used, right, _ = right_made

    def encode(self, piece: str) -> list[int]:
        text = piece.encode().decode("latin-1").translate(self.letters)
        last: list = [None] * (len(text) + 1)
        checked = self.checked
        for end, found in self.automaton.iter(text):
            if last[end + 1] is not None:
                continue
            token, length = found
            start = end + 1 - length
            if start:
                before = last[start]
                if before is None:
                    continue
                pair = (before[0], token)
                fits = checked.get(pair)
                if fits is None:
                    if len(checked) >= REMEMBERED:
                        checked.clear()
                    fits = checked[pair] = self.compatible(*pair)
                if not fits:
                    continue
            last[end + 1] = found
        ids, at = [], len(text)
        while at:
            token, length = last[at]
            ids.append(token)
            at -= length
        return ids[::-1]


class PrefixTextEncoder(TextEncoder):
    """Encodes texts with :class:`PrefixEncoder`, remembering the pieces it has seen."""

    def __init__(self, text: str):
        super().__init__(text)
        self.pieces = PrefixEncoder(self.definition)
        self.known: dict[str, list[int]] = {}
        self.split = regex.compile(SPLIT).findall

    def whole(self, texts: list[str]) -> list[np.ndarray]:
        added = self.definition.added
        marks = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        out = []
        for text in texts:
            parts = marks.split(text) if marks else [text]
            ids = [[added[part]] if i % 2 else self._piece_ids(self.split(part)) for i, part in enumerate(parts)]
            out.append(np.array([i for part in ids for i in part], np.int32))
        return out

    def _piece_ids(self, pieces: list[str]) -> list[int]:
        known, ids = self.known, []
        for piece in pieces:
            found = known.get(piece)
            if found is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                found = known[piece] = self.pieces.encode(piece)
            ids += found
        return ids

    def chunk_ids(self, chunks: pa.Array, after_space: bool) -> tuple[np.ndarray, np.ndarray]:
        space, ids, counts = " " * after_space, [], []
        for chunk in chunks.to_pylist():
            before = len(ids)
            ids += self._piece_ids([space + chunk] if chunk.isalpha() else self.split(space + chunk))
            counts.append(len(ids) - before)
        return np.array(ids, np.int32), np.array(counts, np.int64)


def token_bytes(definition: Definition) -> pa.Array:
    """The bytes of each id."""
    to_byte = {c: b for b, c in enumerate(byte_characters())}
    names = {i: t for t, i in (definition.vocabulary | definition.added).items()}
    tokens = [names.get(i, "") for i in range(max(names) + 1)]
    return pa.array([bytes(map(to_byte.get, t)) if all(c in to_byte for c in t) else t.encode() for t in tokens], pa.large_binary())


def encode(docs: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """Add ``ids`` (array of int), the byte-level BPE encoding of each whole text.

    ``tokenizer_path`` is a JSON file of the tokenizers library with a
    byte-level BPE model; the driver reads it and sends it to the tasks.
    Marks of the file's added tokens become their ids, as in the library.
    A null or empty text gives an empty array. An input column named ``ids``
    is replaced.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(PrefixTextEncoder, definition.value)
        for batch in steps(batches, text):
            flat, sizes = encoder.encode(batch[text])
            ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            yield extend(batch, {"ids": pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))})

    return docs.mapInArrow(run, with_fields(docs, "ids array<int>"))


def decode(docs: DataFrame, tokenizer_path: str, ids: str = "ids", output: str = "decoded") -> DataFrame:
    """Add ``output``, the text of the array column ``ids``, special tokens included.

    Bytes that are not valid UTF-8 give U+FFFD. Null ids give an empty text.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_bytes(Definition(definition.value))
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                arrays = pc.fill_null(part[ids], pa.scalar([], part[ids].type))
                lengths = pc.list_value_length(arrays).to_numpy(zero_copy_only=False)
                pieces = table.take(arrays.flatten())
                offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64))
                joined = pc.binary_join(pa.LargeListArray.from_arrays(offsets, pieces), pa.scalar(b"", pa.large_binary()))
                yield extend(part, {output: pa.array([x.decode("utf-8", "replace") for x in joined.to_pylist()], pa.string())})

    return docs.mapInArrow(run, with_fields(docs, f"{output} string"))
