"""Language-model scores from a compact n-gram trie spread over shards.

The first level of the trie is the vocabulary, the second holds the words seen
after each one, the third those seen after each pair of words. Successors are
kept relative to their context as a rising sequence in Elias-Fano form, beside
quantised smoothed probabilities. Probabilities use absolute discounting: what
is taken from the seen successors of a context goes to all words in proportion
to their probability after the shorter context, and in the end to their own
frequency.

The trie is never gathered in one place. Each shard builds the part for its
contexts from the counts that the blocks of documents send, and answers the
same blocks' look-ups (see :mod:`topicpulse.llm.blocks`).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from topicpulse.llm.blocks import MESSAGE, ask, deal, hash_words, mix, pack_messages, split_by_shard, told, unpack
from topicpulse.llm.columns import binary, with_fields

#: Taken from the count of every seen pair and triple of words.
DISCOUNT = 0.75

#: Steps of the quantised probabilities in a factor of ten.
STEPS = 4000

#: Bits of a successor's hash within its context.
SUCCESSOR_BITS = 40

#: Bytes of text in a block; pairs and triples of tokens take more room than the text itself.
BLOCK_BYTES = 12_000_000

#: The successors of a context are spread over one more part for each so many occurrences.
PART_COUNT = 2_000_000

#: Kinds of messages about the successors of one word and of two.
PAIRS, TRIPLES = 1, 3

_START, _END = np.uint64(0x5354415254), np.uint64(0x454E44)


class EliasFano:
    """Rising integers below ``universe`` in about ``2 + log2(universe / n)`` bits each.

    The low bits are stored in whole bytes; the high bits in a bitmap with a
    one for each value and a zero after each high part.
    """

    def __init__(self, low: np.ndarray, high: np.ndarray, n: int, universe: int):
        self.low, self.high, self.n, self.universe = low, high, n, universe
        self.bytes = self.low_bytes(n, universe)
        # Where the values of each high part begin: zeros are its ends.
        zeros = np.flatnonzero(np.unpackbits(high, bitorder="little")[: n + (universe >> (8 * self.bytes)) + 1] == 0)
        self.starts = np.concatenate([[0], zeros - np.arange(len(zeros))])

    @staticmethod
    def low_bytes(n: int, universe: int) -> int:
        return max(0, (max(1, universe // max(1, n)).bit_length() + 3) // 8)

    @classmethod
    def encode(cls, values: np.ndarray, universe: int) -> EliasFano:
        values, n = values.astype(np.uint64), len(values)
        width = cls.low_bytes(n, universe)
        low = values.view(np.uint8).reshape(-1, 8)[:, :width]
        upper = (values >> np.uint64(8 * width)).astype(np.int64) if width < 8 else np.zeros(n, np.int64)
        bits = np.zeros(n + (universe >> (8 * width)) + 1, bool)
        bits[upper + np.arange(n)] = True
        return cls(np.ascontiguousarray(low), np.packbits(bits, bitorder="little"), n, universe)

    def get(self, at: np.ndarray) -> np.ndarray:
        """The values at the given places."""
        padded = np.zeros((len(at), 8), np.uint8)
        padded[:, : self.bytes] = self.low[at]
        upper = np.searchsorted(self.starts, at, side="right") - 1
        return padded.view(np.uint64)[:, 0] | (upper.astype(np.uint64) << np.uint64(8 * self.bytes))

    def find(self, values: np.ndarray) -> np.ndarray:
        """The place of each value, or -1: a binary search among those of equal high part."""
        shift = np.uint64(8 * self.bytes)
        upper = (values >> shift).astype(np.int64)
        low, high = self.starts[upper], self.starts[upper + 1]
        stored = np.zeros((self.n + 1, 8), np.uint8)
        stored[: self.n, : self.bytes] = self.low
        rest, lows = stored.view(np.uint64)[:, 0], values & ((np.uint64(1) << shift) - np.uint64(1))
        end = high.copy()
        while (low < high).any():
            middle = (low + high) // 2
            right = (rest[middle] < lows) & (low < high)
            low, high = np.where(right, middle + 1, low), np.where(right, high, np.minimum(high, middle))
        return np.where((low < end) & (rest[low] == lows), low, -1)


def quantise(probability: np.ndarray) -> np.ndarray:
    """Logarithms in steps; 0 stands for a probability of zero."""
    with np.errstate(divide="ignore"):
        steps = 1 - np.log10(probability) * STEPS
    return np.where(probability > 0, np.clip(np.rint(steps), 1, 65535), 0).astype(np.uint16)


def restore(codes: np.ndarray) -> np.ndarray:
    return np.where(codes > 0, 10.0 ** ((1.0 - codes) / STEPS), 0.0)


class Trie:
    """Contexts of one length, and pointers to the successors of each."""

    def __init__(self, contexts: np.ndarray, totals: np.ndarray, owner: np.ndarray, successors: np.ndarray, counts: np.ndarray, parts: np.ndarray):
        """``owner`` and ``successors`` rise together; ``totals`` are the contexts' counts in the corpus."""
        self.contexts = contexts
        sizes = np.bincount(owner, minlength=len(contexts))
        self.pointers = EliasFano.encode(np.concatenate([[0], np.cumsum(sizes)]), len(owner) + 1)
        self.successors = EliasFano.encode((owner.astype(np.uint64) << np.uint64(SUCCESSOR_BITS)) | successors, max(1, len(contexts)) << SUCCESSOR_BITS)
        self.probabilities = quantise((counts - DISCOUNT) / totals[owner])
        # What is left for unseen successors; parts of a very frequent context each speak for all of it.
        self.backoff = quantise(np.minimum(1.0, DISCOUNT * np.maximum(sizes * parts, 1) / np.maximum(totals, 1)))

    def look_up(self, context: np.ndarray, successor: np.ndarray) -> np.ndarray:
        """The quantised probability of each successor within its context, 0 if it was not seen."""
        place = self.successors.find((context.astype(np.uint64) << np.uint64(SUCCESSOR_BITS)) | successor)
        found = place >= 0
        codes = np.zeros(len(context), np.uint16)
        codes[found] = self.probabilities[place[found]]
        return codes


class Block:
    """The tokens of a block of texts: words and an end mark for each text."""

    def __init__(self, texts: list[bytes], learn: np.ndarray):
        hashes, counts = hash_words(texts, lower=True)
        self.counts = counts + 1
        ends = np.cumsum(self.counts)
        self.tokens = np.insert(hashes, np.cumsum(counts), _END)
        self.learn = np.repeat(learn, self.counts)
        self.words, self.word = np.unique(self.tokens, return_inverse=True)
        before = np.append(_START, self.tokens[:-1])
        before[ends[:-1]] = _START
        self.before = before
        self.starts = ends - self.counts

    def one_before(self, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The word before each token, or the start of its text, and how often the corpus has it.

        ``known`` holds the corpus count of each of :attr:`words`.
        """
        total = np.append(0, known[self.word[:-1]])
        total[self.starts] = known[np.searchsorted(self.words, _END)]  # every text ends once, so ends also count the starts
        return self.before, total

    def two_before(self, total: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pair before each token, which may begin with the start of the text, and how often the corpus has it.

        The count is taken back from the pair's own probability ``seen`` and
        its context's ``total``, so it is as exact as the quantised steps. The
        first token of a text has no pair before it.
        """
        names = np.append(_START, mix(mix(self.before) + self.tokens)[:-1])
        count = np.append(0, np.where(seen > 0, np.rint(seen * total + DISCOUNT), 0)[:-1]).astype(np.int64)
        count[self.starts] = 0
        return names, count

    def successors(self, context: np.ndarray, total: np.ndarray, shards: int):
        """Distinct tokens after each context as messages' parts for each shard, and the place of each token among them.

        ``context`` and ``total`` have the context of each token and its
        corpus count. What follows a context that was never learnt is not
        looked up.
        """
        parts = 1 + total // PART_COUNT
        slice_ = (mix(self.tokens) >> np.uint64(20)) % parts.astype(np.uint64)
        group = mix(context + slice_ * np.uint64(0x9E3779B97F4A7C15))
        successor = self.tokens & np.uint64((1 << SUCCESSOR_BITS) - 1)
        asked = np.flatnonzero(total > 0)
        order = asked[np.lexsort((successor[asked], group[asked]))]
        g, s = group[order], successor[order]
        new = np.append(True, (g[1:] != g[:-1]) | (s[1:] != s[:-1]))[: len(g)]
        first = np.flatnonzero(new)
        place = np.full(len(self.tokens), -1, np.int64)
        place[order] = np.cumsum(new) - 1
        learnt = np.add.reduceat(self.learn[order].astype(np.int64), first) if len(first) else np.zeros(0, np.int64)
        g, s = g[first], s[first]
        heads = np.flatnonzero(np.append(True, g[1:] != g[:-1])[: len(g)])
        sizes = np.diff(np.append(heads, len(g)))
        totals, parts = total[order][first][heads], parts[order][first][heads]
        borders = split_by_shard(g[heads], shards)
        ends = np.append(0, np.cumsum(sizes))
        messages = []
        for shard, (a, b) in enumerate(zip(borders, borders[1:])):
            if b > a:
                x, y = ends[a], ends[b]
                low, high = (s[x:y] & np.uint64(0xFFFFFFFF)).astype("u4"), (s[x:y] >> np.uint64(32)).astype("u1")
                small = np.minimum(learnt[x:y], 255).astype("u1")
                large = learnt[x:y][small == 255]
                messages.append((shard, [g[heads[a:b]], totals[a:b], parts[a:b].astype("u4"), sizes[a:b].astype("u4"), low, high, small, large]))
        return messages, place, sizes


_SUCCESSOR_TYPES = ["u8", "i8", "u4", "u4", "u4", "u1", "u1", "i8"]


def _answer_words(messages: pa.Table) -> pa.Table:
    sent = unpack(messages, 0, ["u8", "i8"])
    words, place = np.unique(np.concatenate([w for w, _ in sent.values()]), return_inverse=True)
    counts = np.bincount(place, np.concatenate([c for _, c in sent.values()]), len(words)).astype(np.int64)
    out, at = [(-1, next(iter(sent))[0], 2, [np.array([counts.sum(), (counts > 0).sum()])])], 0
    for (shard, block), (own, _) in sent.items():
        out.append((block, shard, 0, [counts[place[at : at + len(own)]]]))
        at += len(own)
    return pack_messages(out)


def _answer_successors(messages: pa.Table, kind: int) -> pa.Table:
    sent = unpack(messages, kind, _SUCCESSOR_TYPES)
    contexts = np.unique(np.concatenate([m[0] for m in sent.values()]))
    totals, parts = np.zeros(len(contexts), np.int64), np.ones(len(contexts), np.int64)
    keys, counts, asked = [], [], []
    for group, total, part, sizes, low, high, small, large in sent.values():
        at = np.searchsorted(contexts, group)
        totals[at], parts[at] = total, part
        successor = low.astype(np.uint64) | (high.astype(np.uint64) << np.uint64(32))
        owner, count = np.repeat(at, sizes), small.astype(np.int64)
        count[small == 255] = large
        seen = count > 0
        keys.append((owner[seen].astype(np.uint64) << np.uint64(SUCCESSOR_BITS)) | successor[seen])
        counts.append(count[seen])
        asked.append((at, owner, successor))
    keys, counts = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    keys, counts = keys[first], np.add.reduceat(counts, first) if len(first) else counts
    trie = Trie(contexts, totals, (keys >> np.uint64(SUCCESSOR_BITS)).astype(np.int64), keys & np.uint64((1 << SUCCESSOR_BITS) - 1), counts, parts)
    return pack_messages((block, shard, kind, [trie.look_up(owner, successor), trie.backoff[at]]) for (shard, block), (at, owner, successor) in zip(sent, asked))


def _tell_totals(words: DataFrame, blocks: int) -> DataFrame:
    """Tokens and distinct tokens of what was learnt from: one row per shard, summed up and sent to every block."""

    def run(messages: pa.Table) -> pa.Table:
        total = sum(parts[0] for parts in unpack(messages, 2, ["i8"]).values())
        return pack_messages((block, -1, 2, [total]) for block in range(blocks))

    return words.where("kind = 2").groupBy("kind").applyInArrow(run, MESSAGE)


def score(docs: DataFrame, learn: Column, text: str = "text") -> DataFrame:
    """Score whole texts with a model learnt from the rows where ``learn`` is true.

    A text's tokens are its words (runs without ASCII white space, A-Z folded)
    and one end. Adds ``n_tokens``, ``n_known`` (tokens that occur in what was
    learnt from), ``train_tokens`` (all tokens learnt from), ``base_score``
    (log10 probability by single tokens, half a count added to each and to one
    unknown token) and ``score`` (log10 probability by the model). A null or
    empty text is its end alone. With nothing to learn from, both scores take
    every token as the unknown one.
    """
    blocks, shards = deal(docs.withColumn("_learn", F.coalesce(learn, F.lit(False))), text, BLOCK_BYTES)

    def read(table: pa.Table) -> Block:
        return Block(binary(table[text].combine_chunks()), table["_learn"].to_numpy())

    def ask_words(table: pa.Table) -> pa.Table:
        block = read(table)
        counts = np.bincount(block.word, block.learn, len(block.words)).astype(np.int64)
        borders = split_by_shard(block.words, shards)
        sender = table["_block"][0].as_py()
        return pack_messages((s, sender, 0, [block.words[a:b], counts[a:b]]) for s, (a, b) in enumerate(zip(borders, borders[1:])) if b > a)

    def corpus_counts(messages: pa.Table) -> np.ndarray:
        answers = unpack(messages, 0, ["i8"])
        return np.concatenate([np.zeros(0, np.int64), *(answers[k][0] for k in sorted(answers, key=lambda k: k[1]))])

    def probabilities(block: Block, messages: pa.Table, kind: int, context: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of each token after its context, and what the context leaves to the shorter one."""
        _, place, sizes = block.successors(context, total, shards)
        answers = unpack(messages, kind, ["u2", "u2"])
        in_order = [answers[k] for k in sorted(answers, key=lambda k: k[1])]
        seen = restore(np.concatenate([np.zeros(0, np.uint16), *(a for a, _ in in_order)]))
        left = np.repeat(restore(np.concatenate([np.zeros(0, np.uint16), *(b for _, b in in_order)])), sizes)
        # Tokens that were not looked up have the last place: nothing seen, all left.
        return np.append(seen, 0.0)[place], np.append(left, 1.0)[place]

    def ask_pairs(table: pa.Table, messages: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pack_messages([])
        block, sender = read(table), table["_block"][0].as_py()
        questions = block.successors(*block.one_before(corpus_counts(messages)), shards)[0]
        return pack_messages((shard, sender, PAIRS, parts) for shard, parts in questions)

    def ask_triples(table: pa.Table, messages: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pack_messages([])
        block, sender = read(table), table["_block"][0].as_py()
        word, total = block.one_before(corpus_counts(messages))
        seen, _ = probabilities(block, messages, PAIRS, word, total)
        questions = block.successors(*block.two_before(total, seen), shards)[0]
        return pack_messages((shard, sender, TRIPLES, parts) for shard, parts in questions)

    def finish(table: pa.Table, messages: pa.Table) -> pa.Table:
        if not table.num_rows:
            return empty
        block, known = read(table), corpus_counts(messages)
        tokens, distinct = (int(x) for x in unpack(messages, 2, ["i8"])[(table["_block"][0].as_py(), -1)][0])
        count = known[block.word]
        single = (count + 0.5) / (tokens + 0.5 * (distinct + 1))
        word, total = block.one_before(known)
        seen, left = probabilities(block, messages, PAIRS, word, total)
        probability = seen + left * single
        seen, left = probabilities(block, messages, TRIPLES, *block.two_before(total, seen))
        probability = seen + left * probability
        add = lambda values: np.add.reduceat(values, block.starts)
        new = {
            "n_tokens": block.counts,
            "n_known": add((count > 0).astype(np.int64)),
            "train_tokens": np.full(len(block.counts), tokens),
            "base_score": add(np.log10(single)),
            "score": add(np.log10(probability)),
        }
        return pa.Table.from_arrays([pa.array(new[n]) if n in new else table[n] for n in schema.names], names=schema.names)

    schema = with_fields(docs, "n_tokens long, n_known long, train_tokens long, base_score double, score double")
    empty = to_arrow_schema(schema).empty_table()
    words = ask(blocks, ask_words, _answer_words)
    totals = _tell_totals(words, shards)
    pairs = ask(blocks, ask_pairs, lambda messages: _answer_successors(messages, PAIRS), words)
    triples = ask(blocks, ask_triples, lambda messages: _answer_successors(messages, TRIPLES), words.unionByName(pairs))
    return told(blocks, words.unionByName(pairs).unionByName(triples).unionByName(totals), finish, schema)
