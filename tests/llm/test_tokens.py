"""Encoding, packing and the token store against the tokenizers library."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from llm_texts import ODD_TEXTS
from tokenizers import Tokenizer

from topicpulse.llm import bpe, packing, token_store
from topicpulse.llm.tokens import MergingEncoder

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


def made_up_texts(n):
    rng = random.Random(3)
    parts = list(" \n\t\x85\xa0 'stéßabcTHE019.!?日́😀İΣ") + ["<|endoftext|>", "  ", " the", "'ll", "aaaa"]
    return ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(n)]


@pytest.mark.parametrize("encoder, file", [(MergingEncoder, FILES[0]), (MergingEncoder, FILES[1]), (bpe.PrefixTextEncoder, FILES[0])])
def test_ids_equal_the_library(tokenizer_dir, encoder, file):
    path = os.path.join(tokenizer_dir, file)
    texts = made_up_texts(3000) + [t or "" for t in ODD_TEXTS]
    with open(path, encoding="utf-8") as definition:
        flat, sizes = encoder(definition.read()).encode(pa.array(texts))
    want = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [x.tolist() for x in np.split(flat, np.cumsum(sizes)[:-1])] == [x.ids for x in want]


def test_encode_and_decode_round_trip(spark, stored, tokenizer_dir):
    docs = stored([(i, t, "clash") for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, ids string")
    path = os.path.join(tokenizer_dir, FILES[0])
    rows = bpe.decode(bpe.encode(docs, path), path).collect()
    assert {r.doc_id: r.decoded for r in rows} == {i: t or "" for i, t in enumerate(ODD_TEXTS)}
    assert bpe.encode(docs.limit(0), path).count() == 0


def test_first_fit_decreasing_equals_a_plain_search():
    rng = np.random.default_rng(1)
    for n in (0, 1, 7, 300):
        lengths = rng.integers(1, 65, n)
        room, want = [], {}
        for i in np.argsort(-lengths, kind="stable"):
            bin_ = next((b for b, free in enumerate(room) if free >= lengths[i]), len(room))
            room += [64] * (bin_ == len(room))
            want[i] = (bin_, 64 - room[bin_])
            room[bin_] -= lengths[i]
        sequence, offset = packing.first_fit_decreasing(lengths, 64)
        assert {i: (sequence[i], offset[i]) for i in range(n)} == want


def test_packing_places_every_token_once(stored, tokenizer_dir):
    texts = [*ODD_TEXTS, "word " * 3000]
    docs = stored([(i // 2, t) for i, t in enumerate(texts)], "doc_id long, text string")
    pieces = packing.token_pieces(docs, os.path.join(tokenizer_dir, FILES[0]), 64, 0)
    rows = packing.pack(pieces, 64, group_pieces=10).collect()
    library = Tokenizer.from_file(os.path.join(tokenizer_dir, FILES[0]))
    assert sum(r.length for r in rows) == sum(len(library.encode(t or "", add_special_tokens=False).ids) + 1 for t in texts)
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64
    assert packing.pack(pieces.limit(0), 64).count() == 0


def test_levels_give_any_id():
    rng = np.random.default_rng(2)
    for n in (1, 511, 512, 513, 5000):
        ids = (rng.integers(0, 1 << 32, n) >> rng.choice([0, 8, 16, 24, 28], n)).astype(np.uint32)
        levels = token_store.Levels(token_store.encode_levels(ids))
        at = rng.integers(0, n, 200)
        assert (levels.take(at) == ids[at]).all()
        for a, b in [(0, n), (0, 0), (n, n), *np.sort(rng.integers(0, n + 1, (50, 2)), 1)]:
            assert (levels.slice(int(a), int(b)) == ids[a:b]).all()


def test_store_round_trip(spark, stored, tokenizer_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(token_store, "SEGMENT_TOKENS", 20)
    path = os.path.join(tokenizer_dir, FILES[1])
    docs = stored([(100 - i, t) for i, t in enumerate(ODD_TEXTS)] + [(None, "no key")], "doc_id long, text string")
    token_store.write(docs, str(tmp_path / "store"), path, end_id=2)
    rows = token_store.read(spark, str(tmp_path / "store")).orderBy("start").collect()
    library = Tokenizer.from_file(path)
    want = [(None, "no key"), *[(100 - i, t) for i, t in reversed(list(enumerate(ODD_TEXTS)))]]
    start, all_ids = 0, []
    for row, (key, text) in zip(rows, want, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.key, row.start, row.n_tokens, row.ids) == (key, start, len(ids), ids)
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start, all_ids = start + len(ids), all_ids + ids
    asked = spark.createDataFrame([(p,) for p in (0, 5, 19, 20, 21, start - 1, start, -1, None)], "position long")
    found = {r.position: r.id for r in token_store.tokens_at(spark, str(tmp_path / "store"), asked).collect()}
    assert found == {p: all_ids[p] for p in (0, 5, 19, 20, 21, start - 1)}
