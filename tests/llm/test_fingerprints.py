"""Edit-sensitive fingerprints against a plain version, and on texts without spaces."""

import random
import re
from collections import defaultdict

import pytest
import xxhash
from llm_texts import ODD_TEXTS

from topicpulse.llm import order_minhash

HAN = "一-鿿"


def split(text):
    """Words of up to 24 letters; single characters of longer words and of Chinese text."""
    pieces = re.findall(rf"[{HAN}]|[^\s{HAN}]+", text, re.ASCII)
    return [x for p in pieces for x in ([p] if len(p) <= 24 else p)] or [""]


def chained(parts):
    """The upper half of a hash over several values."""
    seed = 42
    for part in parts:
        seed = xxhash.xxh64_intdigest(part, seed)
    return seed >> 32, seed


def long(n):
    return n.to_bytes(8, "little")


def plain_signature(text):
    words, seen, bins = split(text), defaultdict(int), defaultdict(list)
    for i, word in enumerate(words):
        run, _ = chained(w.encode() for w in words[i : i + (5 if len(word) == 1 else 2)])
        numbered, _ = chained([long(run), seen[run].to_bytes(4, "little")])
        seen[run] += 1
        bins[numbered >> 25].append((numbered, i))
    signature = {}
    for b, runs in bins.items():
        in_order = sorted(sorted(runs)[:2], key=lambda run: run[1])
        signature[b] = chained(long(run) for run, _ in in_order)[1] >> 39
    return signature


def plain_likeness(a, b):
    return sum(a.get(k) == v for k, v in b.items()) / len(a.keys() | b.keys())


@pytest.mark.parametrize("range_bytes", [3000, 16_000_000])
def test_equals_the_plain_version(stored, monkeypatch, range_bytes):
    monkeypatch.setattr(order_minhash.with_next, "__defaults__", (range_bytes,))
    rng = random.Random(3)
    han = lambda n: "".join(chr(0x4E00 + rng.randint(0, 500)) for _ in range(n))
    texts = [" ".join(f"w{rng.randint(0, 99)}" for _ in range(rng.randint(0, 300))) for _ in range(30)]
    texts += [han(300), f"Spark{han(20)} v4 {han(3)}", "x" * 25, "ab" * 400, "a b " * 5000, *ODD_TEXTS]
    rows = {r.doc_id: r for r in order_minhash.compare_with_edit(stored(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        text, following = text or "", texts[i - 1] or ""
        half = len(text) // 2
        own, edited, after = (plain_signature(t) for t in (text, text[: len(text) - half] + following[:half], following))
        assert rows[i].fingerprint == "".join(f"{b << 25 | own[b]:08X}" for b in sorted(own))
        assert (rows[i].near_edited, rows[i].near_next) == pytest.approx((plain_likeness(own, edited), plain_likeness(own, after)))


def test_half_replaced_texts_without_spaces_stay_near(stored):
    rng = random.Random(8)
    texts = [(i, "".join(chr(0x4E00 + rng.randint(0, 3000)) for _ in range(400))) for i in range(200)]
    rows = order_minhash.compare_with_edit(stored(texts, "doc_id long, text string")).collect()
    assert len(rows) == 200 and all(r.near_edited > r.near_next for r in rows)
