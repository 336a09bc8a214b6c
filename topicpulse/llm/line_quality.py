"""Text quality from a linear-chain conditional random field over lines.

Each line is good or bad, judged by its own features, those of its neighbours
and the labels next to it. A text's quality is the mean probability that its
lines are good, weighted by their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicpulse.llm.columns import binary, extend, steps, with_fields
from topicpulse.llm.sampling import per_label

UPPER, LOWER, DIGIT, STOP, SYMBOL, BLANK = range(6)


def _byte_classes() -> np.ndarray:
    classes = np.full(256, SYMBOL, np.uint8)
    classes[[*range(0x61, 0x7B), *range(0x80, 0x100)]] = LOWER  # bytes of letters outside ASCII, mostly
    classes[0x41:0x5B], classes[0x30:0x3A] = UPPER, DIGIT
    classes[list(b".,;:'\"()-")], classes[[0x20, *range(9, 14)]] = STOP, BLANK
    return classes


_CLASSES = _byte_classes()

FEATURES = ("length", "upper", "digits", "stops", "symbols", "word length", "repeated words", "alternating words", "capitals", "single characters", "not ASCII")


def line_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line, its length in bytes, and the number of lines of each text (one at least)."""
    counts = np.array([t.count(b"\n") + 1 for t in texts], np.int64)
    data = np.frombuffer(b"\n".join(texts) + b"\n" + bytes(8), np.uint8)
    ends = np.flatnonzero(data[:-8] == 10)
    starts = np.append(0, ends[:-1] + 1)
    kind = _CLASSES[data[:-8]]

    def per_line(marks: np.ndarray) -> np.ndarray:
        total = np.append(0, np.cumsum(marks, dtype=np.int64))
        return (total[ends] - total[starts]).astype(float)

    length = (ends - starts).astype(float)
    upper, lower, digits, stops, symbols = (per_line(kind == k) for k in (UPPER, LOWER, DIGIT, STOP, SYMBOL))
    blank = kind == BLANK
    begins = np.flatnonzero(~blank & np.append(True, blank[:-1]))
    stops_at = np.flatnonzero(~blank & np.append(blank[1:], True)) + 1
    size = stops_at - begins
    # Words count as equal if their length and their first eight bytes agree.
    heads = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))[begins]
    heads = heads & np.where(size < 8, (np.uint64(1) << (8 * np.minimum(size, 7)).astype(np.uint64)) - np.uint64(1), ~np.uint64(0))
    line = np.searchsorted(ends, begins)

    def same_as(back: int) -> np.ndarray:
        same = np.zeros(len(begins))
        same[back:] = (heads[back:] == heads[: len(heads) - back]) & (size[back:] == size[: len(size) - back]) & (line[back:] == line[: len(line) - back])
        return np.bincount(line, same, len(ends))

    words = np.maximum(np.bincount(line, minlength=len(ends)), 1)
    letters, filled = np.maximum(upper + lower, 1), np.maximum(length, 1)
    features = np.stack([
        np.log1p(length) / 8, upper / letters, digits / filled, stops / filled, symbols / filled, np.log1p(letters / words) / 3,
        same_as(1) / words, same_as(2) / words, np.bincount(line, kind[begins] == UPPER, len(ends)) / words,
        np.bincount(line, size == 1, len(ends)) / words, per_line(data[:-8] >= 0x80) / filled,
    ], 1)
    return features, length, counts


def with_neighbours(features: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Features of each line, the line before and the line after it in the same text, and a constant."""
    ends = np.cumsum(counts)
    before, after = np.roll(features, 1, 0), np.roll(features, -1, 0)
    before[ends - counts], after[ends - 1] = 0, 0
    return np.hstack([features, before, after, np.ones((len(features), 1))])


@dataclass
class LineModel:
    """``weights`` favour a good line over a bad one; ``links[a, b]`` favours label b after a."""

    weights: np.ndarray
    links: np.ndarray

    def marginals(self, inputs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability that each line is good, and the expected number of each pair of labels."""
        order = np.argsort(-counts, kind="stable")  # longest first: step t works on the first texts only
        starts, sizes = (np.cumsum(counts) - counts)[order], counts[order]
        emission = np.stack([np.zeros(len(inputs)), inputs @ self.weights], 1)
        emission = np.exp(emission - emission.max(1, keepdims=True))
        link = np.exp(self.links - self.links.max())
        forward, backward = np.empty_like(emission), np.ones_like(emission)
        active = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), side="left")
        for t, n in enumerate(active):
            at = starts[:n] + t
            forward[at] = emission[at] * (forward[at - 1] @ link if t else 1)
            forward[at] /= forward[at].sum(1, keepdims=True)
        pairs = np.zeros((2, 2))
        for t in range(len(active) - 1, 0, -1):
            at = starts[: active[t]] + t
            later = emission[at] * backward[at]
            backward[at - 1] = later @ link.T
            backward[at - 1] /= backward[at - 1].sum(1, keepdims=True)
            joint = forward[at - 1][:, :, None] * link * later[:, None, :]
            pairs += (joint / joint.sum((1, 2), keepdims=True)).sum(0)
        both = forward * backward
        return both[:, 1] / both.sum(1), pairs

    def quality(self, texts: list[bytes]) -> np.ndarray:
        features, length, counts = line_features(texts)
        good, _ = self.marginals(with_neighbours(features, counts), counts)
        weight, starts = np.maximum(length, 1), np.cumsum(counts) - counts
        return np.clip(np.add.reduceat(good * weight, starts) / np.add.reduceat(weight, starts), 0, 1)


def fit(inputs: np.ndarray, counts: np.ndarray, labels: np.ndarray, rounds: int = 150, penalty: float = 1e-3) -> LineModel:
    """Maximise the likelihood of line labels by adaptive gradient steps; every line has its text's label."""
    line_labels = np.repeat(labels, counts).astype(float)
    starts = np.cumsum(counts) - counts
    inside = np.ones(len(line_labels), bool)
    inside[starts] = False
    later = np.flatnonzero(inside)
    seen = np.zeros((2, 2))
    np.add.at(seen, (line_labels[later - 1].astype(int), line_labels[later].astype(int)), 1)
    model = LineModel(np.zeros(inputs.shape[1]), np.zeros((2, 2)))
    values, mean, spread = np.zeros(inputs.shape[1] + 4), 0.0, 0.0
    for step in range(1, rounds + 1):
        good, pairs = model.marginals(inputs, counts)
        slope = np.concatenate([inputs.T @ (line_labels - good), (seen - pairs).ravel()]) / len(line_labels) - penalty * values
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        values = values + 0.2 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        model = LineModel(values[:-4], values[-4:].reshape(2, 2))
    return model


def learn(docs: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality", text: str = "text", texts_per_label: int = 2000, chain_lines: int = 100) -> LineModel:
    """Fit a model to a bounded sample of labelled texts.

    ``labels`` has ``key`` and ``label`` (0 or 1); other values and nulls are
    left out. All lines of the sampled texts are used; those of a long text enter
    as several chains of ``chain_lines``. Without both labels, the model knows
    nothing and gives 0.5.
    """
    chosen = per_label(labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(key, F.col(label).cast("int").alias("_label")), "_label", F.col(key), texts_per_label)
    rows = docs.select(key, F.coalesce(text, F.lit("")).alias("text")).join(F.broadcast(chosen), key).select("text", "_label")  # bounded by the sample's size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "text"):
            features, _, counts = line_features(binary(batch["text"]))
            inputs, ends, out, label = with_neighbours(features, counts).astype(np.float32), np.cumsum(counts), [], []
            for end, n, quality in zip(ends, counts, batch["_label"].to_pylist()):
                chains = [inputs[i : min(end, i + chain_lines)].tobytes() for i in range(end - n, end, chain_lines)]
                out, label = out + chains, label + [quality] * len(chains)
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary()), pa.array(label, pa.int32())], names=["inputs", "label"])

    width = 3 * len(FEATURES) + 1
    sample = sorted((bytes(r["inputs"]), r["label"]) for r in rows.mapInArrow(run, "inputs binary, label int").collect())
    if len({y for _, y in sample}) < 2:
        return LineModel(np.zeros(width), np.zeros((2, 2)))
    arrays = [np.frombuffer(x, np.float32).reshape(-1, width) for x, _ in sample]
    return fit(np.concatenate(arrays).astype(float), np.array([len(a) for a in arrays]), np.array([y for _, y in sample]))


def rate(docs: DataFrame, model: LineModel, text: str = "text") -> DataFrame:
    """Add ``score``, the quality of each whole text from 0 to 1. A null or empty text is one empty line."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, text):
            yield extend(batch, {"score": pa.array(shared.value.quality(binary(batch[text])))})

    return docs.mapInArrow(run, with_fields(docs, "score double"))
