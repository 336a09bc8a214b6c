"""Language identification with a filter that names all languages of an n-gram.

For every language, the n-grams found in a fair share of its texts go into a
Bloom filter. The filters lie side by side, one bit for each language in every
slot, so one look-up gives the set of languages that know an n-gram. A text's
hits are counted per language and corrected for the filter's false positives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicpulse.llm.blocks import mix
from topicpulse.llm.columns import extend, steps, with_fields
from topicpulse.llm.sampling import per_label
from topicpulse.llm.tokens import LETTER, character_classes
from topicpulse.session import materialize

#: Characters in an n-gram; letters in lower case, anything else as a space.
GRAM = 4

#: An n-gram belongs to a language if at least this share of its texts has it.
SHARE = 0.02

PROBES = 3

#: Characters of text judged at once; their n-grams take some fifty times the room.
STEP_CHARS = 1_000_000

#: What a text without letters gets.
UNDETERMINED = "und"


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All n-grams as 64-bit values, the text of each, and whether each text has a letter."""
    joined = "".join(f" {t.lower()}   " for t in texts)
    points = np.frombuffer(joined.encode("utf-32-le", "replace"), "<u4")
    letter = character_classes()[points] == LETTER
    points = np.where(letter, points, 32).astype(np.uint64)
    lengths = np.array([len(t.lower()) + 4 for t in texts], np.int64)
    owner = np.repeat(np.arange(len(texts)), lengths)
    value = points[: len(points) - GRAM + 1].copy()
    for i in range(1, GRAM):
        value = value * np.uint64(0x110001) + points[i : len(points) - GRAM + 1 + i]
    some = letter[: len(value)] | letter[1 : len(value) + 1]  # begins in or right before a word
    return mix(value[some]), owner[: len(value)][some], np.bincount(owner[letter], minlength=len(texts)) > 0


@dataclass
class LanguageFilter:
    """``slots`` has a row for every 64 languages; bit ``i`` of a slot stands for language ``i`` of the row."""

    languages: list[str]
    slots: np.ndarray

    @classmethod
    def build(cls, known: dict[str, np.ndarray]) -> LanguageFilter:
        languages = sorted(known)
        largest = max([1, *map(len, known.values())])
        slots = np.zeros((-(-len(languages) // 64), 1 << (16 * largest).bit_length()), np.uint64)
        for i, language in enumerate(languages):
            for at in cls._places(known[language], slots.shape[1]):
                slots[i // 64][np.unique(at)] |= np.uint64(1 << (i % 64))
        return cls(languages, slots)

    @staticmethod
    def _places(values: np.ndarray, size: int) -> Iterator[np.ndarray]:
        for probe in range(PROBES):
            yield ((values * np.uint64(2 * probe + 1) >> np.uint64(7 * probe)) & np.uint64(size - 1)).astype(np.int64)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        values, owner, has_letter = grams([t or "" for t in texts])
        total = np.maximum(np.bincount(owner, minlength=len(texts)), 1)
        best, choice = np.full(len(texts), -1.0), np.zeros(len(texts), np.int64)
        for row, slots in enumerate(self.slots):
            sets = np.full(len(values), ~np.uint64(0))
            for at in self._places(values, len(slots)):
                sets &= slots[at]
            for i in range(64 * row, min(len(self.languages), 64 * row + 64)):
                bit = np.uint64(i % 64)
                hits = np.bincount(owner, (sets >> bit) & np.uint64(1), len(texts))
                wrong = float(((slots >> bit) & np.uint64(1)).mean()) ** PROBES
                share = np.clip((hits / total - wrong) / (1 - wrong), 0, 1) if wrong < 1 else np.zeros(len(texts))
                better = share > best
                best[better], choice[better] = share[better], i
        names = [self.languages[c] if ok and self.languages else UNDETERMINED for c, ok in zip(choice, has_letter)]
        return names, np.where(has_letter, np.maximum(best, 0), 0.0)


def learn(docs: DataFrame, label: str = "lang", text: str = "text", texts_per_language: int = 3000) -> LanguageFilter:
    """Learn the n-grams of each language from a sample of labelled texts of bounded size.

    The sample is drawn from distinct texts, so a group of copies counts once.
    Rows with a null text or label are left out. What reaches the driver is
    bounded by the texts' mean length over :data:`SHARE`, per language.
    """
    labelled = docs.where(F.col(text).isNotNull() & F.col(label).isNotNull()).select(F.col(label).alias("label"), F.xxhash64(text).alias("key"), F.col(text).alias("text"))
    chosen = per_label(labelled.select("label", "key").distinct(), "label", F.col("key"), texts_per_language)
    rows = materialize(labelled.join(F.broadcast(chosen), ["label", "key"], "left_semi").dropDuplicates(["label", "key"]), "language-sample")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "text", STEP_CHARS):
            labels, texts = np.array(batch["label"].to_pylist(), object), batch["text"].to_pylist()
            for name in sorted(set(labels)):
                values, owner, _ = grams([texts[i] for i in np.flatnonzero(labels == name)])
                order = np.lexsort((owner, values))
                values, owner = values[order], owner[order]
                once = np.append(True, (values[1:] != values[:-1]) | (owner[1:] != owner[:-1]))[: len(values)]
                found, texts_with = np.unique(values[once], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(found), pa.string()), pa.array(found.view(np.int64)), pa.array(texts_with)], names=["label", "gram", "texts"])

    sizes = rows.groupBy("label").count()
    frequent = rows.mapInArrow(run, "label string, gram long, texts long").groupBy("label", "gram").agg(F.sum("texts").alias("texts"))
    kept = frequent.join(F.broadcast(sizes), "label").where(F.col("texts") >= F.greatest(F.col("count") * SHARE, F.lit(1))).select("label", "gram").toPandas()
    known = {row["label"]: np.zeros(0, np.uint64) for row in sizes.collect()}
    return LanguageFilter.build(known | {name: group["gram"].to_numpy().view(np.uint64) for name, group in kept.groupby("label")})


def identify(docs: DataFrame, model: LanguageFilter, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``: the language that knows most of the text's n-grams, and the share it knows.

    A null text or one without a letter gives ``und`` and 0, as does any text
    if no language was learnt. Equal shares go to the first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, text, STEP_CHARS):
            names, score = shared.value.predict(batch[text].to_pylist())
            yield extend(batch, {"lang_pred": pa.array(names, pa.string()), "score": pa.array(score)})

    return docs.mapInArrow(run, with_fields(docs, "lang_pred string, score double"))


def learn_and_identify(docs: DataFrame, held_out: Column, label: str = "lang", text: str = "text") -> DataFrame:
    """:func:`identify` with a filter learnt from the rows that aren't ``held_out``."""
    return identify(docs, learn(docs.where(~held_out), label, text), text)
