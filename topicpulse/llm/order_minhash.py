"""Document fingerprints that reflect edit distance: Order MinHash, in SQL functions only.

The words of a text are taken in overlapping runs. Where a script has no spaces
between words, or a word is very long, characters take the place of words, in
longer runs. Every run is hashed together with its occurrence number among equal
ones; hashes fall into a fixed number of bins. From each bin the runs of the
smallest hashes are selected, put back into text order and hashed together. So
two texts share a bin's value if they share these runs in the same order, which
edits and moved passages upset in proportion to their size.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bins of a fingerprint as a power of two, and runs selected from each.
BIN_BITS, SELECTED = 7, 2

#: Words in a run, and characters in one that starts with a single character.
RUN, CHARACTER_RUN = 2, 5

#: Letters of scripts written without spaces: Thai, Lao, Burmese, Khmer, and Chinese and Japanese characters.
UNSPACED = r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{2E80}-\x{A4CF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}"

#: A whole word of up to 24 other characters, or else one character.
WORD = rf"(?<![^\s{UNSPACED}])[^\s{UNSPACED}]{{1,24}}+(?![^\s{UNSPACED}])|\S"

#: Low bits of a sorted value that hold the position of a run: enough for every index of an array.
POSITION_BITS = 31

#: Bytes of text in one range of keys, on average.
RANGE_BYTES = 16_000_000


def with_signature(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``: an array with one 32-bit value for each bin that has runs, the bin in its highest bits.

    White space only separates words; a text without words has one empty word.
    """
    words, equal, heads, runs, chosen = (f"_{name}_{part}" for part in ("words", "equal", "heads", "runs", "chosen"))
    place = (1 << POSITION_BITS) - 1

    def at_place(hashed: Column, i: Column) -> Column:
        return F.shiftrightunsigned(hashed, 1).bitwiseAND(F.lit(~place)).bitwiseOR(i.cast("long"))

    def value(word: Column, i: Column) -> Column:
        run = lambda length: F.xxhash64(word, *[F.get(F.col(words), i + j) for j in range(1, length)])
        return at_place(F.when(F.char_length(word) == 1, run(CHARACTER_RUN)).otherwise(run(RUN)), i)

    def head(run: Column, i: Column) -> Column:
        """The index of a run that is the first of its equals in sorted order."""
        return F.when((i == 0) | (F.shiftright(F.get(F.col(equal), i - 1), POSITION_BITS) != F.shiftright(run, POSITION_BITS)), i)

    def numbered(start: Column, i: Column) -> Column:
        """Equal runs, each hashed again with its occurrence number."""
        end = F.coalesce(F.get(F.col(heads), i + 1), F.size(equal))
        run = lambda at: F.get(F.col(equal), at)
        return F.transform(F.sequence(start, end - 1), lambda at: at_place(F.xxhash64(F.shiftright(run(at), POSITION_BITS), at - start), run(at).bitwiseAND(F.lit(place))))

    def bin_of(run: Column) -> Column:
        return F.shiftright(run, 63 - BIN_BITS)

    def combine(run: Column, i: Column) -> Column:
        """At the first run selected from a bin, the hash of all of them in text order."""
        group = F.filter(F.array(*[F.get(F.col(chosen), i + j) for j in range(SELECTED)]), lambda x: bin_of(x) == bin_of(run))
        ordered = F.array_sort(F.transform(group, lambda x: F.struct(x.bitwiseAND(F.lit(place)).alias("at"), F.shiftright(x, POSITION_BITS).alias("run"))))
        hashed = F.shiftrightunsigned(F.xxhash64(F.transform(ordered, lambda x: x["run"])), 32 + BIN_BITS)
        first = (i == 0) | (bin_of(F.get(F.col(chosen), i - 1)) != bin_of(run))
        return F.when(first, F.shiftleft(bin_of(run), 32 - BIN_BITS).bitwiseOR(hashed))

    def smallest(run: Column, i: Column) -> Column:
        return (i < SELECTED) | (bin_of(F.get(F.col(runs), i - SELECTED)) != bin_of(run))

    return (
        df.withColumn(words, F.regexp_extract_all(F.col(text), F.lit(WORD), F.lit(0)))
        .withColumn(words, F.when(F.size(words) > 0, F.col(words)).otherwise(F.array(F.lit(""))))
        .withColumn(equal, F.sort_array(F.transform(words, value)))
        .drop(words)
        .withColumn(heads, F.array_compact(F.transform(equal, head)))
        .withColumn(runs, F.sort_array(F.flatten(F.transform(heads, numbered))))
        .drop(equal, heads)
        .withColumn(chosen, F.filter(runs, smallest))
        .drop(runs)
        .withColumn(name, F.array_compact(F.transform(chosen, combine)))
        .drop(chosen)
    )


def likeness(a: Column, b: Column) -> Column:
    """Share of the bins filled in either signature that have the same value in both."""
    same = F.size(F.array_intersect(a, b))
    bins = [F.transform(x, lambda v: F.shiftrightunsigned(v, 32 - BIN_BITS)) for x in (a, b)]
    return same / F.size(F.array_union(*bins)).cast("double")


def as_text(signature: Column) -> Column:
    return F.array_join(F.transform(signature, lambda v: F.lpad(F.hex(v), 8, "0")), "")


def with_next(docs: DataFrame, key: str, text: str, derive: Callable[[DataFrame], DataFrame], range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Rows with the columns that ``derive`` adds, and ``next``: a struct of the row that follows by falling ``key``.

    The first row follows the last. Rows are dealt into ranges of the key, so
    that no task sorts the whole table; only the one row at each end of a range
    looks across. Rows with equal keys are ordered by ``text``, null keys come
    last. Apart from the first rows of the ranges, nothing is derived twice.
    """
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    ranges = max(1, -(-total // range_bytes))
    borders = docs.agg(F.percentile_approx(key, [i / ranges for i in range(1, ranges)], 20 * ranges)).first()[0] if ranges > 1 else None
    borders = F.array(*[F.lit(b) for b in sorted(set(borders or []))]).cast("array<long>")
    ranged = docs.withColumn("_range", F.coalesce(F.size(F.filter(borders, lambda b: b < F.col(key))), F.lit(-1)) if ranges > 1 else F.lit(0))
    order = Window.partitionBy("_range").orderBy(F.col(key).desc_nulls_last(), F.col(text))
    derived = derive(ranged)
    row = F.struct(*[c for c in derived.columns if c != "_range"])
    led = derived.withColumn("next", F.lead(row).over(order))
    first = ranged.withColumn("_place", F.row_number().over(order)).where("_place = 1").drop("_place")
    heads = derive(first).select(F.col("_range").alias("_head"), row.alias("next"))
    numbers = ranged.select("_range").distinct()  # one row for each range
    turn = Window.orderBy(F.col("_range").desc())
    after = numbers.select("_range", F.coalesce(F.lead("_range").over(turn), F.max("_range").over(Window.partitionBy())).alias("_head"))
    ends = led.where("next is null").drop("next").join(F.broadcast(after), "_range").join(heads, "_head")
    return led.where("next is not null").drop("_range").unionByName(ends.drop("_range", "_head"))


def compare_with_edit(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint each text and an edited form of it, in which the next document has taken the second half.

    Returns ``key``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint`` and the likeness of the text's fingerprint to that
    of the edited text (``near_edited``) and of the next document
    (``near_next``). A null text counts as empty.
    """
    texts = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    half = F.floor(F.char_length("text") / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.char_length("text") - half), F.substring(F.col("next.text"), F.lit(1), half))
    pairs = with_next(texts, "key", "text", lambda rows: with_signature(rows, "text", "signature")).select(
        "key", F.char_length("text").cast("long").alias("n_chars"), "signature", F.col("next.signature").alias("next_signature"), edited.alias("edited")
    )
    return with_signature(pairs, "edited", "edited_signature").select(
        F.col("key").alias(key), "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("signature")).alias("fingerprint"), as_text(F.col("edited_signature")).alias("edited_fingerprint"),
        likeness(F.col("signature"), F.col("edited_signature")).alias("near_edited"), likeness(F.col("signature"), F.col("next_signature")).alias("near_next"),
    )
