"""Helpers for Arrow batches that pass through Python tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Characters of text that one step inside a Python task holds unpacked.
STEP_CHARS = 8_000_000


def release_memory() -> None:
    """Give freed memory back to the system: a Python worker outlives its task and waits beside the next one's."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def with_fields(df: DataFrame, fields: str) -> StructType:
    """The schema of ``df`` plus ``fields`` (DDL); an input column of the same name gives way."""
    new = StructType.fromDDL(fields)
    kept = [f for f in df.schema.fields if f.name.lower() not in {n.lower() for n in new.names}]
    return StructType([*kept, *new.fields])


def steps(batches: Iterator[pa.RecordBatch], column: str, size: int = STEP_CHARS) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``size`` bytes of ``column``, or a single longer text."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_pylist()
        start = total = 0
        for i, n in enumerate(lengths):
            if total + n > size and i > start:
                yield batch.slice(start, i - start)
                release_memory()
                start, total = i, 0
            total += n
        if batch.num_rows > start:
            yield batch.slice(start)
            release_memory()


def extend(batch: pa.RecordBatch, new: dict[str, pa.Array]) -> pa.RecordBatch:
    """``batch`` with the columns ``new`` at its end, in the order of :func:`with_fields`."""
    taken = {n.lower() for n in new}
    kept = {n: batch.column(i) for i, n in enumerate(batch.schema.names) if n.lower() not in taken}
    return pa.RecordBatch.from_arrays([*kept.values(), *new.values()], names=[*kept, *new])


def binary(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; null gives empty bytes."""
    return [x or b"" for x in column.cast(pa.large_binary()).to_pylist()]


def set_aside(df: DataFrame, new: set[str]) -> tuple[list[Column], list[Column]]:
    """Columns of ``df`` under names that clash with nothing, and the way back; those in ``new`` give way."""
    kept = [c for c in df.columns if c.lower() not in new]
    quoted = ["`" + c.replace("`", "``") + "`" for c in kept]
    return [F.col(q).alias(f"input {i}") for i, q in enumerate(quoted)], [F.col(f"`input {i}`").alias(c) for i, c in enumerate(kept)]


def filled_up(column: pa.ChunkedArray, width: int, dtype: type) -> np.ndarray:
    """Vectors as rows of equal width; shorter ones end in zeros."""
    column = column.combine_chunks()
    lengths = np.diff(column.offsets.to_numpy())
    rows = np.zeros((len(lengths), width), dtype)
    rows[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return rows
