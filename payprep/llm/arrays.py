"""Numpy helpers for Arrow batches of texts, shared by the operators that run inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

#: Text bytes that one numpy step works on. A longer text is a step of its own.
STEP_BYTES = 2_000_000


def gather_runs(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``values[start:start + length]``, one after the other."""
    ends = np.cumsum(lengths)
    if not len(ends) or not ends[-1]:
        return values[:0]
    at = np.arange(ends[-1])
    at += np.repeat(starts - (ends - lengths), lengths)
    return values[at]


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Start offsets of consecutive runs, with the total at the end."""
    out = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, out=out[1:])
    return out


def code_points(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all texts, with a line feed before and after each, and where each text begins."""
    codes = ("\n" + "".join((t or "") + "\n" for t in texts)).encode("utf-32-le", "surrogatepass")
    return np.frombuffer(codes, "<u4"), 1 + offsets_of(np.array([len(t or "") + 1 for t in texts], np.int64))


def text_steps(batch: pa.RecordBatch, column: str | int = "text", step_bytes: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch that hold about ``step_bytes`` of text each, at least one row."""
    sizes = np.diff(text_bytes(batch.column(column))[1])
    step = np.cumsum(sizes) // step_bytes
    cuts = [0, *(np.flatnonzero(np.diff(step)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:], strict=False):
        if b > a:
            yield batch.slice(a, b - a)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text or binary column and each value's offsets; null counts as empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    n = len(column)
    if not n:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def add_columns(df: DataFrame, source: str, fields: list[StructField], compute: Callable[[pa.Array], list[pa.Array]], step_bytes: int = STEP_BYTES) -> DataFrame:
    """Add columns that ``compute`` makes from column ``source``, a few megabytes at a time.

    Columns of ``df`` that already have one of these names are replaced;
    all others pass as they are. Tasks hold one step's results at most.
    """
    df = df.drop(*(f.name for f in fields if f.name != source))
    at, kept = df.columns.index(source), [i for i, c in enumerate(df.columns) if c not in {f.name for f in fields}]
    schema = StructType([*(df.schema[i] for i in kept), *fields])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for step in text_steps(batch, at, step_bytes):
                yield pa.record_batch([*(step.column(i) for i in kept), *compute(step.column(at))], schema.names)

    return df.mapInArrow(run, schema)
