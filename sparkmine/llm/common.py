"""Helpers shared by the text operators: row keys, free column names, Arrow text slices."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmine.runtime import ship_by_value

ship_by_value(__name__)

# Text handled at once inside a task, in bytes; a longer text is its own slice.
SLICE_BYTES = 4 << 20


def text_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """A never-null key of a document row: its id and text hashed together.

    Rows equal in both are the same document and share their key, so every
    decision about one holds for all its repeats; null ids need no special case.
    """
    return F.xxhash64(F.col(doc_id).cast("string"), F.lit("\x00"), F.col(text))


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores appended until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut ``batch`` into runs of rows with about ``limit`` bytes of text each.

    Keeps the memory of a task in proportion to ``limit`` or to its longest
    text, however many rows Spark packs into a batch.  Null texts become empty.
    """
    import numpy as np
    import pyarrow.compute as pc

    if not batch.num_rows:
        return
    at = batch.schema.get_field_index(column)
    texts = pc.fill_null(batch.column(at).cast(pa.large_string()), "")
    batch = batch.set_column(at, column, texts)
    sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        done = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, done + limit, side="right")))
        yield batch.slice(start, end - start)
        start = end


Rows = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def tidy(rows: Rows) -> Rows:
    """Let a ``mapInArrow`` function return freed memory to the machine when its task ends.

    Spark keeps Python workers for later stages, and without this each holds on to
    the most it ever used.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from rows(batches)
        finally:
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
            if trim:
                trim(0)

    return run
