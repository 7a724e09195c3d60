"""Arrow batches in parts of bounded size, so that a worker never holds a whole batch of texts as Python objects."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at once; a longer text is a part of its own.
PART_BYTES = 4 << 20


def bounded_parts(batch: pa.RecordBatch, texts: Sequence[str], limit: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of `batch` in order, in slices whose columns `texts` hold at most `limit` bytes or that have one row."""
    size = np.zeros(batch.num_rows, np.int64)
    for name in texts:
        size += pc.fill_null(pc.binary_length(batch.column(name)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(size)
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(at, to - at)
        at = to


def text_parts(batches: Iterator[pa.RecordBatch], texts: Sequence[str] = ("text",)) -> Iterator[pa.RecordBatch]:
    """The bounded parts of all batches of a task.

    Spark keeps Python workers for later tasks. So at the end, the memory that texts took goes back
    to the system instead of adding up from stage to stage.
    """
    try:
        for batch in batches:
            yield from bounded_parts(batch, texts)
    finally:
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # where the C library has it
        if trim is not None:
            trim(0)
