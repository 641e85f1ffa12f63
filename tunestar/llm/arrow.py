"""Arrow batches of texts in bounded pieces, for functions that run inside ``mapInArrow``."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

#: Text bytes handled at once inside a task; one longer text is handled alone.
BATCH_BYTES = 4 << 20


def utf8_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its n + 1 offsets; a null counts as empty."""
    column = column.fill_null("").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(ends):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def bounded(
    batches: Iterable[pa.RecordBatch], column: str, most: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in the same order, cut so that ``column`` holds about ``most`` bytes at once."""
    for batch in batches:
        ends = utf8_column(batch[column])[1]
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(ends, ends[start] + most, side="right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop


def slices(data: bytes, gap: re.Pattern[bytes], most: int = BATCH_BYTES) -> Iterator[bytes]:
    """The same bytes in stretches of about ``most``, each cut after a match of ``gap``."""
    start = 0
    while start < len(data):
        found = gap.search(data, start + most)
        stop = found.end() if found else len(data)
        yield data[start:stop]
        start = stop


def texts(column: pa.Array) -> list[str]:
    """A string column as Python texts; a null counts as empty."""
    return column.fill_null("").to_pylist()


def byte_texts(column: pa.Array) -> list[bytes]:
    """A string column as UTF-8 bytes; a null counts as empty."""
    return column.fill_null("").cast(pa.binary()).to_pylist()


def spans_to_lists(counts: np.ndarray, values: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """One list per count, cut from ``values`` in order."""
    ends = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=ends[1:])
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values, kind))
