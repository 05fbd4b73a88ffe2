"""Helpers for processing Arrow batches within a task using bounded memory."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fare_ledger.session import register_pickle_by_value

register_pickle_by_value(__name__)

_MAX_BATCH_ROWS = 1000
_MAX_BATCH_BYTES = 16 * 2**20


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 2**20
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each slice's ``text`` exceeds ``max_bytes`` by at most one row."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )
        for start, stop in pairwise(run_bounds(cumulative_bytes // max_bytes)):
            yield batch.slice(start, stop - start)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by an integer key so that no key spans multiple batches."""
    carryover = []
    for batch in batches:
        combined = pa.concat_batches([*carryover, batch])
        if combined.num_rows:
            last_group_start = run_bounds(combined[key].to_numpy())[-2]
            if last_group_start:
                yield combined.slice(0, last_group_start)
            carryover = [combined.slice(last_group_start)]
    yield from carryover


def batches_to_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows as Python tuples, converting at most ``_MAX_BATCH_ROWS`` at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, _MAX_BATCH_ROWS):
            columns = batch.slice(start, _MAX_BATCH_ROWS).columns
            yield from zip(*(column.to_pylist() for column in columns))


def rows_to_batches(
    rows: Iterable[Sequence], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert Python rows to Arrow batches, flushing at the row limit or binary size limit."""
    buffered_rows, buffered_bytes = [], 0
    for row in rows:
        buffered_rows.append(row)
        buffered_bytes += sum(len(value) for value in row if isinstance(value, bytes))
        if len(buffered_rows) == _MAX_BATCH_ROWS or buffered_bytes >= _MAX_BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffered_rows)), schema=schema)
            buffered_rows, buffered_bytes = [], 0
    if buffered_rows:
        yield pa.record_batch(list(zip(*buffered_rows)), schema=schema)


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive part sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def enumerate_parts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given part counts per parent, return each part's parent index and 0-based position in it."""
    parent_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - sizes_to_bounds(counts)[parent_indices],
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls become empty."""
    values = values.cast(pa.large_binary())
    if values.null_count:
        values = values.fill_null(b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(items: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array whose i-th value is ``items[bounds[i] : bounds[i + 1]]``."""
    offsets = (bounds * items.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(items)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)
