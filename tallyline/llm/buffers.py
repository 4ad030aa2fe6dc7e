"""Flat NumPy views of Arrow batches, for code that runs on executors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

_CHUNK_BYTES = 1 << 18


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated bytes and boundary offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    if not len(texts) or not data:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow array of the slices of `data` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of contiguous items to boundary offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def balanced_slices(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield `(start, stop)` item ranges of total size at most `limit`, or one oversized item."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield start, stop
        start = stop


def text_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield row slices with at most `max_bytes` of text. An oversized row gets its own slice."""
    return (
        slice(*bounds) for bounds in balanced_slices(byte_view(texts)[1], max_bytes)
    )


def text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying `text_slices` to its `text` column."""
    return (
        batch[rows]
        for batch in batches
        for rows in text_slices(batch["text"], max_bytes)
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `key` so that no key spans two batches."""
    pending = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        if last_group_start := int(np.searchsorted(keys, keys[-1])):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def split_point_mask(
    data: np.ndarray, offsets: np.ndarray, can_split: np.ndarray
) -> np.ndarray:
    """Mark split points in 0 to `len(data)`: offsets, and where `can_split[prev byte, byte]`."""
    mask = np.zeros(len(data) + 1, bool)
    for start in range(0, len(data), _CHUNK_BYTES):
        chunk = data[start : start + _CHUNK_BYTES + 1].astype(np.uint16)
        mask[start + 1 : start + len(chunk)] = can_split.take(
            chunk[:-1] << 8 | chunk[1:]
        )
    mask[offsets] = True
    return mask


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the first item and each item that differs from the previous in any key."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def duplicate_mask(is_start: np.ndarray) -> np.ndarray:
    """Given a `run_starts` mask, return a mask of the items in runs of two or more."""
    return ~(is_start & np.roll(is_start, -1))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
