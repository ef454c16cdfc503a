"""Conversions between Arrow columns and NumPy arrays, for code that runs on executors."""

import io
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ListColumn = pa.Array | pa.ChunkedArray

# Minimum number of values at which it pays to compress each byte plane separately, with its own code table.
_MIN_PLANE_BYTES = 2048
_SIZE_BYTES = 4


def flatten_lists(lists: ListColumn) -> np.ndarray:
    """Concatenate all lists into a flat array."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def list_lengths(lists: ListColumn) -> np.ndarray:
    """Return the length of each list, treating null lists as empty."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def to_matrix(lists: ListColumn, width: int) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return flatten_lists(lists).reshape(len(lists), width)


def to_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split the values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(lengths)], pa.int32()), values
    )


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def compress(values: np.ndarray) -> bytes:
    """Compress an array losslessly using byte shuffling and zstd.

    Bytes are grouped into planes by their position within each value. This makes low-entropy bytes contiguous, such as
    exponents and the high bytes of ids, which Spark's own codec cannot compress while they are interleaved.
    """
    planes = np.ascontiguousarray(
        values.ravel().view(np.uint8).reshape(-1, values.itemsize).T
    )
    chunks = planes if values.size >= _MIN_PLANE_BYTES else [planes.ravel()]
    frames = (pa.compress(chunk, "zstd", asbytes=True) for chunk in chunks)
    return b"".join([values.nbytes.to_bytes(_SIZE_BYTES, "little"), *frames])


def compress_runs(rows: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Split an array into consecutive runs with the given row counts and compress each run."""
    return pa.array(
        [compress(run) for run in np.split(rows, np.cumsum(lengths)[:-1])], pa.binary()
    )


def decompress(payload: bytes, dtype: np.dtype | str) -> np.ndarray:
    """Decompress the output of ``compress`` into a flat array."""
    n_bytes = int.from_bytes(payload[:_SIZE_BYTES], "little")
    item_size = np.dtype(dtype).itemsize
    planes = np.frombuffer(
        pa.decompress(memoryview(payload)[_SIZE_BYTES:], n_bytes, "zstd", asbytes=True),
        np.uint8,
    )
    return (
        np.stack(planes.reshape(item_size, n_bytes // item_size), axis=1)
        .ravel()
        .view(dtype)
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], target_rows: int = 1_000_000
) -> Iterator[pa.Table]:
    """Combine consecutive record batches into tables of about ``target_rows`` rows.

    Buffering allows larger vectorized operations and lets most tasks read all their input before writing. A worker's
    connection can stall when its buffers are full in both directions at once.
    """
    buffered_batches, n_rows = [], 0
    for batch in batches:
        buffered_batches.append(batch)
        n_rows += len(batch)
        if n_rows >= target_rows:
            yield pa.Table.from_batches(buffered_batches)
            buffered_batches, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffered_batches)


def pack(record: NamedTuple) -> bytes:
    """Serialize a record of arrays to one binary value, which Spark can store and shuffle with a single copy."""
    buffer = io.BytesIO()
    np.savez(buffer, **record._asdict())
    return buffer.getvalue()


def unpack(payload: pa.BinaryScalar) -> dict[str, np.ndarray]:
    """Deserialize the output of ``pack`` into arrays keyed by field name."""
    return dict(np.load(io.BytesIO(payload.as_py())))


def pack_compressed(record: NamedTuple) -> bytes:
    """Serialize with ``pack`` and compress, for records that are long-lived or transferred often."""
    return compress(np.frombuffer(pack(record), np.uint8))


def unpack_compressed(payload: bytes) -> dict[str, np.ndarray]:
    """Deserialize the output of ``pack_compressed`` into arrays keyed by field name."""
    return dict(np.load(io.BytesIO(decompress(payload, "uint8"))))


def downcast(values: np.ndarray) -> np.ndarray:
    """Losslessly downcast non-negative integers to the smallest dtype, or floats to float32 where possible."""
    if values.dtype.kind != "f":
        return values.astype(np.min_scalar_type(values.max(initial=0)))
    with np.errstate(over="ignore"):
        float32_values = values.astype(np.float32)
    return float32_values if np.array_equal(float32_values, values) else values


def delta_encode(ids: np.ndarray) -> np.ndarray:
    """Delta-encode sorted 64-bit ids. The deltas usually need far fewer bytes than the ids."""
    return downcast(np.diff(ids.view(np.uint64), prepend=np.uint64(0)))


def delta_decode(deltas: np.ndarray) -> np.ndarray:
    """Restore the original ids from the output of ``delta_encode``."""
    return np.cumsum(deltas, dtype=np.uint64).view(np.int64)


def positions_in_runs(keys: np.ndarray) -> np.ndarray:
    """Return each key's zero-based position within its run of equal keys. The keys must be sorted."""
    index = np.arange(len(keys))
    is_run_start = np.r_[True, keys[1:] != keys[:-1]][: len(keys)]
    return index - np.maximum.accumulate(index * is_run_start)
