"""Executor-side helpers for processing batches of texts as flat arrays."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Processing a chunk of text can use up to 40x its size in memory.
PIECE_BYTES = 2 << 20


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens: the distinct tokens, each token's index into them, and the token count per text."""

    distinct: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Return consecutive row slices whose sizes each sum to about ``target_size``. Rows are never split."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    starts = np.flatnonzero(np.diff(offsets // target_size, prepend=-1))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def split_text_batches(
    batches: Iterable[pa.RecordBatch], row_bytes: int = 0
) -> Iterator[pa.RecordBatch]:
    """Split batches by the size of their ``text`` column, plus ``row_bytes`` per row, to bound memory usage."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        yield from (
            batch[row_slice]
            for row_slice in slice_by_size(sizes + row_bytes, PIECE_BYTES)
        )
    # The Python worker outlives the task and would otherwise retain this memory.
    pa.default_memory_pool().release_unused()


def to_raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their boundary offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, content = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_raw_bytes(content: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array from bytes and boundary offsets, without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into words on ASCII whitespace. A null text has no words."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = pc.list_flatten(token_lists)
    is_word = pc.greater(pc.binary_length(tokens), 0)
    encoded = tokens.filter(is_word).dictionary_encode()
    lengths = np.bincount(
        pc.list_parent_indices(token_lists).filter(is_word).to_numpy(),
        minlength=len(texts),
    )
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), lengths)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.r_[0, np.cumsum(lengths, dtype=np.int64)]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the integer sum of each consecutive segment. Segments may be empty."""
    return np.diff(lengths_to_offsets(values)[lengths_to_offsets(lengths)])


def expand_tokens(
    tokens: TokenizedTexts, parts: np.ndarray, part_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Given each distinct token's parts, return the concatenated parts of all texts and the part count per text."""
    counts = part_counts[tokens.codes]
    return parts[
        concat_ranges(lengths_to_offsets(part_counts)[tokens.codes], counts)
    ], segment_sums(counts, tokens.lengths)
