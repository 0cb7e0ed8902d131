"""Vectorized word splitting and hashing for batches of text within a task.

A word is a run of characters other than ASCII whitespace. A null text has no words.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_SPACE = ord(" ")
_SLICE_BYTES = 1 << 18


class Words:
    """Byte ranges of the words in a text column; text i has words ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, texts: pa.Array, fold_case: bool = False) -> None:
        data, self.bounds = get_bytes_and_offsets(
            pc.binary_join_element_wise(texts.fill_null(""), "", " ")
        )
        if fold_case:
            data = data + (data - ord("A") < 26) * np.uint8(ord("a") - ord("A"))
        self.data = data
        self._in_word = (data != _SPACE) & (data - ord("\t") > ord("\r") - ord("\t"))
        boundaries = np.flatnonzero(np.diff(self._in_word, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over 8-byte blocks."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        num_blocks = (self.ends - self.starts + 7) >> 3
        first_blocks = np.cumsum(num_blocks) - num_blocks
        byte_offsets = np.repeat(
            self.starts - 8 * first_blocks, num_blocks
        ) + np.arange(0, 8 * num_blocks.sum(), 8)
        remaining_bytes = np.repeat(self.ends, num_blocks) - byte_offsets
        blocks = (
            uint64_view[byte_offsets] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        prefix_sums = np.cumsum(
            mix64(blocks + GOLDEN_RATIO_64 * remaining_bytes.view(np.uint64))
        )
        return np.diff(prefix_sums[first_blocks + num_blocks - 1], prepend=np.uint64(0))

    def positions(self) -> np.ndarray:
        """Return each word's index within its text."""
        return np.arange(len(self.starts)) - np.repeat(self.offsets[:-1], self.counts)

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of each window of ``length`` words that fits within one text."""
        last_starts = np.repeat(self.offsets[1:] - length, self.counts)
        return np.flatnonzero(np.arange(len(self.starts)) <= last_starts)

    def single_spaced(self) -> tuple[bytes, np.ndarray]:
        """Return all words, each followed by a single space, and their byte offsets."""
        data = self.data.copy()
        mask = self._in_word.copy()
        data[self.ends], mask[self.ends] = _SPACE, True
        return data[mask].tobytes(), lengths_to_offsets(self.ends - self.starts + 1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a signed hash of each word n-gram, computed in O(log ``ngram_size``) passes."""
    width = 1
    while width < ngram_size:
        step = min(width, ngram_size - width)
        hashes = mix64(hashes[:-step] * GOLDEN_RATIO_64 + hashes[step:])
        width += step
    return hashes.view(np.int64)


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return np.concatenate((values[:1], values[1:][values[1:] != values[:-1]]))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary column."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split an array at element ``offsets`` into binary values without copying the data."""
    byte_offsets = pa.py_buffer(offsets.astype(np.int64) * data.itemsize)
    buffers = [None, byte_offsets, pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    target_bytes: int = _SLICE_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Slice batches by row to about ``target_bytes`` of ``column`` each, to bound memory usage."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        boundaries = (
            np.flatnonzero(np.diff(lengths_to_offsets(lengths)[:-1] // target_bytes))
            + 1
        )
        for start, end in pairwise([0, *boundaries.tolist(), batch.num_rows]):
            yield batch[start:end]


def split_batches_by_key(
    batches: Iterable[pa.RecordBatch], key_col: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split non-empty batches wherever an integer key changes, yielding (key, slice) pairs."""
    for batch in batches:
        keys = batch[key_col].to_numpy()
        boundaries = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        for start, end in pairwise([0, *boundaries.tolist(), batch.num_rows]):
            yield int(keys[start]), batch[start:end]
