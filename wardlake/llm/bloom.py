"""A distributed log-frequency Bloom filter (Talbot and Osborne, 2007).

Each count is quantized to a level equal to its bit length. The key is inserted once per level up
to that one, and a lookup probes successive levels until it misses. Levels are never underestimated,
and the probability of an overestimate decays geometrically with the size of the error.

The filter is sharded into a table of slices and can be any size. Small filters are collected and
broadcast; large ones stay distributed and keys are shuffled to them. Both return the same levels.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_first, expr

from wardlake.llm.corpus import stored
from wardlake.llm.words import (
    GOLDEN_RATIO_64,
    to_binary_column,
    get_bytes_and_offsets,
    mix64,
    lengths_to_offsets,
    split_batches_by_key,
)
from wardlake.operators.joins import union_all
from wardlake.workers import Batches, Columns, map_batches, map_groups

MAX_LEVEL = 64
LOOKUP_REQUEST_SCHEMA = "asker long, slice long, low_bytes binary, high_bytes binary"

# Each entry sets five bits in one word: one memory access per probe, about 0.5% false positives.
_BYTES_PER_ENTRY = 2
_BITS_SET_PER_ENTRY = 5
# Min and max words per slice. In this range, slices grow rather than exceed the preferred count.
_SLICE_WORDS = 1 << 14, 1 << 18
_PREFERRED_SLICES = 1024
_MIN_KEY = -(1 << 63)


@dataclass(frozen=True)
class LogFrequencyFilter:
    """An in-memory filter with one row of 64-bit ``words`` per slice."""

    words: np.ndarray

    def levels(
        self, keys: np.ndarray, max_level: np.ndarray | int = MAX_LEVEL
    ) -> np.ndarray:
        """Return each key's level, or 0 if it is absent. Probing stops at ``max_level``."""
        slices, width = self.words.shape
        key_levels = np.zeros(len(keys), np.int8)
        max_level = np.broadcast_to(max_level, len(keys))
        slice_offsets = _keys_to_slices(keys, slices) * width
        words = self.words.ravel()
        level, active = 1, np.flatnonzero(max_level > 0)
        while len(active):
            word_indices, masks = _locate_bits(keys[active], level, width)
            active = active[
                words[slice_offsets[active] + word_indices] & masks == masks
            ]
            key_levels[active] = level
            active = active[max_level[active] > level]
            level += 1
        return key_levels


class LookupRequests:
    """Distinct, ascending ``keys`` grouped by slice; slice i has ``counts[i]`` contiguous keys.

    Keys are delta-encoded per slice. Responses omit the keys and list levels in request order.
    """

    def __init__(self, keys: np.ndarray, slices: int) -> None:
        slice_ids = _keys_to_slices(keys, slices).astype(np.min_scalar_type(slices))
        self.keys = keys[np.argsort(slice_ids, kind="stable")]
        self.counts = np.bincount(slice_ids, minlength=slices)

    def rows(self, asker: int) -> pa.Table:
        """Encode the requests as one ``LOOKUP_REQUEST_SCHEMA`` row per queried slice."""
        slices = len(self.counts)
        slice_ids = np.flatnonzero(self.counts)
        offsets = lengths_to_offsets(self.counts[slice_ids])
        ranks = _keys_to_ranks(self.keys, slices)
        deltas = np.diff(ranks, prepend=np.uint64(0))
        deltas[offsets[:-1]] = ranks[offsets[:-1]]
        byte_width = math.ceil(int(deltas.max(initial=1)).bit_length() / 8)
        # Only the most significant byte of each delta has low enough entropy to compress.
        delta_bytes = deltas.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8)
        return pa.table(
            {
                "asker": np.full(len(slice_ids), asker),
                "slice": slice_ids,
                "low_bytes": to_binary_column(
                    delta_bytes[:, : byte_width - 1].flatten(),
                    offsets * (byte_width - 1),
                ),
                "high_bytes": _compress_parts(delta_bytes[:, byte_width - 1], offsets),
            }
        )


class LookupResponses:
    """One requester's lookup results, usable in place of the filter for the requested keys."""

    def __init__(self, requests: LookupRequests, responses: pa.Table) -> None:
        responses = responses.sort_by("slice")
        counts = requests.counts
        # Empty slices return no response.
        has_response = np.isin(np.arange(len(counts)), responses["slice"].to_numpy())
        self._keys = pd.Index(requests.keys)
        self._levels = np.zeros(len(requests.keys) + 1, np.int8)
        self._levels[:-1][has_response.repeat(counts)] = _decompress_parts(
            responses["levels"]
        )[0]

    def levels(
        self, keys: np.ndarray, max_level: np.ndarray | int = MAX_LEVEL
    ) -> np.ndarray:
        """Return each key's level, as in ``LogFrequencyFilter.levels``."""
        return np.minimum(self._levels[self._keys.get_indexer(keys)], max_level).clip(0)


@dataclass(frozen=True)
class StoredFilter:
    """A filter stored as a ``table`` of ``bits`` per non-empty ``slice``, one slice per key."""

    table: DataFrame
    slices: int
    width: int

    @classmethod
    def build(cls, entries_df: DataFrame, n_insertions: int) -> "StoredFilter":
        """Insert each ``key`` up to its ``level``; ``n_insertions`` is the sum of all levels."""
        total_words = max(1, math.ceil(n_insertions * _BYTES_PER_ENTRY / 8))
        slices = math.ceil(
            total_words / np.clip(total_words / _PREFERRED_SLICES, *_SLICE_WORDS)
        )
        width = total_words // slices

        def build_slice(group: pa.Table) -> Iterator[tuple]:
            keys = group["key"].to_numpy()
            levels = group["level"].to_numpy()
            words = np.zeros(width, np.uint64)
            for level in range(1, levels.max() + 1):
                np.bitwise_or.at(
                    words, *_locate_bits(keys[level <= levels], level, width)
                )
            yield group["slice"][0].as_py(), words.tobytes()

        sliced_df = entries_df.withColumn(
            "slice", expr(f"pmod(shiftright(key, 8), {slices})")
        )
        filter_df = stored(
            map_groups(sliced_df, "slice", build_slice, "slice long, bits binary")
        )
        return cls(filter_df, slices, width)

    @property
    def n_bytes(self) -> int:
        """In-memory size of the filter, in bytes."""
        return 8 * self.slices * self.width

    def gather(self) -> LogFrequencyFilter:
        """Collect the entire filter to the driver. Callers must check ``n_bytes`` first."""
        words = np.zeros((self.slices, self.width), np.uint64)
        for slice_id, bits in self.table.collect():
            words[slice_id] = np.frombuffer(bits, np.uint64)
        return LogFrequencyFilter(words)

    def answer(self, requests_df: DataFrame) -> DataFrame:
        """Return ``asker``, ``slice`` and key ``levels`` for each ``LOOKUP_REQUEST_SCHEMA`` row.

        Each task loads one slice at a time and streams its requests. A requester sends each key
        only once, so hot keys do not cause skew across slices.
        """
        combined_df = union_all([requests_df, self.table]).repartition("slice")
        bits_first_df = combined_df.sortWithinPartitions(
            "slice", asc_nulls_first("asker")
        )
        probe = partial(_probe, self.slices)
        return map_batches(
            bits_first_df, probe, "asker long, slice long, levels binary"
        )


def dequantize_counts(levels: np.ndarray) -> np.ndarray:
    """Estimate each count as the geometric mean of its level's bounds, or 0 for level 0."""
    lower_bounds = 2.0 ** np.arange(-1, MAX_LEVEL)
    return np.sqrt(lower_bounds * (2 * lower_bounds - 1))[levels]


def _probe(slices: int, batches: Batches) -> Iterator[Columns]:
    loaded_slice_id = slice_filter = None
    for slice_id, batch in split_batches_by_key(batches, "slice"):
        if bits := batch["bits"][0].as_py():
            slice_filter = LogFrequencyFilter(
                np.frombuffer(bits, np.uint64)[np.newaxis]
            )
            loaded_slice_id, batch = slice_id, batch[1:]
        if slice_id != loaded_slice_id or not batch.num_rows:
            continue
        ranks, offsets = _decode_requests(batch)
        levels = slice_filter.levels(_ranks_to_keys(ranks, slice_id, slices))
        yield batch["asker"], batch["slice"], _compress_parts(levels, offsets)


def _decode_requests(requests: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Decode delta-encoded requests into key ranks and row offsets."""
    low_bytes, low_offsets = get_bytes_and_offsets(requests["low_bytes"])
    high_bytes, offsets = _decompress_parts(requests["high_bytes"])
    counts = np.diff(offsets)
    low_widths = np.diff(low_offsets) // counts
    deltas = np.zeros((len(high_bytes) + 1, 8), np.uint8)
    deltas[1:][(np.arange(8) < low_widths[:, np.newaxis]).repeat(counts, axis=0)] = (
        low_bytes
    )
    deltas[1:][np.arange(len(high_bytes)), low_widths.repeat(counts)] = high_bytes
    prefix_sums = deltas.view("<u8").cumsum()
    return prefix_sums[1:] - prefix_sums[offsets[:-1]].repeat(counts), offsets


def _compress_parts(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split single-byte values at ``offsets`` and Huffman-encode each part."""

    def deflate(part: np.ndarray) -> bytes:
        compressor = zlib.compressobj(strategy=zlib.Z_HUFFMAN_ONLY)
        return compressor.compress(part.tobytes()) + compressor.flush()

    return pa.array(
        [deflate(values[start:end]) for start, end in pairwise(offsets)], pa.binary()
    )


def _decompress_parts(
    parts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Invert ``_compress_parts``, returning the original values and offsets."""
    return get_bytes_and_offsets(
        pa.array([zlib.decompress(part) for part in parts.to_pylist()], pa.binary())
    )


def _keys_to_slices(keys: np.ndarray, slices: int) -> np.ndarray:
    return (keys >> 8) % slices


def _keys_to_ranks(keys: np.ndarray, slices: int) -> np.ndarray:
    """Convert keys to order-preserving unsigned ranks by factoring out the slice ID."""
    return ((keys >> 8) // slices - (_MIN_KEY >> 8) // slices << 8 | keys & 255).view(
        np.uint64
    )


def _ranks_to_keys(ranks: np.ndarray, slice_id: int, slices: int) -> np.ndarray:
    """Invert ``_keys_to_ranks`` for the given slice."""
    quotients = (ranks >> 8).view(np.int64) + (_MIN_KEY >> 8) // slices
    return quotients * slices + slice_id << 8 | (ranks & 255).view(np.int64)


def _locate_bits(
    keys: np.ndarray, level: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index within its slice and its bitmask at the given level."""
    hashes = mix64(
        keys.view(np.uint64) + np.uint64(level * int(GOLDEN_RATIO_64) % 2**64)
    )
    masks = np.zeros(len(keys), np.uint64)
    for i in range(_BITS_SET_PER_ENTRY):
        masks |= np.uint64(1) << (hashes >> 6 * i & 63)
    return ((hashes >> 32) * np.uint64(width) >> 32).view(np.int64), masks
