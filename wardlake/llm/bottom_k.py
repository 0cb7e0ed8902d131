"""Bottom-k sketches of shingle sets, and similarity clustering within a bounded block of sets."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from wardlake.llm.words import Words, ngram_hashes, lengths_to_offsets, sorted_unique


@dataclass(frozen=True)
class Similarity:
    """Jaccard threshold and sketch parameters for near-duplicate detection.

    ``miss_rate`` bounds the sketches' false negative rate for pairs exactly at the threshold;
    the rate drops sharply for pairs above it.
    """

    shingle_words: int = 5
    min_percent: int = 75
    sketch_size: int = 64
    miss_rate: float = 1e-6

    @cached_property
    def min_agreement(self) -> int:
        """Minimum number of shared values in a full union sketch, from the binomial tail."""
        k = self.sketch_size
        threshold = self.min_percent / 100
        cdf = accumulate(
            math.comb(k, n_shared)
            * threshold**n_shared
            * (1 - threshold) ** (k - n_shared)
            for n_shared in range(k)
        )
        return max(1, sum(probability <= self.miss_rate for probability in cdf))

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's sorted, distinct shingle hashes. The first k form its sketch."""
        words = Words(texts, fold_case=True)
        hashes = words.hashes()
        shingle_size = self.shingle_words
        shingles = ngram_hashes(hashes, shingle_size)
        for start, end in pairwise(words.offsets.tolist()):
            if end - start >= shingle_size:
                yield sorted_unique(shingles[start : end - shingle_size + 1])
            else:
                yield ngram_hashes(hashes[start:end], end - start)

    def is_reached(self, n_shared: np.ndarray, total_size: np.ndarray) -> np.ndarray:
        """Check the Jaccard threshold, given the intersection size and the sum of set sizes."""
        return 100 * n_shared >= self.min_percent * (total_size - n_shared)


class SetBlock:
    """A block of non-empty sets, or only their sketches, with values encoded as dense ranks."""

    def __init__(
        self, sets: Sequence[np.ndarray], similarity: Similarity, whole: bool
    ) -> None:
        _, ranks, counts = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        self._similarity, self._whole = similarity, whole
        self._sizes = np.array([len(values) for values in sets])
        offsets = lengths_to_offsets(self._sizes)
        self._sets = np.split(ranks, offsets[1:-1])
        self._shareable = np.add.reduceat(
            counts[ranks] > 1, offsets[:-1], dtype=np.int64
        )
        # Pad short sketches with a sentinel rank that does not occur in any set.
        self._sketches = np.full((len(sets), similarity.sketch_size), len(counts))
        for sketch, values in zip(self._sketches, self._sets, strict=True):
            sketch[: len(values)] = values[: len(sketch)]
        self._held = np.zeros(len(counts) + 1, bool)

    def classes(self) -> Iterator[list[int]]:
        """Yield the similarity graph's connected components that contain at least two sets.

        The breadth-first search compares each set only with unvisited sets, so n near duplicates
        need about n comparisons and the pairs are never materialized.
        """
        unvisited = np.arange(len(self._sets))
        while len(unvisited) > 1:
            component = [unvisited[0]]
            unvisited = unvisited[1:]
            for set_id in component:
                if not len(unvisited):
                    break
                if len(neighbours := self._neighbours(set_id, unvisited)):
                    component.extend(neighbours)
                    unvisited = np.delete(
                        unvisited, np.searchsorted(unvisited, neighbours)
                    )
            if len(component) > 1:
                yield component

    def _neighbours(self, set_id: int, candidates: np.ndarray) -> np.ndarray:
        sizes = self._sizes
        meets_threshold = self._similarity.is_reached
        if self._whole:
            max_shared = np.minimum(
                self._shareable[candidates], self._shareable[set_id]
            )
            candidates = candidates[
                meets_threshold(max_shared, sizes[candidates] + sizes[set_id])
            ]
            if not len(candidates):
                return candidates
        self._held[self._sets[set_id]] = True
        candidates = self._passing_estimate(set_id, candidates)
        if self._whole:
            n_shared = np.array(
                [np.count_nonzero(self._held[self._sets[i]]) for i in candidates]
            )
            candidates = candidates[
                meets_threshold(n_shared, sizes[candidates] + sizes[set_id])
            ]
        self._held[self._sets[set_id]] = False
        return candidates

    def _passing_estimate(self, set_id: int, candidates: np.ndarray) -> np.ndarray:
        """Filter candidates by overlap in the union sketch (the bottom k of both sketches)."""
        k = self._similarity.sketch_size
        min_agreement = self._similarity.min_agreement
        query_sketch = self._sets[set_id][:k]
        overlaps = self._held[self._sketches[candidates]].sum(axis=1)
        candidates = candidates[overlaps * k >= min_agreement * len(query_sketch)]
        sketches = self._sketches[candidates]
        is_shared = self._held[sketches] & (sketches <= query_sketch[-1])
        query_ranks = np.searchsorted(query_sketch, sketches, "right")
        union_ranks = np.arange(1, k + 1) + query_ranks - is_shared.cumsum(axis=1)
        agreement = (is_shared & (union_ranks <= k)).sum(axis=1)
        union_sizes = np.minimum(
            len(query_sketch) + self._sizes[candidates] - is_shared.sum(axis=1), k
        )
        return candidates[agreement * k >= min_agreement * union_sizes]
