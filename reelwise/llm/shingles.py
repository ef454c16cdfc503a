"""Shingle sets, their bottom-k sketches, and the comparison of a block of them inside a task."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from reelwise.llm import batches

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilaritySettings:
    """Texts are alike if their sets of ``n_words``-word shingles have a Jaccard index of ``percent`` or more.

    A sketch is the ``sketch_size`` least hashes of a set. The filters on sketches are so lenient that each loses a
    pair right at the threshold with a probability of about ``miss_rate``, and pairs above it far more rarely.
    """

    n_words: int = 5
    percent: int = 75
    sketch_size: int = 96
    miss_rate: float = 1e-9

    @cached_property
    def least_matches(self) -> np.ndarray:
        """By the size of a sample of two alike sets' union, how many of its values are all but surely in both."""
        share = self.percent / 100
        chances = np.ones(1)
        least = []
        for _ in range(2 * self.sketch_size + 1):
            least.append(np.searchsorted(np.cumsum(chances), self.miss_rate))
            chances = np.convolve(chances, [1 - share, share])
        return np.array(least)


def shingle_sets(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """The sorted 64-bit hashes of each text's distinct shingles, with A to Z in lower case.

    A text with fewer words is one shingle, and one without words has none.
    """
    words = batches.split_words(pc.ascii_lower(texts))
    spellings = words.distinct.cast(pa.large_binary()).to_numpy(False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(spellings)
    )
    # Zeros after each text keep shingles from reaching into the next, and fill up that of a short text.
    starts = batches.lengths_to_offsets(words.lengths + n_words)
    padded = np.zeros(starts[-1] + n_words, np.uint64)
    padded[batches.concat_ranges(starts[:-1], words.lengths)] = word_hashes[words.codes]
    hashes = np.zeros(starts[-1], np.uint64)
    for step in range(n_words):
        hashes += padded[step : step + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    stops = starts[:-1] + np.maximum(words.lengths - n_words + 1, words.lengths > 0)
    ordered = (
        np.sort(hashes[start:stop].view(np.int64)) for start, stop in zip(starts, stops)
    )
    return [
        np.delete(values, np.flatnonzero(values[1:] == values[:-1]))
        for values in ordered
    ]


class ShingleBlock:
    """Non-empty sets whose values are replaced by their ranks, so that membership is a look-up in a table."""

    def __init__(self, sets: Sequence[np.ndarray], similarity: SimilaritySettings):
        self._similarity = similarity
        self._sizes = np.array([len(values) for values in sets])
        self._starts = batches.lengths_to_offsets(self._sizes)[:-1]
        distinct, self._ranks = np.unique(np.concatenate(sets), return_inverse=True)
        places = np.arange(similarity.sketch_size)
        retained = self._ranks.take(self._starts[:, None] + places, mode="clip")
        self._sketches = np.where(
            places < self._sizes[:, None], retained, len(distinct)
        )
        # Up to its horizon, a sketch holds every value of its set.
        self._horizons = np.where(
            self._sizes > len(places), self._sketches[:, -1], len(distinct) - 1
        )
        self._is_own = np.zeros(len(distinct) + 1, bool)

    def links(
        self, askers: np.ndarray, answerers: np.ndarray, groups: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Pairs of alike sets that connect as much as all such pairs of an asker and an answerer would.

        The first two arguments are masks. Sets in the same group are known to be connected, and are not compared.
        """
        groups = groups.copy()
        settled = np.zeros_like(askers)
        for one in np.flatnonzero(askers):
            is_open = answerers & (groups != groups[one]) & ~(settled & answerers[one])
            alike = self._verified(one, self._estimated(one, np.flatnonzero(is_open)))
            settled[one] = True
            if len(alike):
                joined, firsts = np.unique(groups[alike], return_index=True)
                groups[np.isin(groups, joined)] = groups[one]
                yield from ((one, other) for other in alike[firsts])

    def _estimated(self, one: int, others: np.ndarray) -> np.ndarray:
        """The others that the sketch of their union with one set leaves possible."""
        percent = self._similarity.percent
        sketch = self._sketches[one, : self._sizes[one]]
        sketches = self._sketches[others]
        horizons = np.minimum(self._horizons[others], self._horizons[one])
        matches = self._holds(sketch, sketches).sum(axis=1)
        sampled = (
            np.searchsorted(sketch, horizons, "right")
            + (sketches <= horizons[:, None]).sum(axis=1)
            - matches
        )
        # The sets differ in at least the values in which the sample does, which settles most short texts.
        can_reach = (100 + percent) * (sampled - matches) <= (100 - percent) * (
            self._sizes[one] + self._sizes[others]
        )
        return others[can_reach & (matches >= self._similarity.least_matches[sampled])]

    def _verified(self, one: int, others: np.ndarray) -> np.ndarray:
        """The others whose full sets are alike to one set."""
        own = self._ranks[self._starts[one] :][: self._sizes[one]]
        sizes = self._sizes[others]
        shared = batches.segment_sums(
            self._holds(
                own, self._ranks[batches.concat_ranges(self._starts[others], sizes)]
            ),
            sizes,
        )
        return others[
            100 * shared >= self._similarity.percent * (len(own) + sizes - shared)
        ]

    def _holds(self, own: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        self._is_own[own] = True
        found = self._is_own[ranks]
        self._is_own[own] = False
        return found
