"""Shingling, MinHash signatures and an inverted-index similarity join."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from math import comb

import numpy as np
from xxhash import xxh3_64_intdigest

from feedmart.llm.batches import concat_ranges

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Texts are near-duplicates if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``percent``. Signatures have ``coordinates`` values. The false negative
    rate is below ``miss_rate`` at the threshold, and much lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 75
    coordinates: int = 64
    miss_rate: float = 1e-5

    @cached_property
    def least_collisions(self) -> int:
        """The minimum number of matching signature coordinates for a candidate pair."""
        n, p = self.coordinates, self.percent / 100
        binomial_pmf = (comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return max(sum(cdf <= self.miss_rate for cdf in accumulate(binomial_pmf)), 1)

    @cached_property
    def _permutations(self) -> np.ndarray:
        multipliers = [
            xxh3_64_intdigest(b"", seed) | 1 for seed in range(self.coordinates)
        ]
        return np.array(multipliers, np.uint64)[:, None]

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted 64-bit hashes of the text's distinct shingles.

        Words are split on ASCII whitespace, and ASCII letters are lowercased. Text with fewer than
        ``shingle_words`` words yields one shingle, and text without words yields none.
        """
        words = text.lower().split()
        hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        if not words:
            return hashes
        width = min(self.shingle_words, len(words))
        shingles = hashes[: len(words) - width + 1].copy()
        for offset in range(1, width):
            shingles *= _ODD_MULTIPLIER
            shingles += hashes[offset : offset + len(shingles)]
        shingles ^= shingles >> np.uint64(32)
        shingles.sort()
        return shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of a non-empty shingle set."""
        min_hashes = np.full(self.coordinates, 2**64 - 1, np.uint64)
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            permuted = (
                self._permutations * shingles[start : start + _SHINGLE_BATCH_SIZE]
            )
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        return min_hashes

    def confirm(
        self, shingles: np.ndarray, candidates: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Return a near-duplicate mask by exact Jaccard similarity. No candidate may be empty."""
        sizes = np.array([len(candidate) for candidate in candidates])
        hashes = np.concatenate(candidates)
        is_shared = (
            shingles.take(np.searchsorted(shingles, hashes), mode="clip") == hashes
        )
        overlap = np.add.reduceat(is_shared, np.cumsum(sizes) - sizes, dtype=np.int64)
        return 100 * overlap >= self.percent * (len(shingles) + sizes - overlap)


class InvertedIndex:
    """Maps each (coordinate, value) pair to a posting list of row indices in ``signatures``."""

    def __init__(self, signatures: np.ndarray):
        self._size = len(signatures)
        sort_order = np.argsort(signatures.T, axis=1, kind="stable")
        values = np.take_along_axis(signatures.T, sort_order, axis=1)
        is_list_start = np.ones(values.shape, bool)
        is_list_start[:, 1:] = values[:, 1:] != values[:, :-1]
        list_ids = is_list_start.cumsum().reshape(values.shape) - 1

        self._postings = sort_order.ravel()
        self._sorted_keys = (list_ids * self._size + sort_order).ravel()
        self._starts = np.flatnonzero(is_list_start)
        self._lengths = np.bincount(list_ids.ravel())
        self._lists_of = np.empty_like(list_ids)
        np.put_along_axis(self._lists_of, sort_order, list_ids, axis=1)

    def colliding(
        self, doc_idx: int, min_collisions: int, eligible: np.ndarray
    ) -> np.ndarray:
        """Return eligible documents sharing at least ``min_collisions`` lists with ``doc_idx``.

        A match must appear outside the ``min_collisions - 1`` longest posting lists, so only the
        shorter lists (the prefix) are merged and counted. The long lists are never scanned; they
        are probed by binary search for each undecided candidate (Sarawagi and Kirpal, 2004).
        """
        lists = self._lists_of[:, doc_idx]
        lists = lists[np.argsort(self._lengths[lists])]
        prefix = lists[: len(lists) - min_collisions + 1]
        longest = lists[len(lists) - min_collisions + 1 :]
        postings = self._postings[
            concat_ranges(self._starts[prefix], self._lengths[prefix])
        ]
        collisions = np.bincount(postings, minlength=self._size) * eligible

        undecided = np.flatnonzero((collisions > 0) & (collisions < min_collisions))
        keys = longest[:, None] * self._size + undecided
        found_keys = self._sorted_keys.take(
            np.searchsorted(self._sorted_keys, keys), mode="clip"
        )
        collisions[undecided] += (found_keys == keys).sum(axis=0)
        return np.flatnonzero(collisions >= min_collisions)


def label_components(
    texts: Sequence[bytes],
    is_core: np.ndarray,
    join_sides: np.ndarray,
    config: SimilarityConfig,
) -> np.ndarray:
    """Label each text with its connected component in the near-duplicate graph.

    Texts flagged in ``is_core`` are known to be connected and get the label -1. Pairs with the
    same ``join_sides`` value are skipped. Pairs already in the same component are also skipped, so
    a cluster of close duplicates needs only one comparison per member.
    """
    shingle_sets = [config.shingles(text) for text in texts]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    index = InvertedIndex(
        np.stack([config.signature(shingles) for shingles in shingle_sets])
    )
    labels = np.where(is_core, -1, np.arange(len(texts)))
    unvisited = np.ones(len(texts), bool)

    # Probe one core text first. Remaining links to its component are found from the texts outside.
    for i, probe in enumerate(
        [*np.flatnonzero(is_core)[:1], *np.flatnonzero(~is_core)]
    ):
        if i and labels[probe] == -1:
            continue
        unvisited[probe] = False
        min_sizes = np.minimum(sizes, sizes[probe])
        max_sizes = np.maximum(sizes, sizes[probe])
        eligible = (
            unvisited & (labels != labels[probe]) & (join_sides != join_sides[probe])
        )
        eligible &= (min_sizes > 0) & (100 * min_sizes >= config.percent * max_sizes)
        if not eligible.any():
            continue
        candidates = index.colliding(probe, config.least_collisions, eligible)
        if len(candidates):
            matches = candidates[
                config.confirm(
                    shingle_sets[probe], [shingle_sets[j] for j in candidates]
                )
            ]
            labels_to_merge = np.append(labels[matches], labels[probe])
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return labels
