"""MinHash signatures and collision counting for clustering near-duplicates within a bounded set of documents."""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

from reelyard.llm.ragged import RaggedArray, sizes_to_offsets, concat_ranges
from reelyard.llm.words import hash_multipliers

_LISTS_PER_PROBE = 32


@dataclass(frozen=True)
class MinHashConfig:
    """Near-duplicate detection settings.

    Two texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``%.
    ``coordinates`` is the signature length. The false negative rate is below ``miss_rate`` for pairs exactly at the
    threshold, and much lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 128
    miss_rate: float = 1e-6

    def min_collisions(self) -> int:
        """Return the minimum number of signature coordinates on which a candidate pair must agree."""
        num_hashes = self.coordinates
        similarity = self.percent / 100
        binomial_pmf = (
            math.comb(num_hashes, k)
            * similarity**k
            * (1 - similarity) ** (num_hashes - k)
            for k in range(num_hashes)
        )
        return max(
            sum(miss_prob <= self.miss_rate for miss_prob in accumulate(binomial_pmf)),
            1,
        )


def compute_minhash_signatures(
    shingle_sets: RaggedArray, num_hashes: int
) -> np.ndarray:
    """Return one signature row per set, holding its minimum value under each of ``num_hashes`` hash functions."""
    permuted = np.empty_like(shingle_sets.values)
    non_empty = shingle_sets.sizes > 0
    starts = shingle_sets.offsets[:-1][non_empty]
    min_hashes = np.zeros((num_hashes, len(shingle_sets)), np.uint64)
    for hash_row, multiplier in zip(min_hashes, hash_multipliers(num_hashes)):
        hash_row[non_empty] = np.minimum.reduceat(
            np.multiply(shingle_sets.values, multiplier, out=permuted), starts
        )
    return np.ascontiguousarray(min_hashes.T)


class InvertedIndex:
    """Maps each signature coordinate and hash value to a sorted posting list of documents."""

    def __init__(self, signatures: np.ndarray):
        order = np.argsort(signatures.T, axis=1, kind="stable")
        sorted_hashes = np.take_along_axis(signatures.T, order, axis=1)
        positions = np.arange(order.size).reshape(order.shape)
        is_list_start = np.ones(order.shape, bool)
        is_list_start[:, 1:] = sorted_hashes[:, 1:] != sorted_hashes[:, :-1]
        self._postings = order.ravel()
        # Per document and coordinate: the posting's position, and its list's start offset, which doubles as the list id.
        self._places = np.empty(signatures.shape, np.int32)
        np.put_along_axis(self._places.T, order, positions, axis=1)
        self._lists = np.maximum.accumulate((positions * is_list_start).ravel()).astype(
            np.int32
        )[self._places]

    def colliding(
        self, document: int, eligible: np.ndarray, min_collisions: int
    ) -> np.ndarray:
        """Return the ``eligible`` earlier documents with at least ``min_collisions`` collisions, most collisions first.

        Uses prefix filtering: every match must appear in at least one of the shortest posting lists, so only those are merged.
        The long lists are probed only for candidates that can still reach the threshold (Li et al., 2008).
        """
        list_starts = self._lists[document]
        lengths = self._places[document] - list_starts
        short_lists, long_lists = np.split(
            np.argsort(lengths), [len(list_starts) - min_collisions + 1]
        )
        prefix_counts = np.bincount(
            self._postings[
                concat_ranges(list_starts[short_lists], lengths[short_lists])
            ],
            minlength=document,
        )
        candidates = np.flatnonzero(eligible & (prefix_counts > 0))
        collisions = prefix_counts[candidates]
        while len(long_lists) and len(candidates):
            batch = long_lists[:_LISTS_PER_PROBE]
            long_lists = long_lists[_LISTS_PER_PROBE:]
            collisions += (self._lists[candidates][:, batch] == list_starts[batch]).sum(
                axis=1
            )
            can_reach_threshold = collisions + len(long_lists) >= min_collisions
            candidates = candidates[can_reach_threshold]
            collisions = collisions[can_reach_threshold]
        return candidates[np.argsort(-collisions, kind="stable")]


def merge_components(
    shingle_sets: RaggedArray,
    labels: np.ndarray,
    resemblance: MinHashConfig,
    min_collisions: int,
) -> np.ndarray:
    """Relabel each connected component of near-duplicate documents with the minimum of its ``labels``.

    Pairs with at least ``min_collisions`` collisions are verified by exact Jaccard similarity. Pairs already in the
    same component are skipped, so a cluster of near-duplicates costs about one comparison per document.
    """
    index = InvertedIndex(
        compute_minhash_signatures(shingle_sets, resemblance.coordinates)
    )
    labels = labels.copy()
    sizes = shingle_sets.sizes
    shingles, shingle_ids = np.unique(shingle_sets.values, return_inverse=True)
    shingle_ids_by_doc = RaggedArray(shingle_ids, shingle_sets.offsets)
    last_doc_by_shingle = np.full(len(shingles), -1, np.int32)
    for document in range(1, len(shingle_sets)):
        min_sizes = np.minimum(sizes[:document], sizes[document])
        max_sizes = np.maximum(sizes[:document], sizes[document])
        eligible = (labels[:document] != labels[document]) & (
            100 * min_sizes >= resemblance.percent * max_sizes
        )
        if not eligible.any():
            continue
        last_doc_by_shingle[shingle_ids_by_doc[document]] = document
        for candidates in np.split(
            index.colliding(document, eligible, min_collisions), [1]
        ):
            candidates = candidates[labels[candidates] != labels[document]]
            if len(candidates):
                is_shared = (
                    last_doc_by_shingle[
                        shingle_ids[
                            concat_ranges(
                                shingle_sets.offsets[candidates], sizes[candidates]
                            )
                        ]
                    ]
                    == document
                )
                intersection_sizes = np.add.reduceat(
                    is_shared, sizes_to_offsets(sizes[candidates])[:-1], dtype=np.int64
                )
                matches = candidates[
                    100 * intersection_sizes
                    >= resemblance.percent
                    * (sizes[candidates] + sizes[document] - intersection_sizes)
                ]
                labels_to_merge = labels[[document, *matches]]
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return labels
