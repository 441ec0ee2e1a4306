"""Compact window generation and task-local passage matching (Feng and Deng, 2021; Peng, Wang and Deng, 2023).

A text's tokens are its shingles. A span is a run of ``PassageMatchConfig.stretch`` tokens, the length of the shortest
passage, and is identified by its start position. For a given hash function, all spans within a node of the text's
Cartesian tree that contain the node's minimum token have the same min-hash. Together they form one compact window.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from reelyard.llm.ragged import RaggedArray, sizes_to_offsets, find_true_runs

_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
_SPANS_PER_CHUNK = 1 << 12

# Multiplicative hash that spreads batch positions over 32 bits. The modular inverse recovers the position.
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 1 << 32)


@dataclass(frozen=True)
class PassageMatchConfig:
    """Settings for matching duplicate passages of at least ``min_words`` words, using shingles of ``shingle_words`` words.

    Two spans match if the Jaccard similarity of their shingles is at least ``similarity``. They become candidates
    if they agree on ``min_hashes`` of their ``hashes`` min-hashes. The defaults give 98% recall at the threshold.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 6
    min_hashes: int = 3

    def __post_init__(self):
        if (
            not 0 < self.shingle_words < self.min_words
            or not 0 < self.min_hashes <= self.hashes
        ):
            raise ValueError(
                "A passage must be longer than a shingle, and cannot need more hashes than there are"
            )

    @property
    def stretch(self) -> int:
        """The span length in tokens."""
        return self.min_words - self.shingle_words + 1


def build_compact_windows(
    token_hashes: RaggedArray, span_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's minimum token, first span and last span as indices into ``token_hashes.values``.

    The Cartesian trees of all texts are traversed together, breadth first, stopping at nodes that are
    shorter than a span. Ties between equal tokens are broken by hashed position, which keeps the trees shallow.
    """
    position_hashes = np.arange(
        len(token_hashes.values) + 1, dtype=np.uint32
    ) * np.uint32(_HASH_MULTIPLIER)
    ranks = (
        np.append(token_hashes.values, _LOW_32_BITS_MASK) & ~_LOW_32_BITS_MASK
        | position_hashes
    )
    nodes = np.column_stack([token_hashes.offsets[:-1], token_hashes.offsets[1:]])
    levels = [np.empty((3, 0), np.int64)]
    while len(nodes := nodes[nodes[:, 1] - nodes[:, 0] >= span_length]):
        starts, ends = nodes.T
        min_ranks = np.minimum.reduceat(ranks[: ends[-1] + 1], nodes.ravel())[::2]
        roots = (
            min_ranks.astype(np.uint32) * np.uint32(_HASH_MULTIPLIER_INVERSE)
        ).astype(np.int64)
        levels.append(
            np.stack(
                [
                    roots,
                    np.maximum(starts, roots - span_length + 1),
                    np.minimum(roots, ends - span_length),
                ]
            )
        )
        nodes = np.column_stack([starts, roots, roots + 1, ends]).reshape(-1, 2)
    return tuple(np.concatenate(levels, axis=1))


def join_intervals(
    windows: np.ndarray, doc_id: int, passages: PassageMatchConfig
) -> np.ndarray:
    """Intersect a text's shared windows across hash functions and select the first candidate source for each span.

    ``windows`` has sorted rows of (hash function, first span, last span, earliest document with that min-hash).
    Each span is assigned to the document with the most votes from its windows, with ties going to the earliest,
    provided it has at least ``min_hashes`` votes or all of the span's min-hashes are shared.
    Returns rows of (source, first span, last span), excluding those whose source is ``doc_id``.
    """
    hash_id, first, last, source = windows.T
    bounds = np.unique(np.concatenate([first, last + 1]))
    starts = bounds[:-1]
    all_hash_ids = np.arange(passages.hashes)[:, None]
    stride = bounds[-1]
    nearest = (
        np.searchsorted(
            hash_id * stride + first, all_hash_ids * stride + starts, side="right"
        )
        - 1
    )
    covers = (
        (nearest >= 0) & (hash_id[nearest] == all_hash_ids) & (starts <= last[nearest])
    )
    window_sources = source[nearest]
    votes = ((window_sources[:, None] == window_sources) & covers).sum(axis=1) * covers
    max_votes = votes.max(axis=0)
    best_source = np.where(votes == max_votes, window_sources, doc_id).min(axis=0)
    best_source[(max_votes < passages.min_hashes) & ~covers.all(axis=0)] = doc_id
    run_bounds = np.flatnonzero(
        np.concatenate([[True], best_source[1:] != best_source[:-1], [True]])
    )
    candidates = np.column_stack(
        [
            best_source[run_bounds[:-1]],
            bounds[run_bounds[:-1]],
            bounds[run_bounds[1:]] - 1,
        ]
    )
    return candidates[candidates[:, 0] != doc_id]


def find_covered_ranges(
    windows: np.ndarray, passages: PassageMatchConfig
) -> np.ndarray:
    """Return the [start, end) ranges of spans covered by at least ``min_hashes`` windows, regardless of source."""
    starts = np.sort(windows[:, 1])
    ends = np.sort(windows[:, 2] + 1)
    bounds = np.union1d(starts, ends)
    window_counts = np.searchsorted(starts, bounds, side="right") - np.searchsorted(
        ends, bounds, side="right"
    )
    return bounds[find_true_runs(window_counts >= passages.min_hashes)]


def rolling_sums(values: np.ndarray, span_length: int) -> np.ndarray:
    """Return the sum of every ``span_length`` consecutive values. Applied to tokens, this is a rolling hash."""
    totals = np.cumsum(values)
    totals[span_length:] -= totals[:-span_length].copy()
    return totals[span_length - 1 :]


def _previous_occurrences(tokens: np.ndarray) -> np.ndarray:
    """Return the index of each token's previous occurrence, or -1 if there is none."""
    order = np.argsort(tokens, kind="stable")
    previous = np.full(len(tokens), -1)
    previous[order[1:]] = np.where(np.diff(tokens[order]) == 0, order[:-1], -1)
    return previous


def count_nearby_repeats(tokens: np.ndarray, span_length: int) -> np.ndarray:
    """Return, for each token, an upper bound on the number of repeated tokens in any span that contains it.

    The bound is stored at the token's first occurrence, and later ones get -1. The result is empty if all tokens are unique.
    """
    sorted_tokens = np.sort(tokens)
    if (sorted_tokens[1:] != sorted_tokens[:-1]).all():
        return np.empty(0, np.int64)
    previous = _previous_occurrences(tokens)
    token_ids = np.searchsorted(sorted_tokens, tokens)
    max_repeats = np.zeros(len(tokens), int)
    is_repeat = np.zeros(len(tokens) + 2 * (span_length - 1), bool)
    is_repeat[span_length - 1 : 1 - span_length] = (previous >= 0) & (
        np.arange(len(tokens)) - previous < span_length
    )
    np.maximum.at(max_repeats, token_ids, rolling_sums(is_repeat, 2 * span_length - 1))
    return np.where(previous < 0, max_repeats[token_ids], -1)


def may_extend_coverage(
    is_shared: RaggedArray,
    near_repeat: np.ndarray,
    uncovered: RaggedArray,
    passages: PassageMatchConfig,
) -> np.ndarray:
    """Return, per segment, whether a source with only the shared tokens could match and cover an ``uncovered`` word.

    Spans with repeated tokens can match on fewer shared tokens, in which case all of those are flagged in ``near_repeat``.
    """
    span_length = passages.stretch
    segment_ids = is_shared.owners
    shared_positions = np.flatnonzero(is_shared.values)
    shared_counts = rolling_sums(is_shared.values, span_length)
    may_match = shared_counts / (2 * span_length - shared_counts) >= passages.similarity
    may_match |= (
        rolling_sums(is_shared.values & near_repeat, span_length)
        >= passages.similarity * span_length
    )
    span_starts = np.flatnonzero(
        may_match & (segment_ids[: len(may_match)] == segment_ids[span_length - 1 :])
    )
    word_shifts = (uncovered.offsets - is_shared.offsets)[segment_ids[span_starts]]
    uncovered_cumsum = sizes_to_offsets(uncovered.values)
    shared_cumsum = sizes_to_offsets(is_shared.values)
    starts = shared_positions[shared_cumsum[span_starts]] + word_shifts
    ends = (
        shared_positions[shared_cumsum[span_starts + span_length] - 1]
        + word_shifts
        + passages.shingle_words
    )
    return (
        np.bincount(
            segment_ids[span_starts[uncovered_cumsum[ends] > uncovered_cumsum[starts]]],
            minlength=len(is_shared),
        )
        > 0
    )


def select_probe_positions(
    tokens: np.ndarray,
    posting_counts: np.ndarray,
    repeats: np.ndarray,
    uncovered: np.ndarray,
    passages: PassageMatchConfig,
) -> np.ndarray:
    """Return the positions of probe tokens. A source needs at least one to match a span and cover an ``uncovered`` word.

    ``posting_counts`` is the number of excerpts containing each token, or 0 if no earlier text does. ``repeats`` is the
    maximum :func:`count_nearby_repeats` over those excerpts. A match can miss only a few distinct tokens, so it must
    contain one of the rarest (prefix filtering). To cover a word it also needs a token on each side of that word.
    Each span uses whichever of these token sets has the fewest postings.
    """
    span_length = passages.stretch
    is_seen = posting_counts > 0
    is_probe = np.zeros(len(tokens), bool)
    min_overlap = passages.similarity * span_length
    span_indices = np.flatnonzero(rolling_sums(is_seen, span_length) >= min_overlap)[
        :, None
    ] + np.arange(span_length)
    seen_mask = is_seen[span_indices]
    uncovered_cumsum = sizes_to_offsets(uncovered)
    starts = span_indices[:, 0] + seen_mask.argmax(axis=1)
    ends = (
        span_indices[:, -1] - seen_mask[:, ::-1].argmax(axis=1) + passages.shingle_words
    )
    distinct_mask = _previous_occurrences(tokens)[span_indices] < span_indices[:, :1]
    candidate_mask = distinct_mask & seen_mask
    overlap_sizes = np.arange(1, span_length + 1)
    # Each shared token bounds the repeats in the source span, so with n shared tokens the nth largest bound applies.
    repeat_bounds = np.sort(
        np.where(candidate_mask, repeats[span_indices], -1), axis=1
    )[:, ::-1]
    union_sizes = distinct_mask.sum(axis=1)[:, None] + np.maximum(
        span_length - repeat_bounds - overlap_sizes, 0
    )
    meets_threshold = (overlap_sizes / union_sizes >= passages.similarity) & (
        repeat_bounds >= 0
    )
    for row in np.flatnonzero(
        meets_threshold.any(axis=1)
        & (uncovered_cumsum[ends] > uncovered_cumsum[starts])
    ):
        positions = span_indices[row, seen_mask[row]]
        candidates = span_indices[row, candidate_mask[row]]
        sides = []
        rarest = candidates[
            np.argsort(posting_counts[candidates], kind="stable")[
                : len(candidates) - meets_threshold[row].argmax()
            ]
        ]
        for start, end in starts[row] + find_true_runs(
            uncovered[starts[row] : ends[row]]
        ):
            left = positions[positions < end]
            right = positions[positions + passages.shingle_words > start]
            sides.append(
                min(left, right, key=lambda probes: posting_counts[probes].sum())
            )
        is_probe[
            min(
                rarest,
                np.concatenate(sides),
                key=lambda probes: posting_counts[probes].sum(),
            )
        ] = True
    return np.flatnonzero(is_probe)


class SourceText:
    """The tokens of an earlier document, indexed for verifying candidate passages."""

    def __init__(self, tokens: np.ndarray, passages: PassageMatchConfig):
        self._tokens = tokens
        self._stretch = passages.stretch
        self._similarity = passages.similarity
        self._sorted_tokens, self._first_places = np.unique(tokens, return_index=True)
        self._sorted_stretches = np.sort(rolling_sums(tokens, self._stretch))

    def verify(self, passage: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
        """Return a mask of the passage's resolved spans and the first and last shared token of each run of matches.

        A span is resolved if it matches a source span and both its end tokens are shared, so a run fully covers it.
        """
        _, matches = _search_sorted(
            self._sorted_stretches, rolling_sums(passage, self._stretch)
        )
        token_indices, is_shared = _search_sorted(self._sorted_tokens, passage)
        has_min_overlap = (
            rolling_sums(is_shared, self._stretch) >= self._similarity * self._stretch
        )
        candidates = np.flatnonzero(has_min_overlap & ~matches)
        if len(candidates) and len(self._sorted_stretches):
            source_positions = np.where(
                is_shared, self._first_places[token_indices], np.iinfo(np.int32).max
            )
            for start in range(0, len(candidates), _SPANS_PER_CHUNK):
                chunk = candidates[start : start + _SPANS_PER_CHUNK]
                matches[chunk] = (
                    self._aligned_similarity(passage, source_positions, chunk)
                    >= self._similarity
                )
        shared_positions, (starts, ends) = (
            np.flatnonzero(is_shared),
            find_true_runs(matches).T,
        )
        first_indices = np.searchsorted(shared_positions, starts)
        last_indices = np.searchsorted(shared_positions, ends + self._stretch - 1) - 1
        is_resolved = (
            matches & is_shared[: len(matches)] & is_shared[self._stretch - 1 :]
        )
        return is_resolved, list(
            zip(
                shared_positions[first_indices].tolist(),
                shared_positions[last_indices].tolist(),
            )
        )

    def _aligned_similarity(
        self, passage: np.ndarray, source_positions: np.ndarray, span_starts: np.ndarray
    ) -> np.ndarray:
        """Return each span's Jaccard similarity to the source span at the median alignment offset of its tokens."""
        span_indices = span_starts[:, None] + np.arange(self._stretch)
        offsets = np.sort(
            source_positions[span_indices] - np.arange(self._stretch), axis=1
        )
        aligned_starts = offsets[:, int(self._similarity * self._stretch / 2)].clip(
            0, len(self._tokens) - self._stretch
        )
        passage_spans = passage[span_indices]
        source_spans = sliding_window_view(self._tokens, self._stretch)[aligned_starts]
        union_sizes = _count_distinct_per_row(np.hstack([passage_spans, source_spans]))
        return (
            _count_distinct_per_row(passage_spans)
            + _count_distinct_per_row(source_spans)
            - union_sizes
        ) / union_sizes


def _search_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's index in a sorted array and a mask of the queries that were found."""
    if not len(sorted_values):
        return np.zeros(len(queries), np.int64), np.zeros(len(queries), bool)
    indices = np.minimum(
        np.searchsorted(sorted_values, queries), len(sorted_values) - 1
    )
    return indices, sorted_values[indices] == queries


def _count_distinct_per_row(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values, axis=1)
    return 1 + np.count_nonzero(sorted_values[:, 1:] != sorted_values[:, :-1], axis=1)
