"""Inverted index that uses block-max WAND to find all entries whose score for a query meets a threshold.

Posting lists are split into blocks aligned on entry ID, and each block stores its maximum weight (Ding and
Suel, 2011; Dimopoulos, Nepomnyachiy and Suel, 2013). A query skips any block where its terms' maxima sum to less
than the threshold. In the remaining blocks, WAND advances the term cursors from pivot to pivot, using those maxima
as upper bounds, and scores only entries where enough cursors align. Each step is vectorized over a batch of queries.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from bookyield.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    run_starts,
    iter_bounded_slices,
)

# Limits memory usage per query batch.
_BLOCKS_PER_BATCH = 1 << 18
# Upper bounds are summed in a different order than scores, so rounding error could otherwise prune a valid hit.
_SCORE_TOLERANCE = 1e-9


class Hits(NamedTuple):
    queries: np.ndarray
    entries: np.ndarray
    scores: np.ndarray


class BlockMaxIndex:
    """Index of (term, entry, positive weight) postings. An entry's score is the sum of its query term weights."""

    def __init__(
        self,
        terms: np.ndarray,
        entries: np.ndarray,
        weights: np.ndarray,
        block_size: int = 4,
    ) -> None:
        self._n_blocks = int(entries.max(initial=0)) // block_size + 1
        self._span = self._n_blocks * block_size
        keys = terms.astype(np.int64) * self._span + entries
        order = np.argsort(keys)
        self._keys = keys[order]
        self._entries = entries[order].astype(np.int64)
        self._weights = weights[order]

        block_starts = run_starts(self._keys // block_size)
        self._block_offsets = np.append(block_starts, len(keys))
        self._block_numbers = self._entries[block_starts] // block_size
        self._block_maxima = np.maximum.reduceat(self._weights, block_starts)
        self._term_offsets = lengths_to_offsets(np.bincount(terms[order][block_starts]))

    def _wand(
        self, group_keys: np.ndarray, blocks: np.ndarray, threshold: float
    ) -> Iterator[Hits]:
        """Run WAND with one cursor per block. `group_keys` groups the cursors by query and block number."""
        cursors = self._block_offsets[blocks]
        while len(cursors):
            order = np.argsort(
                group_keys * self._span + self._entries[cursors], kind="stable"
            )
            group_keys = group_keys[order]
            blocks = blocks[order]
            cursors = cursors[order]
            group_starts = run_starts(group_keys)
            current_entries = self._entries[cursors]
            group_ends = np.append(group_starts[1:], len(group_keys))
            group_idx = lengths_to_parent_indices(group_ends - group_starts)

            # The pivot is the first entry at which the cumulative upper bound reaches the threshold.
            cumulative_bounds = np.append(0, np.cumsum(self._block_maxima[blocks]))
            pivots = (
                np.searchsorted(
                    cumulative_bounds,
                    cumulative_bounds[group_starts] + threshold - _SCORE_TOLERANCE,
                )
                - 1
            )
            has_pivot = pivots < group_ends
            pivots = current_entries[np.minimum(pivots, group_ends - 1)]
            is_aligned = has_pivot & (current_entries[group_starts] == pivots)
            should_score = is_aligned[group_idx] & (
                current_entries == pivots[group_idx]
            )
            scores = np.bincount(
                group_idx[should_score],
                self._weights[cursors[should_score]],
                len(group_starts),
            )
            is_hit = scores >= threshold
            yield Hits(
                group_keys[group_starts[is_hit]] // self._n_blocks,
                pivots[is_hit],
                scores[is_hit],
            )

            lagging = np.flatnonzero(
                has_pivot[group_idx] & (current_entries < pivots[group_idx])
            )
            cursors[lagging] = np.searchsorted(
                self._keys,
                self._keys[cursors[lagging]]
                - current_entries[lagging]
                + pivots[group_idx[lagging]],
            )
            cursors += should_score
            is_active = has_pivot[group_idx] & (
                cursors < self._block_offsets[blocks + 1]
            )
            group_keys = group_keys[is_active]
            blocks = blocks[is_active]
            cursors = cursors[is_active]

    def search(self, terms: np.ndarray, offsets: np.ndarray, threshold: float) -> Hits:
        """Return all (query, entry) pairs that score at least `threshold`, which must be positive.

        The terms of query i are `terms[offsets[i]:offsets[i + 1]]`. They must be distinct and present in the index.
        """
        hits = [Hits(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        first_blocks = self._term_offsets[terms]
        blocks_per_term = self._term_offsets[terms + 1] - first_blocks
        blocks_per_query = np.diff(lengths_to_offsets(blocks_per_term)[offsets])
        for batch in iter_bounded_slices(
            blocks_per_query + self._n_blocks, _BLOCKS_PER_BATCH
        ):
            term_slice = slice(offsets[batch.start], offsets[batch.stop])
            blocks = concat_ranges(
                first_blocks[term_slice], blocks_per_term[term_slice]
            )
            group_keys = (
                lengths_to_parent_indices(blocks_per_query[batch]) * self._n_blocks
                + self._block_numbers[blocks]
            )
            is_candidate = (
                np.bincount(group_keys, self._block_maxima[blocks])
                >= threshold - _SCORE_TOLERANCE
            )[group_keys]
            hits.extend(
                self._wand(
                    group_keys[is_candidate] + batch.start * self._n_blocks,
                    blocks[is_candidate],
                    threshold,
                )
            )
        return Hits(*map(np.concatenate, zip(*hits)))
