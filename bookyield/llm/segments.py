"""Minimizer-based text segmentation, for grouping identical byte windows without comparing every window.

A window's anchor is its minimizer (Roberts et al., 2004): the fixed-length substring with the smallest hash, taking
the leftmost on ties. It depends only on the window's bytes, so identical windows have the same anchor at the same
offset. Consecutive windows usually share an anchor, and each such run forms a segment.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from bookyield.llm.arrays import run_starts, iter_bounded_slices

# Any large odd constant with good bit mixing works.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Hashing makes about a dozen passes over each chunk, so chunks should fit in the CPU cache.
_PART_BYTES = 1 << 17


class Segments(NamedTuple):
    """Each segment's source row index and its start, end and anchor offsets in the concatenated texts."""

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray


def _rolling_reduce(
    values: np.ndarray, width: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce each sliding window of `width` values with `combine`, doubling the covered width on each pass."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _HASH_MULTIPLIER
    mixed ^= mixed >> 15
    mixed += right
    return mixed


def _segment_chunk(
    data: np.ndarray, offsets: np.ndarray, length: int, anchor_length: int
) -> Segments:
    sort_keys = (
        _rolling_reduce(data.astype(np.uint32), anchor_length, _combine_hashes).astype(
            np.uint64
        )
        << 32
    )
    sort_keys |= np.arange(len(sort_keys), dtype=np.uint64)
    anchors = _rolling_reduce(sort_keys, length - anchor_length + 1, np.minimum).astype(
        np.uint32
    )

    starts = np.union1d(run_starts(anchors), offsets[offsets < len(anchors)])
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(
        np.append(starts, len(anchors))[1:] - 1 + length, offsets[row_indices + 1]
    )
    # Drop windows that cross a text boundary; they were computed only for simplicity.
    is_valid = ends - starts >= length
    return Segments(
        row_indices[is_valid],
        starts[is_valid],
        ends[is_valid],
        anchors[starts[is_valid]].astype(np.int64),
    )


def cut(
    data: np.ndarray, offsets: np.ndarray, length: int, anchor_length: int
) -> Segments:
    """Split texts into overlapping segments so that each `length`-byte window falls in exactly one segment."""
    chunk_results = [np.empty((len(Segments._fields), 0), np.int64)]
    for chunk in iter_bounded_slices(np.diff(offsets), _PART_BYTES):
        chunk_offsets = offsets[chunk.start : chunk.stop + 1]
        row_indices, *positions = _segment_chunk(
            data[chunk_offsets[0] : chunk_offsets[-1]],
            chunk_offsets - chunk_offsets[0],
            length,
            anchor_length,
        )
        chunk_results.append(
            np.vstack(
                [row_indices + chunk.start, np.array(positions) + chunk_offsets[0]]
            )
        )
    return Segments(*np.hstack(chunk_results))
