"""Simple-8b integer compression: pack as many ids as fit into each 64-bit word (Anh and Moffat, 2010).

The top four bits of a word select one of sixteen layouts for the 60-bit payload, which holds equal-width codes
starting at the least significant bit. An id is encoded as id + 1. Code zero is an escape: the id is stored as the
next entry of a separate list, so a rare large id does not force adjacent small ids into wide slots.

Words never span blocks of `BLOCK_IDS` ids, so blocks can be packed in parallel and any contiguous range of blocks
can be unpacked from its offsets alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from bookyield.llm.arrays import lengths_to_offsets

BLOCK_IDS = 1024

# Codes per word and bits per code, indexed by selector. Selectors 0 and 1 encode runs of code 1.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)

_PAYLOAD_BITS = 60
_ESCAPE_CODE = 0
_BLOCK_END = 255


@dataclass(frozen=True)
class PackedBlocks:
    """Complete encoded blocks, with per-block counts of words and escaped ids."""

    words: np.ndarray
    escapes: np.ndarray
    word_counts: np.ndarray
    escape_counts: np.ndarray


def _densest_selectors(widths: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most codes into a word starting at each position."""
    selectors = np.full(len(widths), len(COUNTS) - 1, np.uint8)
    max_widths = np.append(widths, np.full(COUNTS[0], _BLOCK_END, np.uint8))
    for selector in reversed(range(len(COUNTS) - 1)):
        extra_slots = COUNTS[selector] - COUNTS[selector + 1]
        max_widths = np.maximum(max_widths[:-extra_slots], max_widths[extra_slots:])
        selectors -= max_widths[: len(widths)] <= WIDTHS[selector]
    return selectors


def pack(ids: np.ndarray) -> PackedBlocks:
    """Pack unsigned 32-bit ids, zero-padding the last block."""
    ids = np.pad(ids.astype(np.uint32), (0, -len(ids) % BLOCK_IDS)).reshape(
        -1, BLOCK_IDS
    )
    codes = ids.astype(np.uint64) + 1
    widths = np.frexp(codes)[1].astype(np.uint8)

    # An escape costs half a word, so it is worthwhile for an id that would halve the number of codes in its word.
    p90_widths = np.sort(widths, axis=1, kind="stable")[:, [BLOCK_IDS * 9 // 10]]
    is_escaped = widths > 2 * p90_widths
    widths[ids == 0] = 0
    codes[is_escaped], widths[is_escaped] = _ESCAPE_CODE, 1

    # Each word starts where the previous one ends, so scan sequentially within a block, vectorized across blocks.
    widths = np.pad(widths, ((0, 0), (0, 1)), constant_values=_BLOCK_END).ravel()
    selectors = _densest_selectors(widths)
    is_word_start = np.zeros(len(widths), bool)
    positions = np.arange(len(ids)) * (BLOCK_IDS + 1)
    while len(positions):
        is_word_start[positions] = True
        positions = positions + COUNTS[selectors[positions]]
        positions = positions[widths[positions] != _BLOCK_END]

    selectors = selectors[is_word_start]
    is_word_start = is_word_start.reshape(-1, BLOCK_IDS + 1)[:, :-1]
    word_starts = np.flatnonzero(is_word_start)
    codes = codes.ravel()
    words = selectors.astype(np.uint64) << _PAYLOAD_BITS
    for selector, width in enumerate(WIDTHS):
        if width and len(word_indices := np.flatnonzero(selectors == selector)):
            slots = np.arange(COUNTS[selector])[:, None]
            words[word_indices] |= np.bitwise_or.reduce(
                codes[word_starts[word_indices] + slots]
                << (slots * width).astype(np.uint64)
            )
    return PackedBlocks(
        words, ids[is_escaped], is_word_start.sum(axis=1), is_escaped.sum(axis=1)
    )


def unpack(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """Decode complete blocks into ids, using one vectorized pass per selector."""
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    word_starts = lengths_to_offsets(COUNTS[selectors])
    codes = np.ones(word_starts[-1], np.uint64)
    for selector, width in enumerate(WIDTHS):
        if width and len(word_indices := np.flatnonzero(selectors == selector)):
            slots = np.arange(COUNTS[selector])[:, None]
            codes[word_starts[word_indices] + slots] = (
                words[word_indices] >> (slots * width).astype(np.uint64)
                & (1 << width) - 1
            )
    ids = (codes - 1).astype(np.uint32)
    ids[codes == _ESCAPE_CODE] = escapes
    return ids
