"""Tokenize blocks of texts into dictionary-encoded words, so that each distinct word is processed only once."""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bookyield.llm.arrays import (
    to_list_array,
    to_string_array,
    flatten_strings,
    gather_and_concat_lists,
    lengths_to_offsets,
    lengths_to_parent_indices,
    lookup_indices,
)

WHITE_SPACE = " \t\n\v\f\r"


def build_byte_mask(characters: str) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte value, that is true for the given ASCII characters."""
    return np.isin(np.arange(256), list(characters.encode("ascii")))


NOT_SPACE = ~build_byte_mask(WHITE_SPACE)
_LETTERS = build_byte_mask(string.ascii_letters) | (np.arange(256) > 127)
_LETTERS_AND_DIGITS = _LETTERS | build_byte_mask(string.digits)


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts as dictionary-encoded words: text i consists of `vocabulary[ids[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> TokenizedTexts:
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The parent text index of each word occurrence."""
        return lengths_to_parent_indices(self.counts)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum `values`, indexed by vocabulary ID, over the words of each text."""
        return np.bincount(self.owners, values[self.ids], len(self.counts))

    def to_lists(self) -> pa.Array:
        return to_list_array(self.vocabulary.take(self.ids), self.offsets)


class TokenCache:
    """Per-worker cache of token IDs by word. It accepts no new entries once full, as frequent words appear early."""

    def __init__(self, max_bytes: int = 48 << 20) -> None:
        self._most_bytes = max_bytes
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(
        self, words: TokenizedTexts, encode_uncached: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the token IDs of each text. `encode_uncached` must return a list of IDs for each uncached word."""
        vocab_indices = lookup_indices(self._words, words.vocabulary)
        cache_indices = np.full(len(words.vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        uncached_words = words.vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        token_ids = pa.concat_arrays([self._ids, encode_uncached(uncached_words)])
        if (
            self._words.nbytes + uncached_words.nbytes + token_ids.nbytes
            <= self._most_bytes
        ):
            self._words, self._ids = (
                pa.concat_arrays([self._words, uncached_words]),
                token_ids,
            )
        return gather_and_concat_lists(
            token_ids, cache_indices[words.ids], words.offsets
        )


def find_run_bounds(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of maximal runs of true values in `mask`. Runs never cross text boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    np.logical_and(mask[1:], mask[:-1], out=continues_run[1:-1])
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def extract_byte_runs(
    texts: pa.Array, byte_mask: np.ndarray, split_offsets: np.ndarray | None = None
) -> TokenizedTexts:
    """Extract maximal runs of the bytes selected by `byte_mask`, also splitting before each of `split_offsets`."""
    data, offsets = flatten_strings(texts)
    is_selected = byte_mask[data]
    starts, ends = find_run_bounds(
        is_selected,
        offsets if split_offsets is None else np.append(offsets, split_offsets),
    )
    return TokenizedTexts.of(
        to_string_array(data[is_selected], lengths_to_offsets(ends - starts)),
        np.searchsorted(starts, offsets),
    )


def extract_normalized_words(texts: pa.Array, digits: bool = True) -> TokenizedTexts:
    """Tokenize texts into lowercase runs of Unicode letters, combining marks and, optionally, digits."""
    non_ascii_separator_pattern = (
        r"[^\x00-\x7f\pL\pM\pN]" if digits else r"[^\x00-\x7f\pL\pM]"
    )
    cleaned = pc.replace_substring_regex(
        pc.utf8_lower(texts), non_ascii_separator_pattern, " "
    )
    return extract_byte_runs(cleaned, _LETTERS_AND_DIGITS if digits else _LETTERS)
