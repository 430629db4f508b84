"""Encode batches of texts with a tokenizer from the `tokenizers` library."""

from __future__ import annotations

import string
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from bookyield.llm.arrays import to_list_array, flatten_strings, lengths_to_offsets
from bookyield.llm.words import (
    NOT_SPACE,
    WHITE_SPACE,
    TokenCache,
    build_byte_mask,
    extract_byte_runs,
)

_SPLIT_PUNCTUATION = ".,"
_IS_LETTER = build_byte_mask(string.ascii_letters)
_IS_STOP = build_byte_mask(_SPLIT_PUNCTUATION)
_LATIN_LETTERS = [
    chr(code_point) for code_point in range(0x250) if chr(code_point).isalpha()
]
_PROBE_TEXT = " It's  2.5 o'clock,\tÉmile...\n\nReally,yes ?! "


def _ids_to_arrow(id_lists: list[list[int]]) -> pa.Array:
    return to_list_array(
        np.fromiter(chain.from_iterable(id_lists), np.int32),
        lengths_to_offsets(list(map(len, id_lists))),
    )


class TextEncoder:
    """Encodes full texts without special tokens, truncation or padding."""

    def __init__(self, tokenizer_path: str) -> None:
        self._tokenizer = Tokenizer.from_str(
            Path(tokenizer_path).read_text(encoding="utf-8")
        )
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, texts: pa.Array) -> pa.Array:
        return _ids_to_arrow(list(map(self.ids_of, texts.to_pylist())))


class WordEncoder(TextEncoder):
    """Produces the same ids as `TextEncoder` several times faster by caching each word's tokens on the worker.

    The normalized form of each Latin letter is precomputed, so words made of those letters go straight to the model.
    The tokenizer must discard whitespace and split words at periods and commas; others raise `ValueError`.
    """

    def __init__(self, tokenizer_path: str) -> None:
        super().__init__(tokenizer_path)
        pieces_by_letter = {letter: self._prepared(letter) for letter in _LATIN_LETTERS}
        self._spellings = {
            ord(letter): pieces[0]
            for letter, pieces in pieces_by_letter.items()
            if len(pieces) == 1
        }
        self._letters = frozenset(map(chr, self._spellings))
        self._memo = TokenCache()

        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = _PROBE_TEXT + "".join(sorted(self._letters))
        has_unsupported_tokens = any(
            token.isalpha() or set(token) & set(_SPLIT_PUNCTUATION + WHITE_SPACE)
            for token in added_tokens
        )
        if has_unsupported_tokens or self.encode(pa.array([probe])).to_pylist() != [
            self.ids_of(probe)
        ]:
            raise ValueError(f"{tokenizer_path} cannot be applied word by word.")

    def _prepared(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        tokenize = self._tokenizer.model.tokenize
        has_only_known_letters = self._letters.issuperset
        id_lists = [
            (
                [token.id for token in tokenize(word.translate(self._spellings))]
                if has_only_known_letters(word)
                else self.ids_of(word)
            )
            for word in words.to_pylist()
        ]
        return _ids_to_arrow(id_lists)

    def encode(self, texts: pa.Array) -> pa.Array:
        text_bytes, _ = flatten_strings(texts)
        punct_offsets = np.flatnonzero(_IS_STOP[text_bytes])
        return self._memo.encode(
            extract_byte_runs(
                texts,
                NOT_SPACE,
                punct_offsets[_IS_LETTER[text_bytes[punct_offsets - 1]]],
            ),
            self._encode_words,
        )
