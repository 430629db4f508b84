"""Text statistics for quality filtering. Words are delimited by ASCII whitespace."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from bookyield.llm.arrays import flatten_strings, lengths_to_offsets
from bookyield.llm.frames import text_or_empty
from bookyield.llm.words import (
    NOT_SPACE,
    WHITE_SPACE,
    TokenizedTexts,
    build_byte_mask,
    extract_byte_runs,
)
from bookyield.llm.workers import Columns, annotate

_SYMBOLS = "#*$%&|<>"
# Byte masks for the character classes counted within words. Each UTF-8 code point has one non-continuation byte.
_CHARACTER_COUNTS = {
    "word_chars": np.arange(256) & 0xC0 != 0x80,
    "n_symbols": build_byte_mask(_SYMBOLS),
    "n_punctuation": build_byte_mask(string.punctuation) & ~build_byte_mask(_SYMBOLS),
    "n_capitals": build_byte_mask(string.ascii_uppercase),
    "n_digits": build_byte_mask(string.digits),
}
STATISTICS = ("n_words", *_CHARACTER_COUNTS, "n_lines", "n_dup_lines", "n_repeat_words")

_NOT_LINE_BREAK = ~build_byte_mask("\n")
_WINDOW_WORDS = 3


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    """Count the words in each text that belong to an n-gram occurring more than once in that text."""
    last_offset = _WINDOW_WORDS - 1
    starts = np.flatnonzero(words.owners[:-last_offset] == words.owners[last_offset:])
    ngram_ids = words.owners[starts]
    for offset in range(_WINDOW_WORDS):
        ngram_keys = ngram_ids.astype(np.int64) << 32 | words.ids[starts + offset]
        ngram_ids = pa.array(ngram_keys).dictionary_encode().indices.to_numpy()
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    in_repeated_ngram = np.zeros(len(words.ids), bool)
    in_repeated_ngram[starts[:, None] + np.arange(_WINDOW_WORDS)] = True
    return np.bincount(words.owners[in_repeated_ngram], minlength=len(words.counts))


def _count_lines(texts: pa.Array) -> Columns:
    lines = extract_byte_runs(texts, _NOT_LINE_BREAK)
    is_nonblank = (
        pc.binary_length(pc.ascii_trim(lines.vocabulary, WHITE_SPACE)).to_numpy()[
            lines.ids
        ]
        > 0
    )
    text_indices = lines.owners[is_nonblank]
    n_lines = np.bincount(text_indices, minlength=len(texts))
    n_distinct = np.bincount(
        np.unique(text_indices << 32 | lines.ids[is_nonblank]) >> 32,
        minlength=len(texts),
    )
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct}


def _compute_statistics(texts: pa.Array) -> Columns:
    words = extract_byte_runs(texts, NOT_SPACE)
    vocab_bytes, offsets = flatten_strings(words.vocabulary)
    char_counts = {
        name: words.total(
            np.diff(lengths_to_offsets(byte_mask[vocab_bytes])[offsets])
        ).astype(np.int64)
        for name, byte_mask in _CHARACTER_COUNTS.items()
    }
    return {
        "n_words": words.counts,
        "n_repeat_words": _count_repeated_words(words),
        **char_counts,
        **_count_lines(texts),
    }


def add_statistics(docs: DataFrame) -> DataFrame:
    """Add the `STATISTICS` columns, computed over the full `text`. All counts are zero for a null text.

    `word_chars` counts code points; the other character counts are ASCII-only. Lines are split on line feeds and
    blank lines are ignored. A line is a duplicate if it equals an earlier line. `n_repeat_words` counts the words
    covered by trigrams that occur more than once in the text.
    """
    return annotate(
        docs,
        [text_or_empty()],
        _compute_statistics,
        pa.schema(dict.fromkeys(STATISTICS, pa.int64())),
    )
