"""Byte-level BPE encoding and decoding for vocabularies in the JSON format of the `tokenizers` library."""

from __future__ import annotations

import json
import re
import string
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col
from tokenizers.pre_tokenizers import ByteLevel

from bookyield.llm.arrays import (
    to_list_array,
    to_string_array,
    flatten_strings,
    lengths_to_offsets,
)
from bookyield.llm.bpe_trie import MergeRules, TrieNode
from bookyield.llm.frames import text_or_empty
from bookyield.llm.words import TokenCache, TokenizedTexts, build_byte_mask
from bookyield.llm.workers import Columns, annotate

# The vocabulary maps these bytes to the same code points, and all other bytes to U+0100 and above.
_PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
_NON_PRINTABLE_BYTE_MAP = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), start=256)
)

_WHITESPACE_CHARS = [chr(code) for code in range(0x3001) if chr(code).isspace()]

_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_NON_PRINTABLE_BYTE_MAP).encode("latin-1")


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        (model["type"], pre_tokenizer.get("type"), definition["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in _MODEL_OPTIONS)
        and not any(
            token[option]
            for token in definition["added_tokens"]
            for option in _ADDED_TOKEN_OPTIONS
        )
    )


def _build_boundary_table(added_tokens: Iterable[str]) -> np.ndarray:
    """Build a lookup table marking adjacent byte pairs that never occur within a word or added token."""
    is_whitespace_end = np.isin(
        np.arange(256), [char.encode()[-1] for char in _WHITESPACE_CHARS]
    )
    is_letter = build_byte_mask(string.ascii_letters)
    is_boundary = np.zeros((256, 256), bool)
    is_boundary[~is_whitespace_end, ord(" ")] = True
    is_boundary[is_letter, :128] = ~is_letter[:128]
    for token in added_tokens:
        is_boundary[list(token.encode()[:-1]), list(token.encode()[1:])] = False
    return is_boundary.ravel()


class BytePairEncoder:
    """Encodes batches of texts. Uses `tokenizers` only for pre-tokenization, so both classify letters the same way."""

    def __init__(self, definition: dict) -> None:
        model = definition["model"]
        self._added = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._around_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        vocab = {
            _token_to_bytes(token): token_id
            for token, token_id in model["vocab"].items()
            if token not in self._added
        }
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._rules = MergeRules(
            vocab,
            ((_token_to_bytes(left), _token_to_bytes(right)) for left, right in merges),
        )
        self._splitter = ByteLevel(add_prefix_space=False)
        self._cuts = _build_boundary_table(self._added)
        self._memo = TokenCache()

    def _insert(self, chunk: str, trie: TrieNode) -> Iterator[list[int]]:
        """Insert a chunk's words into the trie and yield the list that will hold each word's or added token's IDs."""
        for index, part in enumerate(self._around_added.split(chunk)):
            if index % 2:
                yield [self._added[part]]
            elif part.removeprefix(" ").isalpha():
                yield trie.insert(part.encode())
            else:
                for word, _ in self._splitter.pre_tokenize_str(part):
                    yield trie.insert(_token_to_bytes(word))

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        trie = TrieNode()
        ids_per_word = []
        chunk_offsets = [0]
        for chunk in chunks.to_pylist():
            ids_per_word.extend(self._insert(chunk, trie))
            chunk_offsets.append(len(ids_per_word))
        self._rules.encode(trie)
        token_ids = np.fromiter(chain.from_iterable(ids_per_word), np.int32)
        word_offsets = lengths_to_offsets(list(map(len, ids_per_word)))
        return to_list_array(token_ids, word_offsets[chunk_offsets])

    def encode(self, texts: pa.Array) -> pa.Array:
        """Split texts at guaranteed boundaries into chunks (mostly single words) and encode them, reusing cached IDs."""
        data, offsets = flatten_strings(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return self._memo.encode(
            TokenizedTexts.of(
                to_string_array(data, boundaries), np.searchsorted(boundaries, offsets)
            ),
            self._encode_chunks,
        )


class BytePairDecoder:
    """Decodes batches of token ID lists."""

    def __init__(self, definition: dict) -> None:
        id_to_bytes = {
            token["id"]: token["content"].encode()
            for token in definition["added_tokens"]
        }
        for piece, token_id in definition["model"]["vocab"].items():
            id_to_bytes[token_id] = id_to_bytes.get(token_id) or _token_to_bytes(piece)
        # The last entry is an empty placeholder for out-of-vocabulary IDs.
        self._pieces = pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 2)
            ],
            pa.large_binary(),
        )

    def decode(self, id_lists: pa.Array) -> list[str]:
        token_ids = id_lists.flatten().fill_null(-1).to_numpy()
        data, token_offsets = flatten_strings(
            self._pieces.take(
                np.clip(token_ids, -1, len(self._pieces) - 1) % len(self._pieces)
            )
        )
        text_offsets = token_offsets[
            lengths_to_offsets(id_lists.value_lengths().to_numpy())
        ].tolist()
        return [
            str(data[start:end], "utf-8", "replace")
            for start, end in zip(text_offsets, text_offsets[1:])
        ]


def load_tokenizer_definition(tokenizer_path: str) -> dict:
    """Load a tokenizer JSON file, raising `ValueError` unless it defines plain byte-level BPE."""
    definition = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
    if not _is_plain_byte_level(definition):
        raise ValueError(f"{tokenizer_path} is not a plain byte-level BPE tokenizer.")
    return definition


def encode_texts(
    docs_df: DataFrame, tokenizer_path: str, decoded_as: str | None = None
) -> DataFrame:
    """Add a `token_ids` column matching the `tokenizers` output for `text`, without adding special tokens.

    Each task builds a trie of the distinct uncached words in a few megabytes of text, so repeated words and shared
    prefixes are encoded once, without a shuffle. If `decoded_as` is set, the IDs are also decoded into that column,
    avoiding the second Python round trip of calling `decode_ids`.

    Added tokens that appear literally in the text map to their IDs. Null and empty texts produce no IDs, and long
    texts are never truncated. Duplicate rows are preserved, and existing output columns are overwritten.
    """

    def encode_batch(texts: pa.Array) -> Columns:
        encoder, decoder = tokenizer_broadcast.value
        token_ids = encoder.encode(texts)
        return {"token_ids": token_ids} | (
            {decoded_as: decoder.decode(token_ids)} if decoded_as else {}
        )

    definition = load_tokenizer_definition(tokenizer_path)
    tokenizer_broadcast = docs_df.sparkSession.sparkContext.broadcast(
        (BytePairEncoder(definition), BytePairDecoder(definition))
    )
    schema = pa.schema(
        {"token_ids": pa.list_(pa.int32())}
        | ({decoded_as: pa.string()} if decoded_as else {})
    )
    return annotate(docs_df, [text_or_empty()], encode_batch, schema)


def decode_ids(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode `token_ids` into a `decoded` text column, including special tokens.

    Null and empty lists decode to an empty string, null and unknown IDs are skipped, and invalid UTF-8 is replaced
    with U+FFFD. Duplicate rows are preserved, and an existing `decoded` column is overwritten.
    """
    decoder_broadcast = df.sparkSession.sparkContext.broadcast(
        BytePairDecoder(load_tokenizer_definition(tokenizer_path))
    )
    token_ids = coalesce(col("token_ids"), array())
    return annotate(
        df,
        [token_ids],
        lambda id_lists: {"decoded": decoder_broadcast.value.decode(id_lists)},
        pa.schema({"decoded": pa.string()}),
    )
