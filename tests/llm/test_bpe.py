import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from bookyield.llm import bpe
from bookyield.llm.bpe_trie import TrieNode
from bookyield.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, get_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    values_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t'sa1.=é  \x1c中",
    "  ",
    "'ll",
    "the",
    "aaa",
    "00",
    "----",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def encoder():
    return bpe.BytePairEncoder(
        bpe.load_tokenizer_definition(get_tokenizer_path(BYTE_TOKENIZER))
    )


def expected_ids(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_trie_stores_shared_prefixes_once():
    trie = TrieNode()
    words = [b"tokens", b"token", b"tokenize", b"top", b"token", b"a"]
    slots = [trie.insert(word) for word in words]
    prefixes = {word[:end] for word in words for end in range(1, len(word) + 1)}
    assert sum(
        len(node.path) - parent_depth for parent_depth, node in trie.depth_first()
    ) == len(prefixes)
    assert slots[1] is slots[4] and slots[0] is not slots[1]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
    )
)
def test_encode_matches_reference_for_arbitrary_texts(library, encoder, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == expected_ids(library, texts)


def test_encode_matches_reference_for_concatenated_tokens(library, encoder):
    rng = random.Random(1)
    texts = [
        library.decode(rng.choices(range(50256), k=4)).replace(" ", "")
        for _ in range(20_000)
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected_ids(library, texts)


def test_round_trips_edge_case_long_and_duplicate_documents(spark, library):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 200_000), "a" * 300_000, "same", "same"]
    docs = documents(spark, texts, [*range(len(texts) - 2), None, None])
    docs = with_conflicting_columns(docs, "token_ids", "decoded")
    result_df = bpe.decode_ids(
        bpe.encode_texts(docs, get_tokenizer_path(BYTE_TOKENIZER)),
        get_tokenizer_path(BYTE_TOKENIZER),
    )
    table = result_df.toArrow().sort_by("doc_id")
    assert table["token_ids"].to_pylist() == expected_ids(library, texts)
    assert table["decoded"].to_pylist() == [text or "" for text in texts]
    assert result_df.columns == docs.columns and set(table["_work0"].to_pylist()) == {
        "mine"
    }


def test_decode_matches_reference_for_arbitrary_ids(spark, library):
    rng = random.Random(2)
    id_lists = [
        rng.choices([*range(90, 260), 50256, 60000], k=rng.randint(0, 12))
        for _ in range(500)
    ]
    df = spark.createDataFrame(
        enumerate([*id_lists, None, [None, -5, 64]]),
        "doc_id long, token_ids array<int>",
    )
    decoded = values_sorted_by_id(
        bpe.decode_ids(df, get_tokenizer_path(BYTE_TOKENIZER)), "decoded"
    )
    assert decoded == [
        *(library.decode(ids, skip_special_tokens=False) for ids in id_lists),
        "",
        "a",
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_tokenizer_definition(get_tokenizer_path(WORD_TOKENIZER))
