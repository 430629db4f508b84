import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from bookyield.llm import simple8b
from bookyield.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, get_tokenizer_path
from bookyield.llm.token_files import read_token_files, write_token_files
from bookyield.llm.token_format import TokenReader, TokenWriter
from bookyield.llm.tokenizing import WordEncoder
from bookyield.session import temporary_settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

TOKEN_IDS = st.integers(0, 32).flatmap(
    lambda bits: st.integers(max(2**bits - 3, 0), 2**bits - 1)
)
TEXT_FRAGMENTS = st.characters(max_codepoint=0x30F) | st.sampled_from(
    [*" \n.,'1JİΣ\u030c\u00a0", "'S", "<|endoftext|>"]
)


def serialize_token_file(sequences: list[list[int]]) -> bytes:
    sink = pa.BufferOutputStream()
    writer = TokenWriter(sink)
    for doc_id, ids in enumerate(sequences):
        writer.add(pa.array([doc_id]), pa.array([ids], pa.list_(pa.int32())))
    writer.finish()
    return sink.getvalue().to_pybytes()


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.tuples(TOKEN_IDS, st.sampled_from([1, 1, 2, 7, 130, 900])), max_size=30)
)
def test_simple8b_round_trip(runs):
    ids = np.array([value for value, length in runs for _ in range(length)], np.uint32)
    packed = simple8b.pack(ids)
    assert (
        simple8b.unpack(packed.words, packed.escapes)[: len(ids)].tolist()
        == ids.tolist()
    )
    assert packed.word_counts.sum() == len(packed.words)


def test_simple8b_packs_maximum_ids_per_word():
    packed = simple8b.pack(np.tile([30000, 1, 2, 3], 256))
    assert (
        packed.words.tolist() == [12 << 60 | 4 << 45 | 3 << 30 | 2 << 15 | 30001] * 256
    )
    assert (simple8b.pack(np.zeros(1024)).words >> 60).tolist() == [0, 0, 0, 0, 2, 12]


def test_rare_large_ids_are_escaped_without_increasing_bit_width():
    small_ids, mixed_ids = np.full((2, 1024), 5)
    mixed_ids[::100] = 2**32 - 1
    assert simple8b.pack(mixed_ids).escapes.tolist() == [2**32 - 1] * 11
    assert len(simple8b.pack(mixed_ids).words) == len(simple8b.pack(small_ids).words)


def test_reads_token_ranges_across_block_boundaries():
    rng = np.random.default_rng(3)
    ids = np.where(rng.random(9000) < 0.02, 10**9, rng.integers(0, 200, 9000))
    reader = TokenReader(
        pa.BufferReader(
            serialize_token_file(
                [chunk.tolist() for chunk in np.split(ids, [0, 10, 1024, 5000])]
            )
        )
    )
    assert reader.offsets.tolist() == [0, 0, 10, 1024, 5000, 9000]
    for start, stop in [(0, 9000), (0, 0), (1023, 1025), (2048, 3072), (8999, 9000)]:
        assert reader.ids(start, stop).tolist() == ids[start:stop].tolist()


@pytest.mark.parametrize("damage", [slice(0, -1), slice(8, None), slice(0, 8)])
def test_rejects_truncated_file(damage):
    with pytest.raises(ValueError, match="token file"):
        TokenReader(pa.BufferReader(serialize_token_file([[1, 2, 3]])[damage]))


@pytest.fixture(scope="module")
def word_encoder():
    return WordEncoder(get_tokenizer_path(WORD_TOKENIZER))


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.text() | st.lists(TEXT_FRAGMENTS, max_size=20).map("".join), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(word_encoder, texts):
    assert word_encoder.encode(pa.array(texts)).to_pylist() == list(
        map(word_encoder.ids_of, texts)
    )


@pytest.mark.parametrize(
    "name, by_word", [(WORD_TOKENIZER, True), (BYTE_TOKENIZER, False)]
)
def test_multi_file_round_trip_orders_documents_by_id(spark, tmp_path, name, by_word):
    texts = [
        "no id",
        *EDGE_CASE_TEXTS,
        generate_text("long", 60_000),
        *(generate_text(seed, 40) for seed in range(200)),
        "tie",
        "tie",
    ]
    doc_ids = [None, *range(-5, len(texts) - 8), 2**62, 2**62]
    docs_df = with_conflicting_columns(
        documents(spark, texts[::-1], doc_ids[::-1]), "tie", "start"
    )
    small_batch_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "9",
    }
    with temporary_settings(spark, small_batch_conf):
        write_token_files(
            docs_df,
            str(tmp_path),
            get_tokenizer_path(name),
            1,
            by_word,
            file_tokens=1500,
        )

    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    expected = [
        [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]
    actual = (
        read_token_files(spark, str(tmp_path)).toArrow().sort_by("start").to_pydict()
    )
    assert actual.pop("ids_crc32") == [
        zlib.crc32(np.array(token_ids, "<u4")) for token_ids in expected
    ]
    assert actual == {
        "doc_id": doc_ids,
        "start": [0, *accumulate(map(len, expected))][:-1],
        "token_ids": expected,
    }
    assert len(list(tmp_path.glob("*.s8b"))) > 8


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer(spark, tmp_path):
    with pytest.raises(ValueError, match="word by word"):
        write_token_files(
            documents(spark, []),
            str(tmp_path),
            get_tokenizer_path(BYTE_TOKENIZER),
            1,
            by_word=True,
        )
