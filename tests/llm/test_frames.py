import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import lit, unhex

from bookyield.llm import files
from bookyield.llm.arrays import iter_bounded_slices
from bookyield.llm.frames import sample_texts, text_or_empty, unique_column_name
from bookyield.llm.words import NOT_SPACE, extract_normalized_words, extract_byte_runs
from bookyield.llm.workers import annotate
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    values_sorted_by_id,
    documents,
    generate_text,
)


def test_slices_respect_limit_without_splitting_elements():
    slices = iter_bounded_slices(np.array([2, 3, 9, 0, 1, 4, 1]), 5)
    assert [(s.start, s.stop) for s in slices] == [(0, 2), (2, 3), (3, 6), (6, 7)]


def test_words_do_not_cross_text_boundaries():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    actual = (
        extract_byte_runs(pa.array(["skipped", *texts])[1:], NOT_SPACE)
        .to_lists()
        .to_pylist()
    )
    assert actual == [
        [word.decode() for word in text.encode().split()] for text in texts
    ]


def test_normalized_words_ignore_unicode_case_and_punctuation():
    texts = pa.array(["«Été» 2nd—ΟΔΌ, x_y"])
    assert extract_normalized_words(texts).to_lists().to_pylist() == [
        ["été", "2nd", "οδό", "x", "y"]
    ]
    assert extract_normalized_words(texts, digits=False).to_lists().to_pylist() == [
        ["été", "nd", "οδό", "x", "y"]
    ]


def test_annotate_passes_bounded_batches_of_valid_utf8(spark):
    def compute_sizes(texts):
        return {"own": pc.utf8_length(texts), "block": [len(texts)] * len(texts)}

    invalid_utf8_df = documents(spark, ["x"] * 60).withColumn(
        "text", unhex(lit("61FF")).cast("string")
    )
    schema = pa.schema({"own": pa.int64(), "block": pa.int64()})
    annotated_df = annotate(
        invalid_utf8_df, [text_or_empty()], compute_sizes, schema, block=20
    )
    assert values_sorted_by_id(annotated_df, "own") == [2] * 60
    assert max(values_sorted_by_id(annotated_df, "block")) == 5


def test_annotate_output_can_use_temporary_column_name(spark):
    docs = documents(spark, ["abc"])
    name = unique_column_name(docs)
    annotated_df = annotate(
        docs,
        [text_or_empty()],
        lambda texts: {name: texts},
        pa.schema({name: pa.string()}),
    )
    assert annotated_df.columns == [*docs.columns, name] and values_sorted_by_id(
        annotated_df, name
    ) == ["abc"]


def test_sample_respects_budget_regardless_of_duplicates_and_partitioning(spark):
    texts = (
        [generate_text(i, 20) for i in range(400)]
        + [generate_text("hot", 20)] * 400
        + [None, "", "x" * 9000]
    )
    docs = documents(spark, texts, lang=["rare"] * 40 + ["common"] * 760 + ["rare"] * 3)
    sample = sample_texts(docs, 6000, ["lang"]).collect()
    for lang in ("rare", "common"):
        assert 2500 < sum(len(row.text) for row in sample if row.lang == lang) <= 3000
    coalesced_sample = sample_texts(docs.coalesce(1), 6000, ["lang"]).collect()
    assert sorted({row.text for row in sample}) == sorted(
        row.text for row in coalesced_sample
    )


def test_failed_write_leaves_no_partial_file_and_retry_succeeds(spark, tmp_path):
    output_dir = files.create_output_dir(spark, str(tmp_path / "a b%20#é"))
    with pytest.raises(RuntimeError), files.publishing(f"{output_dir}/part") as sink:
        sink.write(b"half")
        raise RuntimeError("lost")
    for _ in range(2):
        with files.publishing(f"{output_dir}/part") as sink:
            sink.write(b"whole")
    assert [
        (path.name, path.read_bytes()) for path in (tmp_path / "a b%20#é").iterdir()
    ] == [("part", b"whole")]
    with pytest.raises(FileExistsError):
        files.create_output_dir(spark, output_dir)
