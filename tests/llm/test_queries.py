"""End-to-end tests of the queries and pipeline against reference implementations and held-out labels."""

import base64
import hashlib
import zlib
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

import corpus_pipeline
from bookyield.llm import queries
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    values_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_quality import BASE_COLUMNS, reference_base_statistics
from tests.llm.test_repeats import brute_force
from tests.llm.test_secret_scan import fixed_spans
from tests.llm.test_simhash import reference_connected_components, plain_fingerprint

EXPECTED_SCHEMAS = {
    queries.bpe_round_trip: "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    queries.warc_round_trip: (
        "page_id:bigint,payload_bytes:bigint,payload_digest:string,record_type:string,refers_to:bigint"
    ),
    queries.repeated_passages: "doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string",
    queries.secret_spans: (
        "doc_id:bigint,n_assign:bigint,n_access:bigint,n_hex:bigint,base_sha256:string,spans:string,n_random:bigint"
    ),
    queries.document_languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.toxicity_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.quality_verdicts: (
        "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,"
        "base_failed:boolean,kept:boolean,distance:double"
    ),
    queries.simhash_groups: "doc_id:bigint,fingerprint:string,component_id:bigint",
    queries.benchmark_leaks: "doc_id:bigint,item_id:bigint,score:double,question_overlap:double,answer_overlap:double",
    queries.token_file_round_trip: "doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint",
    corpus_pipeline.run: (
        "doc_id:bigint,text:string,lang:string,source:string,n_chars:bigint,token_ids:array<int>,n_tokens:bigint,"
        "lossless:boolean"
    ),
}


def column(data_dir: str, table_name: str, column_name: str) -> dict:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(sorted(zip(table[0].to_pylist(), table[column_name].to_pylist())))


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def reference_token_ids(tokenizer_name: str, texts) -> list[list[int]]:
    encodings = Tokenizer.from_file(
        queries.get_tokenizer_path(tokenizer_name)
    ).encode_batch(list(texts), add_special_tokens=False)
    return [encoding.ids for encoding in encodings]


@pytest.fixture(scope="module")
def texts(medium_tables) -> dict[int, str]:
    return {
        doc_id: text or ""
        for doc_id, text in column(medium_tables, "documents", "text").items()
    }


@pytest.fixture(scope="module")
def no_rows(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("no_rows")
    for table_name, schema in queries.SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(
            f"{data_dir}/{table_name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS, ids=lambda query: query.__name__)
def test_empty_input_returns_empty_result_with_expected_schema(spark, no_rows, query):
    result_df = query(spark, no_rows)
    assert (
        result_df.schema.simpleString() == f"struct<{EXPECTED_SCHEMAS[query]}>"
        and not result_df.collect()
    )


def test_bpe_round_trip(spark, medium_tables, texts):
    encoded = zip(
        texts.items(), reference_token_ids(queries.BYTE_TOKENIZER, texts.values())
    )
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for (doc_id, text), ids in encoded
    ]
    assert_same_rows(queries.bpe_round_trip(spark, medium_tables), expected)


def test_warc_round_trip(spark, medium_tables):
    payloads = {
        page_id: (html or "").encode()
        for page_id, html in column(medium_tables, "pages", "html").items()
    }
    max_id_by_payload = {payload: page_id for page_id, payload in payloads.items()}
    expected = [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if max_id_by_payload[payload] == page_id
            else ("revisit", max_id_by_payload[payload])
        )
        for page_id, payload in payloads.items()
    ]
    assert_same_rows(queries.warc_round_trip(spark, medium_tables), expected)


def test_repeated_passages(spark, small_tables):
    texts = column(small_tables, "documents", "text")
    reference_results = brute_force(list(texts.values()), 400)
    expected = []
    for doc_id, text in texts.items():
        (spans, kept_bytes), n_bytes = reference_results[text], len(
            (text or "").encode()
        )
        expected.append(
            (doc_id, n_bytes, n_bytes - len(kept_bytes), len(spans), sha256(kept_bytes))
        )
    assert_same_rows(queries.repeated_passages(spark, small_tables), expected)


def test_secret_spans(spark, medium_tables, texts):
    rows = queries.secret_spans(spark, medium_tables).collect()
    assert len(rows) == len(texts) and any(row.n_random for row in rows)
    for row in rows:
        rule_spans = [
            ":".join(map(str, span))
            for span in fixed_spans(texts[row.doc_id], whole_matches=True)
        ]
        assert row.base_sha256 == sha256(",".join(rule_spans))
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("random")
        ] == rule_spans
        assert row[1:4] == tuple(
            sum(span.startswith(kind) for span in rule_spans)
            for kind in ("assign", "access", "hex")
        )
        assert rule_spans or not row.spans


def test_assignment_span_starts_at_key_and_requires_valid_value(spark, tmp_path):
    # These passwords and keys are fake test data.
    cases = {
        '🙂 Password = "abcdef"': (1, 0, 0, "assign:2:20"),
        "password=abcde": (0, 0, 0, ""),
        "token:" + "0a" * 12: (1, 0, 1, "assign:0:30,hex:6:30"),
        "AKIA" + "B" * 16 + "TOKEN=abcdef": (1, 1, 0, "access:0:25,assign:20:32"),
        None: (0, 0, 0, ""),
    }
    documents(spark, list(cases)).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        (doc_id, *counts, sha256(spans))
        for doc_id, (*counts, spans) in enumerate(cases.values())
    ]
    assert_same_rows(
        queries.secret_spans(spark, str(tmp_path)).drop("spans", "n_random"), expected
    )


def test_language_accuracy_on_held_out_documents(spark, medium_tables):
    langs = column(medium_tables, "documents", "lang")
    rows = queries.document_languages(spark, medium_tables).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    is_correct = [row.lang_pred == langs[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) > 0.97 * len(is_correct)


def test_toxicity_precision_and_recall_on_held_out_documents(spark, large_tables):
    labels = column(large_tables, "labels", "toxic")
    rows = queries.toxicity_scores(spark, large_tables).collect()
    outcomes = [(labels.get(row.doc_id), row.predicted) for row in rows if row.held_out]
    assert outcomes.count((1, 1)) > 9 * max(
        outcomes.count((1, 0)), outcomes.count((0, 1))
    )


def test_quality_verdicts(spark, medium_tables, texts):
    quality_df = queries.quality_verdicts(spark, medium_tables)
    labels = column(medium_tables, "labels", "quality")
    expected = [
        (doc_id, *reference_base_statistics(text)) for doc_id, text in texts.items()
    ]
    assert_same_rows(quality_df.select("doc_id", *BASE_COLUMNS), expected)
    is_correct = [
        row.kept == labels[row.doc_id]
        for row in quality_df.filter("NOT base_failed").collect()
        if row[0] in labels
    ]
    assert sum(is_correct) > 0.97 * len(is_correct)


def test_simhash_groups(spark, medium_tables, texts):
    ids = list(texts)
    fingerprints = list(map(plain_fingerprint, texts.values()))
    expected = [
        (ids[i], f"{fingerprints[i]:016x}", ids[root])
        for i, root in enumerate(reference_connected_components(fingerprints))
    ]
    assert_same_rows(queries.simhash_groups(spark, medium_tables), expected)


def test_benchmark_leaks(spark, medium_tables, texts):
    items = column(medium_tables, "benchmark", "text")
    expected = [
        (doc_id, item_id)
        for doc_id, text in texts.items()
        for item_id, item in items.items()
        if item in text
    ]
    assert expected
    assert_same_rows(
        queries.benchmark_leaks(spark, medium_tables).select("doc_id", "item_id"),
        expected,
    )


def test_token_file_round_trip(spark, medium_tables, texts):
    sequences = [
        [*ids, 1] for ids in reference_token_ids(queries.WORD_TOKENIZER, texts.values())
    ]
    checksums = [
        zlib.crc32(b"".join(token.to_bytes(4, "little") for token in ids))
        for ids in sequences
    ]
    expected = list(
        zip(
            texts,
            accumulate(map(len, sequences), initial=0),
            map(len, sequences),
            checksums,
        )
    )
    assert_same_rows(queries.token_file_round_trip(spark, medium_tables), expected)


def test_pipeline_applies_each_stage_to_previous_output(spark, medium_tables, texts):
    non_toxic_ids = values_sorted_by_id(
        queries.toxicity_scores(spark, medium_tables).filter("predicted = 0"), "doc_id"
    )
    components = reference_connected_components(
        [plain_fingerprint(texts[doc_id]) for doc_id in non_toxic_ids]
    )
    deduplicated_ids = [non_toxic_ids[root] for root in sorted(set(components))]
    items = column(medium_tables, "benchmark", "text").values()
    decontaminated_ids = [
        doc_id
        for doc_id in deduplicated_ids
        if not any(item in texts[doc_id] for item in items)
    ]
    assert (
        len(texts)
        > len(non_toxic_ids)
        > len(deduplicated_ids)
        > len(decontaminated_ids)
    )

    result = (
        corpus_pipeline.run(spark, medium_tables)
        .toArrow()
        .sort_by("doc_id")
        .to_pydict()
    )
    assert result["doc_id"] == decontaminated_ids
    masked_ids = [
        doc_id
        for doc_id, text in zip(decontaminated_ids, result["text"])
        if text != texts[doc_id]
    ]
    assert (
        masked_ids
        == [doc_id for doc_id in decontaminated_ids if fixed_spans(texts[doc_id])]
        != []
    )
    assert not any(map(fixed_spans, result["text"])) and result["n_chars"] == list(
        map(len, result["text"])
    )
    assert result["token_ids"] == reference_token_ids(
        queries.BYTE_TOKENIZER, result["text"]
    ) and all(result["lossless"])


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_preserves_clean_edge_case_rows_and_extra_columns(
    spark, small_tables, name, stage
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text("long", 100_000, "ku zy"),
        "twice",
        "twice",
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [*range(len(texts) - 2), None, None]),
        "toxicity",
        "leaks",
    )
    expected_df = docs_df
    if stage is corpus_pipeline.remove_near_duplicates:
        expected_df = docs_df.filter(
            col("text").isNull() | col("text").rlike(r"\S")
        ).distinct()
    assert_same_rows(
        stage(spark, docs_df, small_tables).select(*docs_df.columns), expected_df
    )
