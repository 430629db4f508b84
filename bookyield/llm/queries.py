"""Queries that run each corpus operator on a full table and return compact per-row results to compare across runs.

`data_dir` must contain a `<table>.parquet` file or subdirectory for each table in `SCHEMAS` that a query reads.
Tokenizer files are loaded from the directory set in the TOKENIZER_DIR environment variable.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from bookyield.llm import (
    bpe,
    decontamination,
    language,
    quality,
    repeats,
    simhash,
    token_files,
    toxicity,
    warc,
)
from bookyield.llm.randomness import fit_randomness_model, generate_labelled_samples
from bookyield.llm.secret_scan import SecretScanner, find_secrets
from bookyield.session import new_scratch_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def held_out() -> Column:
    """Flag documents in the 20% holdout set, which is excluded from training."""
    return (crc32(col("doc_id").cast("string")) % 5 == 0).alias("held_out")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and hashes of the token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.encode_texts(
        docs, get_tokenizer_path(BYTE_TOKENIZER), decoded_as="decoded"
    ).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives in the shared scratch directory and read the records back."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(
        read_table(spark, data_dir, "pages"), archive_dir, datetime.now(timezone.utc)
    )
    records_df = warc.read_archives(spark, archive_dir)
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of 400+ bytes, returning each document's removal counts and a hash of the rest."""
    cleaned_df = repeats.remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    n_removed = aggregate(
        "removed_spans",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return cleaned_df.select(
        "doc_id",
        (octet_length("kept_bytes") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, counts by kind, and a hash of the fixed patterns' full-match spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    docs = read_table(spark, data_dir, "documents")
    pattern_kinds = ("assign", "access", "hex")
    scanner = SecretScanner(
        fit_randomness_model(generate_labelled_samples(docs)), whole_assignments=True
    )
    return find_secrets(docs, scanner).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
        size(filter_by_kind("random")).cast("bigint").alias("n_random"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document with a model fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    predictions_df = language.identify_languages(
        docs, language.fit_language_model(docs.filter(~held_out()))
    )
    return predictions_df.select(
        "doc_id", held_out(), "lang_pred", col("lang_score").alias("score")
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit a toxicity model on the documents and labels in the training split."""
    docs, labels = (
        read_table(spark, data_dir, name).filter(~held_out())
        for name in ("documents", "labels")
    )
    return toxicity.fit_from_labels(docs, labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity."""
    scored_df = toxicity.score_toxicity(
        read_table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    predicted = (col("toxicity") >= toxicity.THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id",
        held_out(),
        col("toxicity").alias("score"),
        predicted.alias("predicted"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document with the two base rules and outlier detection within its language and source."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    quality_df = quality.evaluate_quality(read_table(spark, data_dir, "documents"))
    return quality_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "distance"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near-duplicates."""
    groups_df = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def load_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the benchmark passages and split them into questions and answers."""
    return decontamination.split_items(read_table(spark, data_dir, "benchmark"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document that contains a benchmark item, along with the item and the match evidence."""
    return decontamination.find_leaks(
        read_table(spark, data_dir, "documents"), load_benchmark_items(spark, data_dir)
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files to the shared scratch directory and read back each document's offset, length and checksum."""
    docs = read_table(spark, data_dir, "documents")
    token_dir = new_scratch_path(spark, "tokens")
    token_files.write_token_files(
        docs,
        token_dir,
        get_tokenizer_path(WORD_TOKENIZER),
        END_OF_DOCUMENT_ID,
        by_word=True,
    )
    tokens_df = token_files.read_token_files(spark, token_dir)
    return tokens_df.select(
        "doc_id",
        "start",
        size("token_ids").cast("bigint").alias("n_tokens"),
        "ids_crc32",
    )
