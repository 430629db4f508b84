"""Convert raw documents to token IDs for training: filter, deduplicate, decontaminate, mask secrets and tokenize.

`sf_dir` is a directory containing the `documents`, `labels` and `benchmark` tables. Each stage consumes the previous
stage's output. All stages treat null text as empty, return empty output for empty input, allow nulls in other
columns, and pass extra columns through regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from bookyield.llm import queries
from bookyield.llm.bpe import encode_texts
from bookyield.llm.decontamination import drop_contaminated
from bookyield.llm.frames import text_or_empty, unique_column_name
from bookyield.llm.randomness import fit_randomness_model, generate_labelled_samples
from bookyield.llm.secret_scan import SecretScanner, mask_secrets
from bookyield.llm.simhash import drop_near_duplicates
from bookyield.llm.toxicity import drop_toxic
from bookyield.session import new_scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a model trained on the confirmed toxic documents in `sf_dir`.

    Duplicate rows are either all kept or all dropped.
    """
    return drop_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest ID per group of near duplicates, exact duplicates or texts without words."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item anywhere in their text.

    Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, queries.load_benchmark_items(spark, sf_dir))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in `text` and recompute `n_chars` where the text changed. No rows are dropped."""
    scanner = SecretScanner(fit_randomness_model(generate_labelled_samples(docs)))
    original_col = unique_column_name(docs)
    masked_df = mask_secrets(docs.withColumn(original_col, col("text")), scanner)
    n_chars = when(col("text") != col(original_col), length("text")).otherwise(
        col("n_chars")
    )
    return masked_df.withColumn("n_chars", n_chars).drop(original_col)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set `token_ids`, `n_tokens` and `lossless` (whether the IDs decode back to the text). No rows are dropped."""
    decoded_col = unique_column_name(docs)
    encoded_df = encode_texts(
        docs, queries.get_tokenizer_path(queries.BYTE_TOKENIZER), decoded_as=decoded_col
    )
    metrics = {
        "n_tokens": size("token_ids").cast("bigint"),
        "lossless": col(decoded_col) == text_or_empty(),
    }
    return encoded_df.withColumns(metrics).drop(decoded_col)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("secret_scan", hide_secrets),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet in the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{scratch_dir}/{name}")
    return docs
