"""Quality filter that rejects documents whose text statistics are outliers for their language and source.

The baseline is a minimum covariance determinant (MCD) estimate, so low-quality documents do not inflate it. The data
is not sampled: each group is hash-partitioned into blocks of bounded size, each block is fitted by one task, and the
block estimates are averaged. This handles skew, as a source with a third of the corpus just gets more blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    log,
    pmod,
    sqrt,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from bookyield.llm.arrays import flatten_lists
from bookyield.llm.frames import checkpoint_and_cleanup
from bookyield.llm.robust_covariance import chi_square_quantile, fit_robust_covariance
from bookyield.llm.text_statistics import STATISTICS, add_statistics
from bookyield.llm.workers import Columns, map_batches, map_groups
from bookyield.operators.keys import skew_safe_join

# (numerator, denominator, scale) for each ratio. Values up to the scale are typical of prose.
_RATIO_FEATURES = (
    ("n_symbols", "word_chars", 0.02),
    ("n_punctuation", "word_chars", 0.05),
    ("n_capitals", "word_chars", 0.05),
    ("n_digits", "word_chars", 0.1),
    ("n_dup_lines", "n_lines", 0.25),
    ("n_repeat_words", "n_words", 0.3),
)
_WORD_LENGTH_STEP = 0.25
_NUM_FEATURES = len(_RATIO_FEATURES) + 1
_FLOAT_LIST_TYPE = pa.list_(pa.float64())
_FIT_SCHEMA = pa.schema(
    {"group": pa.string(), "rows": pa.int64(), "moments": _FLOAT_LIST_TYPE}
)
_ESTIMATE_SCHEMA = pa.schema(
    {"group": pa.string(), "mean": _FLOAT_LIST_TYPE, "whitening": _FLOAT_LIST_TYPE}
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the two base rules and settings for outlier detection."""

    min_words: int = 50
    max_repeat_percent: int = 50
    # Fraction of a group used for the MCD estimate; the rest may be outliers.
    support: float = 0.75
    # Feature deviations of this size count as normal, however low the group's variance is.
    tolerance: float = 0.25
    # False positive rate for normally distributed feature vectors.
    false_alarms: float = 1e-6
    # A source with fewer distinct documents in a language falls back to the language-level estimate.
    min_group: int = 40
    block_rows: int = 1000


def _feature_vector() -> Column:
    """Build the scaled feature vector. Ratios use asinh: linear for typical values, logarithmic for large ones."""
    ratios = (
        asinh(try_divide(numerator, denominator) / scale)
        for numerator, denominator, scale in _RATIO_FEATURES
    )
    return array(log(try_divide("word_chars", "n_words")) / _WORD_LENGTH_STEP, *ratios)


def _group_key(*columns: str) -> Column:
    return to_json(array(*(col(name).cast("string") for name in columns)))


def _fit_group_estimates(vectors_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Fit a `mean` and `whitening` matrix for each large enough group from checkpointed (group, vector) rows."""

    def fit_block(block: pa.Table) -> Columns:
        points = flatten_lists(block["vector"].combine_chunks())[0].reshape(
            -1, _NUM_FEATURES
        )
        mean, covariance = fit_robust_covariance(
            points[np.lexsort(points.T)], rules.support, rules.tolerance**2
        )
        return {
            "group": [block["group"][0].as_py()],
            "rows": [len(points)],
            "moments": [np.append(mean, covariance)],
        }

    def compute_whitening(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            moments = flatten_lists(batch["moments"])[0].reshape(
                -1, _NUM_FEATURES + 1, _NUM_FEATURES
            )
            whitening = np.linalg.inv(np.linalg.cholesky(moments[:, 1:])).reshape(
                -1, _NUM_FEATURES**2
            )
            yield {
                "group": batch["group"],
                "mean": list(moments[:, 0]),
                "whitening": list(whitening),
            }

    group_sizes_df = (
        vectors_df.groupBy("group").count().filter(col("count") >= rules.min_group)
    )
    block_id = pmod(xxhash64("vector"), ceil(col("count") / rules.block_rows))
    blocks_df = skew_safe_join(vectors_df, group_sizes_df, ["group"]).select(
        "group", block_id.alias("block"), "vector"
    )
    block_fits_df = map_groups(blocks_df, ["group", "block"], fit_block, _FIT_SCHEMA)
    weighted_means = (
        F.sum(col("moments")[i] * col("rows")) / F.sum("rows")
        for i in range(_NUM_FEATURES + _NUM_FEATURES**2)
    )
    pooled_df = block_fits_df.groupBy("group").agg(
        array(*weighted_means).alias("moments")
    )
    return checkpoint_and_cleanup(
        map_batches(pooled_df, compute_whitening, _ESTIMATE_SCHEMA)
    )


def _mahalanobis(vector: Column, estimate: Column) -> Column:
    centred = [vector[i] - estimate["mean"][i] for i in range(_NUM_FEATURES)]
    whitening = estimate["whitening"]
    whitened = (
        sum(whitening[i * _NUM_FEATURES + j] * centred[j] for j in range(i + 1))
        for i in range(_NUM_FEATURES)
    )
    return sqrt(sum(value**2 for value in whitened))


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the id, statistics, `base_failed`, `distance` and `kept` for each (doc_id, text, lang, source) row.

    Texts that are too short (including null or empty) or too repetitive have `base_failed` set and a null distance.
    The rest are kept unless their Mahalanobis distance exceeds the threshold. If a language has too few documents
    for an estimate, they are kept with a null distance. A null language or source is treated as a separate value.
    Feature vectors are deduplicated before fitting so that duplicates cannot dominate an estimate, but every input
    row is still evaluated. Other columns are ignored.
    """
    stats_df = checkpoint_and_cleanup(
        add_statistics(docs.select("doc_id", "text", "lang", "source")).drop("text")
    )
    n_words = col("n_words")
    base_failed = (n_words < max(rules.min_words, 1)) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    group_keys = {
        "of_source": _group_key("lang", "source"),
        "of_language": _group_key("lang"),
    }
    features_df = stats_df.withColumns(
        {"base_failed": base_failed, "vector": when(~base_failed, _feature_vector())}
    )

    vectors_df = features_df.filter(~base_failed).select(
        explode(array(*group_keys.values())).alias("group"), "vector"
    )
    estimates_df = _fit_group_estimates(
        checkpoint_and_cleanup(vectors_df.distinct()), rules
    )
    for name, group_key in group_keys.items():
        lookup_df = estimates_df.select(
            "group", struct("mean", "whitening").alias(name)
        )
        features_df = skew_safe_join(
            features_df.withColumn("group", group_key), lookup_df, ["group"], "left"
        )
        features_df = features_df.withColumn(
            name, _mahalanobis(col("vector"), col(name))
        )

    distance = coalesce(*group_keys)
    threshold = chi_square_quantile(1 - rules.false_alarms, _NUM_FEATURES) ** 0.5
    is_kept = ~base_failed & (coalesce(distance, lit(0.0)) <= threshold)
    return features_df.select(
        "doc_id",
        *STATISTICS,
        "base_failed",
        is_kept.alias("kept"),
        distance.alias("distance"),
    )
