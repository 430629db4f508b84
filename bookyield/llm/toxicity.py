"""Toxicity scoring with positive-unlabelled (PU) learning: train on confirmed toxic and unlabelled texts only."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    lit,
    log,
    octet_length,
    when,
    xxhash64,
)

from bookyield.llm import positive_unlabelled
from bookyield.llm.arrays import (
    to_list_array,
    flatten_lists,
    gather_and_concat_lists,
    lengths_to_offsets,
    lengths_to_parent_indices,
    lookup_indices,
)
from bookyield.llm.frames import (
    sample_texts,
    checkpoint_and_cleanup,
    text_or_empty,
    unique_column_name,
)
from bookyield.llm.positive_unlabelled import SparseMatrix
from bookyield.llm.words import extract_normalized_words
from bookyield.llm.workers import Columns, annotate, map_blocks
from bookyield.operators.keys import skew_safe_join
from bookyield.operators.reuse import compute_aggregates

THRESHOLD = 0.5

# A word's terms are the word itself and its prefixes of these lengths, which inflections and compounds share.
_STEM_LENGTHS = range(4, 9)
# A term must occur in at least this many toxic texts and be overrepresented in them by a G-test at the 1% level.
_MIN_DOC_FREQUENCY = 3
_MIN_TEST_STATISTIC = 6.63
# Ridge penalty of the most significant term. It grows as the G-statistic falls, so stems outweigh their rare forms.
_MIN_SHRINKAGE = 0.003


@dataclass(frozen=True)
class TrainingLimits:
    """Training sample limits, which bound training memory and model size. They do not apply to scoring."""

    toxic_examples: int = 5000
    toxic_bytes: int = 8 << 20
    unlabelled_bytes: int = 24 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """Linear classifier with two weights per term and a bias."""

    terms: pa.Array
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        return _extract_features(texts, self.terms).scores(self.weights)


def _count_terms(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> tuple[pa.Array, SparseMatrix, np.ndarray]:
    """Return the `vocabulary` (all terms by default), the document-term count matrix and per-text word counts."""
    words = extract_normalized_words(texts)
    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    word_ids = [np.flatnonzero(lengths > length) for length in (0, *_STEM_LENGTHS)]
    stems = (
        pc.utf8_replace_slice(
            words.vocabulary.take(longer_word_ids), length, 1 << 31, "-"
        )
        for length, longer_word_ids in zip(_STEM_LENGTHS, word_ids[1:])
    )
    terms, word_ids = pa.concat_arrays([words.vocabulary, *stems]), np.concatenate(
        word_ids
    )
    vocabulary = terms.unique() if vocabulary is None else vocabulary
    term_ids = lookup_indices(terms, vocabulary)
    term_ids, word_ids = term_ids[term_ids >= 0], word_ids[term_ids >= 0]

    term_ids_by_word = to_list_array(
        term_ids[np.argsort(word_ids)],
        lengths_to_offsets(np.bincount(word_ids, minlength=len(lengths))),
    )
    term_ids, offsets = flatten_lists(
        gather_and_concat_lists(term_ids_by_word, words.ids, words.offsets)
    )
    doc_term_keys, counts = np.unique(
        lengths_to_parent_indices(np.diff(offsets)) << 32 | term_ids, return_counts=True
    )
    return (
        vocabulary,
        SparseMatrix(
            len(texts), doc_term_keys >> 32, doc_term_keys.astype(np.int32), counts
        ),
        words.counts,
    )


def _extract_features(texts: pa.Array, terms: pa.Array) -> SparseMatrix:
    """Build two features per term: a log count, which long clean text cannot dilute, and a length-normalized count."""
    _, counts, n_words = _count_terms(texts, terms)
    values = np.log1p(counts.values), 10 * counts.values / np.sqrt(
        n_words[counts.rows] + 50
    )
    columns = 2 * counts.columns[:, None] + [0, 1]
    return SparseMatrix(
        len(texts),
        counts.rows.repeat(2),
        columns.ravel(),
        np.column_stack(values).ravel(),
    )


def _select_discriminative_terms(sample: DataFrame) -> tuple[pa.Array, np.ndarray]:
    """Return the terms significantly overrepresented in the sample's toxic texts, along with their G-statistics."""

    def count_doc_frequencies(block: pa.RecordBatch) -> Columns:
        terms, counts, _ = _count_terms(block["text"])
        toxic_term_ids = counts.columns[np.asarray(block["toxic"])[counts.rows]]
        return {
            "term": terms,
            "texts": np.bincount(counts.columns),
            "toxic": np.bincount(toxic_term_ids, minlength=len(terms)),
        }

    def g_test_contribution(observed: Column, expected: Column) -> Column:
        return when(observed > 0, 2 * observed * log(observed / expected)).otherwise(0)

    schema = pa.schema({"term": pa.string(), "texts": pa.int64(), "toxic": pa.int64()})
    agg_exprs = {"texts": F.sum("texts"), "toxic": F.sum("toxic")}
    partial_counts = map_blocks(sample, "text", count_doc_frequencies, schema)
    doc_frequencies = checkpoint_and_cleanup(
        partial_counts.groupBy("term").agg(
            *(expr.alias(name) for name, expr in agg_exprs.items())
        )
    )
    total_doc_freq, total_toxic_freq = compute_aggregates(doc_frequencies, **agg_exprs)
    doc_freq = col("texts")
    toxic_freq = col("toxic")
    toxic_rate = total_toxic_freq / total_doc_freq if total_doc_freq else 0.0
    g_statistic = g_test_contribution(
        toxic_freq, doc_freq * toxic_rate
    ) + g_test_contribution(doc_freq - toxic_freq, doc_freq * (1 - toxic_rate))
    significant_terms = doc_frequencies.filter(
        (toxic_freq >= _MIN_DOC_FREQUENCY)
        & (toxic_freq > doc_freq * toxic_rate)
        & (g_statistic >= _MIN_TEST_STATISTIC)
    )
    term_table = (
        significant_terms.select("term", g_statistic.alias("evidence"))
        .toArrow()
        .sort_by("term")
    )
    return term_table["term"].combine_chunks(), term_table["evidence"].to_numpy()


def fit_toxicity_model(
    positives: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    limits: TrainingLimits = TrainingLimits(),
) -> ToxicityModel:
    """Fit a model on the `text` of confirmed toxic and unlabelled rows. `prior` is the toxic fraction of `unlabelled`.

    Texts are deduplicated, and null and empty texts are ignored. If either input has no texts, the model scores
    every text as `prior`.
    """
    if not 0 < prior < 1:
        raise ValueError("The prior must lie strictly between 0 and 1.")
    positive_sample = sample_texts(
        positives.select("text"), limits.toxic_bytes
    ).withColumn("toxic", lit(True))
    unlabelled_sample = sample_texts(
        unlabelled.select("text"), limits.unlabelled_bytes
    ).withColumn("toxic", lit(False))
    sample = positive_sample.union(unlabelled_sample)
    terms, g_statistics = _select_discriminative_terms(sample)

    def featurize(texts: pa.Array) -> Columns:
        matrix = _extract_features(texts, terms)
        offsets = np.searchsorted(matrix.rows, np.arange(len(texts) + 1))
        return {
            "columns": to_list_array(matrix.columns, offsets),
            "values": to_list_array(matrix.values, offsets),
        }

    def to_sparse_matrix(table: pa.Table) -> SparseMatrix:
        (columns, offsets), (values, _) = (
            flatten_lists(table[name].combine_chunks()) for name in schema.names
        )
        return SparseMatrix(
            len(table), lengths_to_parent_indices(np.diff(offsets)), columns, values
        )

    schema = pa.schema(
        {"columns": pa.list_(pa.int32()), "values": pa.list_(pa.float32())}
    )
    features = annotate(sample, [col("text")], featurize, schema).withColumn(
        "text", xxhash64("text")
    )
    examples = features.toArrow().sort_by("text")
    positive_matrix, unlabelled_matrix = (
        to_sparse_matrix(examples.filter(pc.field("toxic") == is_toxic))
        for is_toxic in (True, False)
    )
    shrinkage = (_MIN_SHRINKAGE * g_statistics.max(initial=0) / g_statistics).repeat(2)
    return ToxicityModel(
        terms,
        positive_unlabelled.fit(
            positive_matrix, unlabelled_matrix, 2 * len(terms), prior, shrinkage
        ),
    )


def fit_from_labels(
    docs: DataFrame, labels: DataFrame, limits: TrainingLimits = TrainingLimits()
) -> ToxicityModel:
    """Run `fit_toxicity_model` with documents marked 1 in `labels` (doc_id, toxic) as positives and all as unlabelled.

    Labels of 0 are used only to estimate the class prior, which is smoothed towards 0.1. The risk correction needs
    the prior of the texts the risk is measured on, so texts are deduplicated here too and count as toxic if any
    duplicate is labelled toxic. Null labels and labels of documents with null or empty text are ignored.
    """
    hashed_docs = docs.filter(octet_length("text") > 0).select(
        "doc_id", "text", xxhash64("text").alias("hash")
    )
    doc_labels = (
        labels.dropna(subset=["toxic"])
        .groupBy("doc_id")
        .agg(bool_or(col("toxic") == 1).alias("toxic"))
    )
    labelled_hashes = skew_safe_join(hashed_docs.drop("text"), doc_labels, ["doc_id"])
    labelled_hashes = checkpoint_and_cleanup(
        labelled_hashes.groupBy("hash").agg(bool_or("toxic").alias("toxic"))
    )
    n_toxic, n_labelled = compute_aggregates(
        labelled_hashes, toxic=count_if("toxic"), labelled=count("*")
    )
    # Rehash so this sample is independent of the sampling that enforces the byte limit.
    sampled_hashes = (
        labelled_hashes.filter("toxic")
        .select("hash")
        .orderBy(xxhash64("hash"))
        .limit(limits.toxic_examples)
    )
    positives = checkpoint_and_cleanup(
        hashed_docs.drop("doc_id")
        .join(broadcast(sampled_hashes), "hash", "left_semi")
        .dropDuplicates(["hash"])
    )
    return fit_toxicity_model(
        positives, docs, (n_toxic + 0.1) / (n_labelled + 1), limits
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "toxicity"
) -> DataFrame:
    """Add a toxicity score from 0 to 1, computed over the full `text`. Scores at or above `THRESHOLD` count as toxic.

    Null and empty texts get the model's lowest score. Duplicate rows are kept and an existing `output_col` is replaced.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = pa.schema({output_col: pa.float64()})
    return annotate(
        docs,
        [text_or_empty()],
        lambda texts: {output_col: broadcast_model.value.scores(texts)},
        schema,
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of `docs` that score below `threshold`, preserving all columns."""
    score_col = unique_column_name(docs)
    return (
        score_toxicity(docs, model, score_col)
        .filter(col(score_col) < threshold)
        .drop(score_col)
    )
