"""Word-based language identification with character n-gram backoff (HeLI: Jauhiainen et al., 2016).

A word seen in any language's training data is scored by its log relative frequency in each language, with a fixed
penalty where it is unseen. An out-of-vocabulary word gets the mean score of its longest known n-grams, backing
off to shorter n-grams until one is found. The predicted language has the highest total score over a text's words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from bookyield.llm.arrays import (
    to_string_array,
    flatten_strings,
    lengths_to_offsets,
    lengths_to_parent_indices,
    lookup_indices,
    concat_ranges,
)
from bookyield.llm.frames import sample_texts, text_or_empty
from bookyield.llm.words import extract_normalized_words
from bookyield.llm.workers import Columns, annotate, map_batches, split_batches

UNDETERMINED = "und"

# Log10 probability assigned to a feature not seen in a language.
_UNSEEN_LOG_PROB = -7.0
_WHOLE_WORD_ORDER = 0
# N-gram extraction uses a few hundred bytes of memory per character of an out-of-vocabulary word.
_BLOCK_BYTES = 1 << 20


def _extract_features(words: pa.Array, order: int) -> tuple[pa.Array, np.ndarray]:
    """Return the features of this order (whole words or n-grams of space-padded words) and their word indices."""
    if order == _WHOLE_WORD_ORDER:
        return words, np.arange(len(words))
    data, offsets = flatten_strings(
        pc.binary_join_element_wise("", words.cast(pa.string()), "", " ")
    )
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    word_bounds = np.searchsorted(char_offsets, offsets)
    counts = np.maximum(np.diff(word_bounds) - order + 1, 0)
    starts = concat_ranges(word_bounds[:-1], counts)
    sizes = char_offsets[starts + order] - char_offsets[starts]
    return to_string_array(
        data[concat_ranges(char_offsets[starts], sizes)], lengths_to_offsets(sizes)
    ), lengths_to_parent_indices(counts)


@dataclass(frozen=True)
class _Frequencies:
    """Feature frequencies for one n-gram order. Feature i occurs in `languages[offsets[i]:offsets[i + 1]]`."""

    order: int
    features: pa.Array
    offsets: np.ndarray
    languages: np.ndarray
    # Log relative frequency minus `_UNSEEN_LOG_PROB`, clipped at zero.
    gains: np.ndarray

    @classmethod
    def of(cls, order: int, counts: pa.Table, languages: pa.Array) -> _Frequencies:
        counts = counts.filter(pc.field("order") == order).sort_by(
            [("feature", "ascending"), ("lang", "ascending")]
        )
        features = counts["feature"].combine_chunks().dictionary_encode()
        lang_ids = lookup_indices(counts["lang"].combine_chunks(), languages)
        feature_counts = counts["count"].to_numpy()
        gains = np.maximum(
            np.log10(feature_counts / np.bincount(lang_ids, feature_counts)[lang_ids])
            - _UNSEEN_LOG_PROB,
            0,
        )
        return cls(
            order,
            features.dictionary,
            lengths_to_offsets(np.bincount(features.indices)),
            lang_ids,
            gains,
        )


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language labels and their frequency tables in backoff order."""

    languages: list[str]
    levels: list[_Frequencies]

    def word_scores(self, words: pa.Array) -> np.ndarray:
        """Return a (language, word) score matrix. Words with no known characters score zero in every language."""
        scores = np.zeros((len(self.languages), len(words)))
        unscored = np.arange(len(words))
        for level in self.levels:
            features, word_indices = _extract_features(
                words.take(unscored), level.order
            )
            feature_ids = lookup_indices(features, level.features)
            feature_ids, word_indices = (
                feature_ids[feature_ids >= 0],
                word_indices[feature_ids >= 0],
            )
            n_matches = np.bincount(word_indices, minlength=len(unscored))
            n_languages = np.diff(level.offsets)[feature_ids]
            entries = concat_ranges(level.offsets[feature_ids], n_languages)
            word_indices = word_indices.repeat(n_languages)
            np.add.at(
                scores,
                (level.languages[entries], unscored[word_indices]),
                level.gains[entries] / n_matches[word_indices],
            )
            unscored = unscored[n_matches == 0]
        return scores

    def identify(self, texts: pa.Array) -> Columns:
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "lang_score": np.zeros(len(texts)),
            }
        words = extract_normalized_words(texts, digits=False)
        totals = np.array(
            [words.total(scores) for scores in self.word_scores(words.vocabulary)]
        )
        has_letters = np.asarray(pc.match_substring_regex(texts, r"\pL"))
        return {
            "lang_pred": pa.array([UNDETERMINED, *self.languages]).take(
                (totals.argmax(axis=0) + 1) * has_letters
            ),
            "lang_score": has_letters
            / (10.0 ** (totals - totals.max(axis=0))).sum(axis=0),
        }


def fit_language_model(
    labelled: DataFrame, sample_bytes: int = 12 << 20, longest_gram: int = 5
) -> LanguageModel:
    """Fit word and n-gram frequencies on a sample of (text, lang) rows, with an equal byte budget per language.

    Texts are sampled whole and no features are pruned, so `sample_bytes` bounds both the sample and the model
    size. Rows with a null language or no text are ignored, and duplicate texts count once.
    """
    orders = [_WHOLE_WORD_ORDER, *range(longest_gram, 0, -1)]

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in split_batches(batches, "text", _BLOCK_BYTES):
            for lang in block["lang"].unique():
                words = extract_normalized_words(
                    block["text"].filter(pc.equal(block["lang"], lang)), digits=False
                )
                for order in orders:
                    features, word_indices = _extract_features(words.vocabulary, order)
                    features = features.dictionary_encode()
                    counts = np.bincount(
                        features.indices, np.bincount(words.ids)[word_indices]
                    ).astype(np.int64)
                    keys = {
                        "lang": pa.repeat(lang, len(counts)),
                        "order": np.full(len(counts), order),
                    }
                    yield keys | {"feature": features.dictionary, "count": counts}

    sample = sample_texts(
        labelled.select("text", col("lang").cast("string")), sample_bytes, ["lang"]
    )
    schema = pa.schema(
        {
            "lang": pa.string(),
            "order": pa.int8(),
            "feature": pa.string(),
            "count": pa.int64(),
        }
    )
    partial_counts = map_batches(sample, count_features, schema)
    counts = (
        partial_counts.groupBy("lang", "order", "feature")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = counts["lang"].unique().sort()
    return LanguageModel(
        languages.to_pylist(),
        [_Frequencies.of(order, counts, languages) for order in orders],
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, predicted from the full `text`, and `lang_score`, its probability under a uniform prior.

    The result is `und` with a score of zero if the text is null or has no letters, or if the model is empty.
    Ties are broken by language name, duplicate rows are kept, and existing output columns are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = pa.schema({"lang_pred": pa.string(), "lang_score": pa.float64()})
    return annotate(
        docs,
        [text_or_empty()],
        lambda texts: broadcast_model.value.identify(texts),
        schema,
        _BLOCK_BYTES,
    )
