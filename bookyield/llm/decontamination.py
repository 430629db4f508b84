"""Benchmark contamination detection for training corpora, using BM25 retrieval followed by n-gram overlap.

Test items are indexed with BM25 weights, with long items split into several entries. Each document is split into
overlapping passages, so that any copy of an entry falls within one passage, and each passage is used as a query.
An entry is retrieved if the passage reaches a given fraction of the entry's score against itself. Each candidate
item is then verified by counting the question and answer words covered by n-grams that occur in the document.

The index is broadcast, so the documents are never shuffled. It is built in shards of bounded size using global
statistics across all items, and each shard requires one pass over the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    floor,
    inline,
    lit,
    log1p,
    monotonically_increasing_id,
    nullif,
    posexplode,
    regexp_extract,
    substr,
)

from bookyield.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    lookup_indices,
    concat_ranges,
    run_starts,
)
from bookyield.llm.block_max_wand import BlockMaxIndex
from bookyield.llm.frames import (
    checkpoint_and_cleanup,
    text_or_empty,
    unique_column_name,
)
from bookyield.llm.words import extract_normalized_words
from bookyield.llm.workers import Columns, annotate
from bookyield.operators.keys import skew_safe_join
from bookyield.operators.reuse import compute_aggregates

# Standard BM25 parameters for term frequency saturation and length normalization.
_K1, _B = 1.2, 0.75

_METRIC_COLUMNS = ("score", "question_overlap", "answer_overlap")


@dataclass(frozen=True)
class LeakRules:
    """Settings for deciding whether a document contains a test item."""

    # Minimum passage score to retrieve an entry, as a fraction of the entry's BM25 score against itself.
    min_score: float = 0.5
    # N-gram size for the overlap check. A shorter question or answer must match in full.
    run_words: int = 5
    # Minimum fraction of question and answer words that must overlap. At least `run_words` are always required.
    min_overlap: float = 0.5
    # Maximum words per entry, and the passage stride. Passages are twice this long.
    entry_words: int = 32
    # Target number of item words per shard, exceeded by at most one item.
    shard_words: int = 1_000_000


def _count_overlapping_words(part: list[int], text: list[int], ngram_size: int) -> int:
    """Count the words in `part` covered by an n-gram that also occurs in `text`."""
    n = min(ngram_size, len(part))
    text_ngrams = set(zip(*(text[offset:] for offset in range(n))))
    starts = [
        start
        for start, ngram in enumerate(zip(*(part[offset:] for offset in range(n))))
        if ngram in text_ngrams
    ]
    return len({start + offset for start in starts for offset in range(n)})


def _extract_passages(text: np.ndarray, starts: np.ndarray, length: int) -> list[int]:
    """Extract `length`-word spans at `starts`, merging any that touch and ending each with the unknown word id -1."""
    starts = np.sort(starts)
    groups = np.split(starts, np.flatnonzero(np.diff(starts) > length) + 1)
    return [
        word
        for group in groups
        for word in (*text[max(group[0], 0) : group[-1] + length].tolist(), -1)
    ]


class _Shard:
    """A subset of the test items and the inverted index of their entries."""

    def __init__(self, items: pa.Table, postings: pa.Table, rules: LeakRules) -> None:
        self._rules = rules
        self.leak_type = pa.struct(
            {"item_id": items["item_id"].type}
            | dict.fromkeys(_METRIC_COLUMNS, pa.float64())
        )
        words = items["words"].combine_chunks()
        encoded = words.flatten().dictionary_encode()
        self._terms = encoded.dictionary
        self._words = encoded.indices.to_numpy()
        self._offsets = lengths_to_offsets(words.value_lengths().to_numpy())
        self._item_ids = items["item_id"].to_pylist()
        self._question_words = items["question_words"].to_numpy()

        item_indices = lookup_indices(
            postings["item"].combine_chunks(), items["item"].combine_chunks()
        ).astype(np.int64)
        keys, entries = np.unique(
            item_indices << 32 | postings["entry"].to_numpy(), return_inverse=True
        )
        self._item_of_entry = keys >> 32
        terms = lookup_indices(postings["term"].combine_chunks(), self._terms)
        self._index = BlockMaxIndex(terms, entries, postings["weight"].to_numpy())

    def _retrieve(
        self, terms: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each hit's text index, item index, passage start and score, sorted by text and item."""
        stride = self._rules.entry_words
        lengths = np.diff(offsets)
        n_passages = -(-lengths // stride)
        text_indices = lengths_to_parent_indices(n_passages)
        starts = (
            offsets[text_indices]
            + concat_ranges(np.zeros_like(n_passages), n_passages) * stride
        )
        known_positions = np.flatnonzero(terms >= 0)
        lo, hi = np.searchsorted(
            known_positions,
            [starts, np.minimum(starts + 2 * stride, offsets[text_indices + 1])],
        )
        pairs = np.sort(
            lengths_to_parent_indices(hi - lo) << 32
            | terms[known_positions[concat_ranges(lo, hi - lo)]]
        )
        pairs = pairs[run_starts(pairs)]
        query_offsets = np.searchsorted(pairs, np.arange(len(starts) + 1) << 32)

        passages, entries, scores = self._index.search(
            pairs.astype(np.int32), query_offsets, self._rules.min_score
        )
        text_indices = text_indices[passages]
        item_indices = self._item_of_entry[entries]
        order = np.lexsort([item_indices, text_indices])
        return (
            text_indices[order],
            item_indices[order],
            starts[passages][order],
            scores[order],
        )

    def _verify(
        self, item_idx: int, text: np.ndarray, passage_starts: np.ndarray
    ) -> dict | None:
        """Return the item's overlap ratios with the text around the passages, or None if below the leak threshold."""
        words = self._words[
            self._offsets[item_idx] : self._offsets[item_idx + 1]
        ].tolist()
        context = _extract_passages(
            text,
            passage_starts - len(words),
            2 * (len(words) + self._rules.entry_words),
        )
        question_len = self._question_words[item_idx]
        parts = {
            "question_overlap": words[:question_len],
            "answer_overlap": words[question_len:],
        }
        overlap_counts = {
            name: _count_overlapping_words(part, context, self._rules.run_words)
            for name, part in parts.items()
        }
        if sum(overlap_counts.values()) < max(
            self._rules.min_overlap * len(words), self._rules.run_words
        ):
            return None
        return {
            name: overlap_counts[name] / len(part) if part else None
            for name, part in parts.items()
        }

    def leaks(self, texts: pa.Array) -> list[list[dict]]:
        words = extract_normalized_words(texts)
        terms = lookup_indices(words.vocabulary, self._terms)[words.ids]
        text_indices, item_indices, passage_starts, scores = self._retrieve(
            terms, words.offsets
        )
        leaks_by_text = [[] for _ in range(len(texts))]
        group_starts = run_starts(text_indices << 32 | item_indices)
        for lo, hi in zip(group_starts, [*group_starts[1:], len(item_indices)]):
            text_idx = text_indices[lo]
            item_idx = item_indices[lo]
            start, stop = words.offsets[text_idx : text_idx + 2]
            if overlaps := self._verify(
                item_idx, terms[start:stop], passage_starts[lo:hi] - start
            ):
                leaks_by_text[text_idx].append(
                    {
                        "item_id": self._item_ids[item_idx],
                        "score": scores[lo:hi].max(),
                        **overlaps,
                    }
                )
        return leaks_by_text


def _shard_items(items: DataFrame, shard_words: int) -> DataFrame:
    """Deduplicate and tokenize items, drop empty ones, assign `item` and `shard` ids, and checkpoint the result."""

    def tokenize(questions: pa.Array, answers: pa.Array) -> Columns:
        return {
            "question": extract_normalized_words(questions).to_lists(),
            "answer": extract_normalized_words(answers).to_lists(),
        }

    text_cols = ["question", "answer"]
    schema = pa.schema(dict.fromkeys(text_cols, pa.list_(pa.string())))
    tokenized = annotate(
        items.select("item_id", *text_cols).distinct(),
        list(map(text_or_empty, text_cols)),
        tokenize,
        schema,
    )
    tokenized = tokenized.select(
        "item_id",
        concat(*text_cols).alias("words"),
        F.size("question").alias("question_words"),
    )
    indexed = checkpoint_and_cleanup(
        tokenized.filter(F.size("words") > 0).withColumn(
            "item", monotonically_increasing_id()
        )
    )
    sizes = indexed.select("item", F.size("words").alias("size"))
    word_offset = F.sum("size").over(Window.orderBy("item")) - col("size")
    return checkpoint_and_cleanup(
        indexed.join(
            sizes.select("item", floor(word_offset / shard_words).alias("shard")),
            "item",
        )
    )


def _build_postings(items: DataFrame, entry_words: int) -> DataFrame:
    """Compute the BM25 weight of each term in each entry, normalized to sum to one per entry."""
    size = F.size("words").cast("bigint")
    n_entries = ceil(size / entry_words)
    total_entries, total_words = (
        total or 1
        for total in compute_aggregates(
            items, entries=F.sum(n_entries), words=F.sum(size)
        )
    )
    exploded = items.select(
        "shard",
        "item",
        size.alias("size"),
        n_entries.alias("entries"),
        posexplode("words"),
    )
    entry = floor(col("pos") * col("entries") / col("size")).alias("entry")
    term_counts = exploded.groupBy(
        "shard", "item", entry, col("col").alias("term")
    ).agg(count("*").alias("frequency"))
    doc_freq = col("count")
    term_freq = col("frequency")
    entry_window = Window.partitionBy("item", "entry")

    idf = log1p((total_entries - doc_freq + 0.5) / (doc_freq + 0.5))
    relative_length = F.sum(term_freq).over(entry_window) * (
        total_entries / total_words
    )
    weight = (
        idf
        * term_freq
        * (_K1 + 1)
        / (term_freq + _K1 * (1 - _B + _B * relative_length))
    )
    weighted = skew_safe_join(
        term_counts, term_counts.groupBy("term").count(), ["term"]
    ).withColumn("weight", weight)
    return checkpoint_and_cleanup(
        weighted.withColumn(
            "weight", col("weight") / F.sum("weight").over(entry_window)
        ).drop("count", "frequency")
    )


def _iter_shards(items: DataFrame, rules: LeakRules) -> Iterator[_Shard]:
    """Yield the item index one shard at a time, or a single empty shard if there are no items."""
    sharded = _shard_items(items, rules.shard_words)
    postings = _build_postings(sharded, rules.entry_words)
    for (shard_id,) in sharded.select("shard").distinct().collect() or [(0,)]:
        yield _Shard(
            *(
                df.filter(col("shard") == shard_id).toArrow()
                for df in (sharded, postings)
            ),
            rules,
        )


def _with_leaks(docs: DataFrame, shard: _Shard, output_col: str) -> DataFrame:
    broadcast_shard = docs.sparkSession.sparkContext.broadcast(shard)
    schema = pa.schema({output_col: pa.list_(shard.leak_type)})
    return annotate(
        docs,
        [text_or_empty()],
        lambda texts: {output_col: broadcast_shard.value.leaks(texts)},
        schema,
    )


def split_items(passages: DataFrame) -> DataFrame:
    """Split (item_id, text) rows into (item_id, question, answer) items.

    The answer is the text after the last question mark or, if there is none, the last of several sentences.
    """
    text = text_or_empty()
    candidates = (
        regexp_extract(text, pattern, 0)
        for pattern in (r"(?s)^.*\?", r"(?s)^.*[.!](?=\s+\S)")
    )
    question = coalesce(*(nullif(candidate, lit("")) for candidate in candidates), text)
    answer = substr(text, F.length(question) + 1)
    return passages.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def find_leaks(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return one row per document and leaked item (item_id, question, answer). Clean documents produce no rows.

    The output columns are `doc_id`, `item_id`, the best passage `score`, `question_overlap` and `answer_overlap`.
    An overlap is null if that part has no words. Matching ignores case, punctuation and whitespace, and treats a
    null text, question or answer as empty. Items shorter than `rules.run_words` are never reported, since they
    could match by chance. Duplicate items count once, while duplicate documents are each reported. Other input
    columns are ignored.
    """
    shard_results = (
        _with_leaks(docs.select("doc_id", "text"), shard, "leaks")
        for shard in _iter_shards(items, rules)
    )
    return reduce(DataFrame.union, shard_results).select("doc_id", inline("leaks"))


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop the documents that `find_leaks` would report, preserving all columns."""
    leaks_col = unique_column_name(docs)
    for shard_idx, shard in enumerate(_iter_shards(items, rules)):
        # Checkpoint between shards so that a task does not hold all of them in memory at once.
        docs = (
            _with_leaks(
                checkpoint_and_cleanup(docs) if shard_idx else docs, shard, leaks_col
            )
            .filter(F.size(leaks_col) == 0)
            .drop(leaks_col)
        )
    return docs
