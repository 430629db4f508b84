import math
from collections import Counter

import numpy as np
import pytest

from bookyield.llm.arrays import lengths_to_offsets
from bookyield.llm.block_max_wand import BlockMaxIndex
from bookyield.llm.decontamination import (
    LeakRules,
    drop_contaminated,
    find_leaks,
    split_items,
)
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    values_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_ITEMS = [
    (n, generate_text(f"question{n}", 20 + 4 * n), generate_text(f"answer{n}", 10))
    for n in range(30)
]


def create_benchmark_df(spark, rows):
    return spark.createDataFrame(
        rows, "item_id long, question string, answer string"
    ).coalesce(2)


@pytest.mark.parametrize("block_entries", [1, 4, 64])
@pytest.mark.parametrize("threshold", [0.05, 0.4, 0.8])
def test_wand_matches_exhaustive_scoring(block_entries, threshold):
    rng = np.random.default_rng(block_entries)
    term_probs = 1 / np.arange(1, 81) ** 0.7
    weights = rng.random((150, 80)) * (rng.random((150, 80)) < term_probs)
    weights /= weights.sum(axis=1, keepdims=True)
    queries = rng.random((400, 80)) < term_probs * rng.random((400, 1)) * 4
    (entries, terms), scores = np.nonzero(weights), queries @ weights.T
    index = BlockMaxIndex(terms, entries, weights[entries, terms], block_entries)
    hits = index.search(
        np.nonzero(queries)[1], lengths_to_offsets(queries.sum(axis=1)), threshold
    )
    assert (
        sorted(zip(hits.queries, hits.entries))
        == list(zip(*np.nonzero(scores >= threshold)))
        != []
    )
    assert np.allclose(hits.scores, scores[hits.queries, hits.entries])


def test_score_is_normalized_by_entry_bm25_self_score(spark):
    entries = ["a a b c d e f g h".split(), "a b x y".split(), "a h z".split()]

    def compute_bm25_weight(term: str, term_freq: int) -> float:
        doc_freq = sum(term in entry for entry in entries)
        idf = math.log(1 + (3 - doc_freq + 0.5) / (doc_freq + 0.5))
        return idf * term_freq * 2.2 / (term_freq + 1.2 * (0.25 + 0.75 * 9 / (16 / 3)))

    weights = {
        term: compute_bm25_weight(term, term_freq)
        for term, term_freq in Counter(entries[0]).items()
    }
    items_df = create_benchmark_df(
        spark, [(n, " ".join(entry), None) for n, entry in enumerate(entries)]
    )
    expected_score = sum(weights[term] for term in "abcdef") / sum(weights.values())
    assert_same_rows(
        find_leaks(documents(spark, ["a a b c d e f"]), items_df),
        [(0, 0, expected_score, 7 / 9, None)],
    )


@pytest.mark.parametrize("shard_words", [1_000_000, 1000])
def test_items_match_at_any_offset_only_in_original_word_order(spark, shard_words):
    full_leaks = [
        f"{generate_text(n, 7 * n)} {question}\n{answer} {generate_text(-n, 40)}"
        for n, question, answer in BENCHMARK_ITEMS
    ]
    (_, question, answer), clean_texts = BENCHMARK_ITEMS[5], [
        generate_text(f"clean{n}", 400) for n in range(40)
    ]
    reformatted = f"{question.upper().replace(' ', ' | ')}: {answer}"
    texts = [
        *full_leaks,
        f"{generate_text('long', 100_000)} {reformatted}",
        f"{question} unknown",
    ]
    texts += [
        " ".join(reversed(f"{question} {answer}".split())),
        answer,
        "yes",
        *clean_texts,
        *EDGE_CASE_TEXTS,
    ]
    items_df = create_benchmark_df(
        spark,
        [
            *BENCHMARK_ITEMS,
            BENCHMARK_ITEMS[0],
            (40, None, None),
            (41, "yes", ""),
            (None, clean_texts[0][::-1], "?"),
        ],
    )
    docs = with_conflicting_columns(documents(spark, texts), "leaks", "item_id")
    rules = LeakRules(shard_words=shard_words)

    expected = [
        *((n, n, 1.0, 1.0) for n in range(30)),
        (30, 5, 1.0, 1.0),
        (31, 5, 1.0, 0.0),
    ]
    assert_same_rows(find_leaks(docs, items_df, rules).drop("score"), expected)
    clean_df = drop_contaminated(docs, items_df, rules)
    assert (
        values_sorted_by_id(clean_df, "text") == texts[32:]
        and clean_df.columns == docs.columns
    )


def test_items_repeated_in_long_document_are_reported_once(spark):
    items = [
        (n, generate_text(f"asked{n}", 20), generate_text(f"told{n}", 10))
        for n in range(1500)
    ]
    text = "\n".join(f"{question} {answer}" for _, question, answer in items * 2)
    leaks_df = find_leaks(documents(spark, [text]), create_benchmark_df(spark, items))
    assert_same_rows(
        leaks_df.drop("score"), [(0, n, 1.0, 1.0) for n in range(len(items))]
    )


def test_combines_non_contiguous_matches_of_same_item(spark):
    words = generate_text("halved", 64).split()
    text = " ".join([*words[:32], "filler " * 5000, *words[32:]])
    leaks_df = find_leaks(
        documents(spark, [text]),
        create_benchmark_df(spark, [(1, " ".join(words), None)]),
    )
    assert_same_rows(leaks_df.drop("score"), [(0, 1, 1.0, None)])


def test_duplicate_documents_are_each_reported_and_empty_benchmark_drops_nothing(spark):
    docs = documents(spark, [BENCHMARK_ITEMS[0][1]] * 2, [None, None])
    assert_same_rows(
        find_leaks(docs, create_benchmark_df(spark, BENCHMARK_ITEMS[:1])).select(
            "doc_id", "item_id"
        ),
        [(None, 0)] * 2,
    )
    assert drop_contaminated(docs, create_benchmark_df(spark, [])).count() == 2


def test_splits_passage_at_last_question_mark_or_sentence_boundary(spark):
    texts = ["Who? Why? Him. Yes.", "One.\nTwo. Three.", "Only one.", None]
    split_df = split_items(
        spark.createDataFrame(enumerate(texts), "item_id long, text string")
    )
    expected = [
        (0, "Who? Why?", " Him. Yes."),
        (1, "One.\nTwo.", " Three."),
        (2, "Only one.", ""),
        (3, "", ""),
    ]
    assert_same_rows(split_df, expected)
