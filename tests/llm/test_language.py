import math
from collections import Counter

import pyarrow as pa
import pytest

from bookyield.llm.language import fit_language_model, identify_languages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    values_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

SYLLABLES = {
    "aa": "ka lo mi ren tu an",
    "bb": "sch ung ei ver tu an",
    "cc": "до ра ми ко ть",
}


def char_ngrams(word: str, order: int) -> list[str]:
    return (
        [f" {word} "[i : i + order] for i in range(len(word) + 3 - order)]
        if order
        else [word]
    )


def reference_scores(training_texts: dict[str, str], word: str) -> list[float]:
    for order in (0, 3, 2, 1):
        lang_counts = [
            Counter(
                ngram for token in text.split() for ngram in char_ngrams(token, order)
            )
            for text in training_texts.values()
        ]
        if known_ngrams := [
            ngram
            for ngram in char_ngrams(word, order)
            if any(ngram in counts for counts in lang_counts)
        ]:
            log_probs = [
                [
                    (
                        math.log10(counts[ngram] / counts.total())
                        if ngram in counts
                        else -7
                    )
                    for ngram in known_ngrams
                ]
                for counts in lang_counts
            ]
            return [7 + sum(values) / len(known_ngrams) for values in log_probs]


@pytest.fixture(scope="module")
def model(spark):
    langs = [lang for lang in SYLLABLES for _ in range(10)]
    texts = [generate_text(i, 60, SYLLABLES[lang]) for i, lang in enumerate(langs)]
    labelled_df = documents(
        spark,
        [*texts, texts[0], None, "123", "zzz"],
        lang=[*langs, "aa", "dd", "ee", None],
    )
    return fit_language_model(with_conflicting_columns(labelled_df))


def test_scores_known_words_directly_and_backs_off_to_ngrams(spark):
    training_texts = {"en": "the cat the hat a", "fr": "le chat été a a"}
    model = fit_language_model(
        documents(spark, list(training_texts.values()), lang=list(training_texts)),
        longest_gram=3,
    )
    words = ["the", "a", "été", "that", "étés", "tc", "ж"]
    for word, scores in zip(words, model.word_scores(pa.array(words)).T):
        assert scores == pytest.approx(reference_scores(training_texts, word))


def test_identifies_language_of_unseen_texts(spark, model):
    langs = list(SYLLABLES) * 30
    texts = [
        generate_text(f"new{i}", 8, SYLLABLES[lang]).upper()
        for i, lang in enumerate(langs)
    ]
    assert model.languages == list(SYLLABLES)
    assert (
        values_sorted_by_id(
            identify_languages(documents(spark, texts, lang=["bb"] * 90), model),
            "lang_pred",
        )
        == langs
    )


def test_scores_long_texts_without_truncation(spark, model):
    text = (
        generate_text(1, 50_000, SYLLABLES["aa"])
        + " "
        + generate_text(2, 150_000, SYLLABLES["bb"])
    )
    assert (
        values_sorted_by_id(
            identify_languages(documents(spark, [text] * 2, [None] * 2), model),
            "lang_pred",
        )
        == ["bb"] * 2
    )


def test_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "́"]
    for row in identify_languages(
        with_conflicting_columns(documents(spark, texts), "lang_pred"), model
    ).collect():
        has_letters = any(char.isalpha() for char in row.text or "")
        assert (row.lang_pred in SYLLABLES) == has_letters == (row.lang_pred != "und")
        assert (
            1 / 3 - 1e-9 <= row.lang_score <= 1 if has_letters else row.lang_score == 0
        )


@pytest.mark.parametrize(
    "langs, expected", [(["y", "x"], ("x", 0.5)), ([None, None], ("und", 0.0))]
)
def test_breaks_ties_alphabetically_and_returns_undetermined_without_labels(
    spark, langs, expected
):
    docs = documents(spark, ["same words"] * 2, lang=langs)
    assert (
        identify_languages(docs, fit_language_model(docs))
        .select("lang_pred", "lang_score")
        .collect()
        == [expected] * 2
    )
