import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from bookyield.llm.quality import QualityRules, evaluate_quality
from bookyield.llm.robust_covariance import (
    CovarianceEstimate,
    chi_square_quantile,
    fit_robust_covariance,
    find_mcd_subset,
)
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    values_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_base_statistics(text: str | None) -> tuple:
    text, word_pattern = text or "", re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    failed, n_symbols = len(words) < 50 or 2 * n_repeated > len(words), len(
        re.findall("[#*$%&|<>]", text)
    )
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_chi_square_quantiles_match_known_values():
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)
    assert chi_square_quantile(0.999, 7) == pytest.approx(24.322, abs=1e-3)


@pytest.mark.parametrize("seed", range(5))
def test_mcd_subset_minimizes_covariance_determinant(seed):
    points = np.random.default_rng(seed).standard_t(2, (12, 2))
    min_log_det = min(
        CovarianceEstimate.of(np.array(subset), 1e-6).log_determinant()
        for subset in combinations(points, 9)
    )
    assert CovarianceEstimate.of(
        find_mcd_subset(points, 9, 1e-6), 1e-6
    ).log_determinant() == pytest.approx(min_log_det)


def test_robust_covariance_tolerates_20_percent_outliers():
    rng = np.random.default_rng(9)
    covariance = np.array([[1, 0.9], [0.9, 1]])
    inliers = rng.multivariate_normal([0, 0], covariance, 4000)
    outliers = rng.normal([2, -2], 0.1, (1000, 2))
    estimate = fit_robust_covariance(np.vstack([inliers, outliers]), 0.75, 1e-6)
    assert (
        np.abs(estimate.mean).max() < 0.1
        and np.abs(estimate.covariance - covariance).max() < 0.15
    )
    assert estimate.squared_distances(outliers).min() > chi_square_quantile(0.999999, 2)


def test_base_statistics_and_rules_match_reference(spark):
    unique_words = [f"w{n}" for n in range(60)]
    half_repeated = " ".join(unique_words[:45] + unique_words[:15])
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(unique_words[:49]),
        " ".join(unique_words[:50]),
        half_repeated,
        half_repeated + " w15",
    ]
    texts += [
        "a\nb\n\na\n \n \na\r\na",
        "x x x x",
        "#a* $% &|<>",
        generate_text(1, 100_000),
        "twice",
        "twice",
    ]
    ids = [*range(len(texts) - 2), None, None]
    quality_df = evaluate_quality(
        with_conflicting_columns(
            documents(spark, texts, ids), "vector", "kept", "n_words"
        )
    )
    expected = [
        (
            doc_id,
            *reference_base_statistics(text),
            not reference_base_statistics(text)[-1],
        )
        for doc_id, text in zip(ids, texts)
    ]
    assert_same_rows(quality_df.select("doc_id", *BASE_COLUMNS, "kept"), expected)


def test_outliers_are_detected_per_language_and_source(spark):
    def generate_uppercase_text(seed):
        return generate_text(seed, 150).upper()

    cases = [
        *((generate_text(n, 100 + n), "en", "blog", True) for n in range(300)),
        *((generate_uppercase_text(n), "en", "blog", False) for n in range(15)),
        *(
            (generate_text(n, 150).replace(" ", "### "), "en", "blog", False)
            for n in range(15)
        ),
        *[(generate_uppercase_text("copied"), "en", "blog", False)] * 600,
        *((generate_uppercase_text(-n), "en", None, True) for n in range(1, 50)),
        (generate_text("quiet", 150), "en", None, False),
        (generate_text("rare", 150), "en", "tiny", True),
        (generate_uppercase_text("rare"), "en", "tiny", False),
        (generate_uppercase_text("alone"), None, "blog", True),
    ]
    texts, langs, sources, expected = zip(*cases)
    quality_df = evaluate_quality(
        documents(spark, texts, lang=langs, source=sources),
        QualityRules(block_rows=200),
    )
    assert values_sorted_by_id(quality_df, "kept") == list(expected)
