"""Tests for secret detection and masking. All passwords and keys in this file are fake test data."""

import random
import re
import string
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from bookyield.llm.randomness import fit_randomness_model, generate_labelled_samples
from bookyield.llm.secret_scan import SecretScanner, find_secrets, mask_secrets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    values_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

REFERENCE_RULES = [
    (
        "assign",
        r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
HEX_SECRET = "3f9a1c7e5b2d8046af13c9e7"
API_KEY = "q7XzR2mVb9KdT4wYh1NcJ8sG"


def fixed_spans(text: str | None, whole_matches: bool = False) -> list[tuple]:
    matches = (
        (match.start(0 if whole_matches else group), rule_index, match.end(group), kind)
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return [(kind, start, end) for start, _, end, kind in sorted(matches)]


@pytest.fixture(scope="module")
def scanner(spark):
    return SecretScanner(
        fit_randomness_model(
            generate_labelled_samples(
                documents(spark, [generate_text(n, 200) for n in range(30)])
            )
        )
    )


def test_rule_based_spans_match_reference(spark, scanner):
    rng = random.Random(6)
    fragments = [
        "token",
        "PassWd",
        "api_key",
        "apikey",
        "ſecret",
        *"=: \"'\n🙂é",
        "abc",
        "AKIA",
        "ABCD2345",
        HEX_SECRET[:12],
        HEX_SECRET,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1500)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=token = abcdefg",
        HEX_SECRET[:23],
        generate_text(1, 100_000) + f" {HEX_SECRET}",
        f"{HEX_SECRET} 🙂" * 5000,
    ]
    docs_df = with_conflicting_columns(documents(spark, texts), "secrets")
    detected_spans = values_sorted_by_id(find_secrets(docs_df, scanner), "secrets")
    rule_spans = [
        [tuple(span.values()) for span in spans if span["kind"] != "random"]
        for spans in detected_spans
    ]
    assert rule_spans == list(map(fixed_spans, texts))
    assert {kind for spans in rule_spans for kind, _, _ in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_whole_assignment_spans_match_reference(spark, scanner):
    rng = random.Random(8)
    fragments = [
        "token=",
        "PassWd",
        "api_key: ",
        "ſecret",
        *"=: \"'\n🙂é",
        "abc",
        "AKIA",
        "ABCD2345",
        HEX_SECRET[:12],
        HEX_SECRET,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1500)),
    ]
    detected_spans = values_sorted_by_id(
        find_secrets(documents(spark, texts), replace(scanner, whole_assignments=True)),
        "secrets",
    )
    rule_spans = [
        [tuple(span.values()) for span in spans if span["kind"] != "random"]
        for spans in detected_spans
    ]
    assert (
        rule_spans
        == [fixed_spans(text, whole_matches=True) for text in texts]
        != list(map(fixed_spans, texts))
    )


def test_markov_model_distinguishes_unseen_keys_from_identifiers(spark, scanner):
    rng = random.Random(7)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + string.digits,
        "0123456789abcdef",
    ]
    keys = ["".join(rng.choices(alphabets[n % 3], k=32)) for n in range(300)]
    non_secrets = [
        "getElementsByTagName",
        "IllegalArgumentException",
        "MAXIMUM_WAITING_SECONDS",
        "src/main/java/org/example",
        "internationalization",
        "Donaudampfschifffahrtsgesellschaft",
        "state-of-the-art-solution",
        "report-2024-11-30-final",
        "4000123456789017",
        "-" * 40,
        "x" * 40,
    ]
    detected_spans = values_sorted_by_id(
        find_secrets(documents(spark, keys + non_secrets), scanner), "secrets"
    )
    flagged = [
        text
        for text, spans in zip(keys + non_secrets, detected_spans)
        if any(span["kind"] == "random" for span in spans)
    ]
    assert not set(flagged) & set(non_secrets) and len(flagged) >= 290


def test_log_likelihood_ratio_reflects_training_labels(spark):
    rows = (
        [("abab", True)] * 50
        + [("aaaa", False)] * 50
        + [(None, True), ("bbbb", None), ("", False)]
    )
    model = fit_randomness_model(
        spark.createDataFrame(rows, "sample string, is_random boolean")
    )
    docs_df = documents(spark, ["ab", "aa", "aab", "xy", "", "é"])
    random_score, non_random_score, combined_score, *unseen_scores = (
        values_sorted_by_id(
            docs_df.withColumn("bits", model.log_likelihood_ratio(col("text"))), "bits"
        )
    )
    assert (
        random_score > 10
        and non_random_score < -10
        and combined_score == pytest.approx(random_score + non_random_score)
        and unseen_scores == [0, 0, 0]
    )


def test_masking_merges_overlapping_secrets_and_preserves_other_data(spark, scanner):
    cases = {
        f'🙂 token = "{HEX_SECRET}" é {API_KEY}': '🙂 token = "***" é ***',
        f"password=x.{HEX_SECRET}.y, {HEX_SECRET}": "password=***, ***",
        HEX_SECRET: "***",
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    docs_df = with_conflicting_columns(
        documents(spark, [*cases, HEX_SECRET], [*range(len(cases)), None])
    )
    masked_df = mask_secrets(docs_df, scanner, "***")
    assert (
        values_sorted_by_id(masked_df, "text") == [*cases.values(), "***"]
        and masked_df.columns == docs_df.columns
    )


def test_scan_plan_has_no_python_udf_or_shuffle(spark, scanner, capsys):
    find_secrets(
        spark.range(3).withColumn("text", col("id").cast("string")), scanner
    ).explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
