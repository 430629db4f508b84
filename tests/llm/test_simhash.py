import random
import re
from itertools import combinations

import pytest
import xxhash

from bookyield.llm.simhash import (
    add_fingerprints,
    find_similar_pairs,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    values_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in zip(*hashes)),
        2,
    )


def reference_connected_components(fingerprints: list[int]) -> list[int]:
    labels = list(range(len(fingerprints)))
    for (i, left), (j, right) in combinations(enumerate(fingerprints), 2):
        if (left ^ right).bit_count() <= 2 and labels[i] != labels[j]:
            min_label, max_label = sorted([labels[i], labels[j]])
            labels = [min_label if label == max_label else label for label in labels]
    return labels


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def generate_near_duplicate_chain() -> list[str]:
    """Generate texts that each differ from the previous by one word, so chain endpoints match only transitively."""
    words = generate_text("drift", 600).split()
    texts = []
    for step in range(120):
        words[step * 5] = f"new{step}"
        texts.append(" ".join(words))
    return texts


def test_fingerprints_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "One Two THREE four",
        "a b a b a b a",
        generate_text(1, 30_000),
    ]
    actual = values_sorted_by_id(
        add_fingerprints(documents(spark, texts)), "fingerprint"
    )
    assert actual == [signed(plain_fingerprint(text)) for text in texts]


@pytest.mark.parametrize(
    "distance, segment_bits", [(0, 2), (1, 32), (2, 2), (2, 4), (3, 8), (4, 16)]
)
def test_grid_join_returns_exactly_the_pairs_within_hamming_distance(
    spark, distance, segment_bits
):
    rng, fingerprints = random.Random(distance), set()
    for base_fingerprint in [
        0,
        2**64 - 1,
        2**63,
        *(rng.getrandbits(64) for _ in range(12)),
    ]:
        bit_positions = [0, 1, 2, 61, 62, 63, *rng.sample(range(3, 61), 3)]
        fingerprints |= {
            base_fingerprint
            ^ sum(1 << bit for bit in rng.sample(bit_positions, rng.randint(0, 4)))
            for _ in range(25)
        }
    fingerprints_df = spark.createDataFrame(
        [(signed(value),) for value in fingerprints], "fingerprint long"
    )
    similar_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= distance
    ]
    expected = {tuple(sorted(map(signed, pair))) for pair in similar_pairs}
    assert (
        set(
            map(
                tuple,
                find_similar_pairs(fingerprints_df, distance, segment_bits).collect(),
            )
        )
        == expected
    )


def test_near_duplicate_groups_match_connected_components(spark):
    texts = [
        *generate_near_duplicate_chain(),
        *EDGE_CASE_TEXTS,
        *[generate_text("hot", 50)] * 70,
    ]
    fingerprints = list(map(plain_fingerprint, texts))
    expected = reference_connected_components(fingerprints)
    docs_df = with_conflicting_columns(
        documents(spark, texts), "fingerprint", "component_id"
    )
    assert (
        values_sorted_by_id(near_duplicate_groups(docs_df), "component_id") == expected
    )
    assert any(
        (fingerprints[i] ^ fingerprints[root]).bit_count() > 2
        for i, root in enumerate(expected)
    )


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    rows = [
        (5, "a b c"),
        (3, "A  b c"),
        (None, "a b c"),
        (7, "twice"),
        (7, "twice"),
        (7, "other"),
        (None, "own"),
    ]
    ids, texts = zip(*rows, (9, None), (10, ""))
    docs_df = with_conflicting_columns(documents(spark, texts, ids), "fingerprint")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(3, "A  b c"), (7, "twice"), (7, "other"), (None, "own"), (9, None)]
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)
