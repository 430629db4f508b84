import os
import random
import re
from collections import Counter
from itertools import accumulate

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from bookyield.llm import files, segments
from bookyield.llm.arrays import flatten_strings
from bookyield.llm.collection_bwt import build_index
from bookyield.llm.repeats import remove_repeats
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    values_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

BYTE_STRING_LISTS = st.lists(
    st.text("ab\0é", max_size=14).map(str.encode), min_size=1, max_size=7
)


def brute_force(texts: list[str | None], window_size: int) -> dict:
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + window_size]
        for data in encoded_texts
        for i in range(len(data) - window_size + 1)
    )
    results = {}
    for text, data in zip(texts, encoded_texts):
        removal_mask = bytearray(len(data))
        for i in range(len(data) - window_size + 1):
            if counts[data[i : i + window_size]] > 1:
                removal_mask[i : i + window_size] = b"\1" * window_size
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results[text] = spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
    return results


def assert_matches_brute_force(docs_df, texts, window_size, **options):
    rows = remove_repeats(docs_df, window_size, **options).collect()
    expected = brute_force(texts, window_size)
    assert Counter(row.text for row in rows) == Counter(texts)
    for row in rows:
        assert (
            [tuple(span) for span in row.removed_spans],
            row.kept_bytes,
        ) == expected[row.text]


@settings(max_examples=150, deadline=None)
@given(BYTE_STRING_LISTS, st.sampled_from([2, 5, 1000]))
def test_bwt_index_matches_naive_suffix_sort(tmp_path_factory, strings, page_rows):
    with files.workspace(f"file:{tmp_path_factory.getbasetemp()}") as work_dir:
        index = build_index(strings, work_dir, page_rows)
    offsets = [0, *accumulate(map(len, strings))]
    suffixes = sorted(
        (s[i:], -len(s), string_id, i)
        for string_id, s in enumerate(strings)
        for i in range(len(s) + 1)
    )
    assert index.positions.tolist() == [
        offsets[string_id] + i for _, _, string_id, i in suffixes
    ]
    assert index.symbols.tolist() == [
        strings[string_id][i - 1] if i else 0xFF for _, _, string_id, i in suffixes
    ]
    assert index.shared.tolist() == [
        0,
        *(
            len(os.path.commonprefix([a[0], b[0]]))
            for a, b in zip(suffixes, suffixes[1:])
        ),
    ]


@settings(max_examples=200, deadline=None)
@given(BYTE_STRING_LISTS, st.integers(1, 4), st.integers(0, 4))
def test_each_window_has_one_segment_and_a_content_defined_anchor(
    strings, anchor_length, max_anchor_offset
):
    window_size, (data, offsets) = anchor_length + max_anchor_offset, flatten_strings(
        pa.array(strings)
    )
    window_starts, anchor_offsets = [], {}
    for _, start, end, anchor in zip(
        *segments.cut(data, offsets, window_size, anchor_length)
    ):
        for i in range(start, end - window_size + 1):
            window_starts.append(i)
            assert (
                0
                <= anchor_offsets.setdefault(
                    data[i : i + window_size].tobytes(), anchor - i
                )
                == anchor - i
                <= max_anchor_offset
            )
    assert window_starts == [
        i
        for start, end in zip(offsets, offsets[1:])
        for i in range(start, end - window_size + 1)
    ]


def test_chunked_segmentation_matches_single_pass(monkeypatch):
    data, offsets = flatten_strings(
        pa.array([*EDGE_CASE_TEXTS[1:], *(generate_text(n, 10 * n) for n in range(20))])
    )
    expected = segments.cut(data, offsets, 40, 10)
    monkeypatch.setattr(segments, "_PART_BYTES", 500)
    assert list(zip(*segments.cut(data, offsets, 40, 10))) == list(zip(*expected)) != []


def test_removes_repeated_passages_at_exact_byte_offsets(spark, tmp_path):
    at_threshold = generate_text("a", 99)[:400]
    below_threshold = generate_text("b", 99)[:399]
    split_passage = generate_text("c", 99)[:500]
    original = generate_text("d", 900)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(n, 50)}{n}{passage}{n}{generate_text(-n, 50)}"
            for passage, n in [
                (at_threshold, 1),
                (below_threshold, 2),
                (below_threshold, 3),
            ]
        ),
        generate_text("long", 40_000) + "#" + at_threshold,
        *(split_passage[:250], split_passage[250:], split_passage),
        *(
            original,
            original[:2000] + "é" + original[2001:4000] + "ü" + original[4003:],
        ),
        *("é" * 200, "ü" * 201),
        *[generate_text("twice", 80)] * 2,
    ]
    ids = [None, None, 5, 5, *range(6, len(texts)), 99, 99]
    docs_df = with_conflicting_columns(
        documents(spark, texts, ids), "kept_bytes", "start", "digest"
    )
    assert_matches_brute_force(docs_df, texts, 400, work_folder=str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_splitting_high_frequency_passage_preserves_result(spark):
    rng = random.Random(4)
    passage = generate_text("licence", 30)[:90]
    contexts = ["".join(rng.choices("ab", k=30)) for _ in range(600)]
    texts = [
        prefix + passage + suffix
        for prefix, suffix in zip(contexts[::2], contexts[1::2])
    ]
    texts += texts[:5]
    assert_matches_brute_force(documents(spark, texts), texts, 100, crowd=3)


def test_short_windows_over_a_small_alphabet(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choices("abcé", k=rng.randint(0, 60))) for _ in range(80)]
    assert_matches_brute_force(documents(spark, texts), texts, 8)


def test_cleaned_text_drops_partial_utf8_characters(spark):
    # In UTF-8, "é" and "ũ" share their last byte, and "ü" and "ä" share their first byte.
    docs_df = documents(spark, ["aé shared üb", "cũ shared äd", "ünique", None])
    cleaned_df = remove_repeats(docs_df, 8, text_as="text")
    assert values_sorted_by_id(cleaned_df, "kept_bytes")[0] == "aüb".encode()
    assert values_sorted_by_id(cleaned_df, "text") == ["ab", "cd", "ünique", ""]
