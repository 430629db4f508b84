"""Detect and mask credentials in text using only row-level Spark expressions, with no shuffle."""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    concat,
    concat_ws,
    element_at,
    exists,
    get,
    greatest,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from bookyield.llm.expressions import let, prefix_scan
from bookyield.llm.frames import text_or_empty
from bookyield.llm.randomness import RandomnessModel

MASK = "[REDACTED]"

# The three fixed secret patterns: password or key assignments, AWS access key ids, and hex strings.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_AWS_ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{16,}"
_HEX_PATTERN = r"[0-9a-f]{24,}"

_SPAN_FIELDS = ("kind", "start", "end")


@dataclass(frozen=True)
class _Rule:
    """Detection rule that reports capture `group` of `pattern` if `passes` accepts it. The group must end the match."""

    kind: str
    pattern: str
    passes: Callable[[Column], Column] = lambda secret: lit(True)
    group: int = 0

    def spans(self, text: Column, rank: int) -> Column:
        """Return the matching spans. Spark exposes no match offsets, so they are summed from gap and match lengths."""

        def build_span(secret: Column, end: Column) -> Column:
            fields = {
                "start": end - length(secret),
                "rank": lit(rank),
                "end": end,
                "kind": lit(self.kind),
            }
            return when(
                self.passes(secret),
                struct(*(value.alias(name) for name, value in fields.items())),
            )

        def locate_spans(candidates: Column) -> Column:
            gaps = F.slice(split(text, self.pattern), 1, size(candidates))
            matches = (
                regexp_extract_all(text, lit(self.pattern), 0)
                if self.group
                else candidates
            )
            offset_deltas = zip_with(
                gaps, matches, lambda gap, match: length(gap) + length(match)
            )
            ends = let(
                offset_deltas, lambda lengths: prefix_scan(lengths, operator.add)
            )
            spans = array_compact(zip_with(candidates, ends, build_span))
            return when(exists(candidates, self.passes), spans).otherwise(array())

        return let(
            regexp_extract_all(text, lit(self.pattern), self.group), locate_spans
        )


def _build_assignment_rule(report_full_match: bool) -> _Rule:
    """Build the assignment rule. The minimum length applies to the value, even when the full match is reported."""
    value_rule = _Rule(
        "assign", _ASSIGNMENT_PATTERN, lambda value: length(value) >= 6, group=2
    )
    if not report_full_match:
        return value_rule
    return _Rule(
        "assign",
        _ASSIGNMENT_PATTERN,
        lambda match: value_rule.passes(
            regexp_extract(match, _ASSIGNMENT_PATTERN, value_rule.group)
        ),
    )


@dataclass(frozen=True)
class SecretScanner:
    """Detects three kinds of secret by regex, and `random` secrets with a randomness model.

    A random secret is a run of at least `min_length` key characters with a log-likelihood ratio of at least `min_bits`.
    Twenty bits is about a million to one. By default an assignment's span covers only the value, which is the part to
    mask. With `whole_assignments` it covers the full match, from the name to the end of the value.
    """

    model: RandomnessModel
    min_length: int = 16
    min_bits: float = 20.0
    whole_assignments: bool = False

    def spans(self, text: Column) -> Column:
        """Return (kind, start, end) in code points for each secret in non-null text, sorted by start, then rule."""

        def find_sorted_spans(bound_text: Column) -> Column:
            sorted_spans = sort_array(
                concat(
                    *(rule.spans(bound_text, rank) for rank, rule in enumerate(rules))
                )
            )
            return transform(
                sorted_spans,
                lambda span: struct(*(span[name].alias(name) for name in _SPAN_FIELDS)),
            )

        rules = (
            _build_assignment_rule(self.whole_assignments),
            _Rule("access", _AWS_ACCESS_KEY_PATTERN),
            _Rule("hex", _HEX_PATTERN),
            _Rule(
                "random",
                f"[A-Za-z0-9+/_-]{{{self.min_length},}}",
                lambda candidate: self.model.log_likelihood_ratio(candidate)
                >= self.min_bits,
            ),
        )
        return let(text, find_sorted_spans)


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace each group of overlapping spans with a single `mask`. Return null if there are no spans."""

    def build_masked_text(characters: Column, running_max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        def render_gap_and_mask(span: Column, i: Column) -> Column:
            previous_end = coalesce(get(running_max_ends, i - 1), lit(0))
            return when(
                span["start"] >= previous_end,
                concat(slice_text(previous_end, span["start"]), lit(mask)),
            )

        return concat_ws(
            "",
            transform(spans, render_gap_and_mask),
            slice_text(element_at(running_max_ends, -1), size(characters)),
        )

    # Use a character array: slicing is O(slice length), whereas substring scans from the start of the string.
    running_max_ends = prefix_scan(spans["end"], greatest)
    masked_text = let(
        split(text, ""),
        lambda characters: let(
            running_max_ends, lambda ends: build_masked_text(characters, ends)
        ),
    )
    return when(size(spans) > 0, masked_text)


def find_secrets(docs: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Add a `secrets` column with the kind, start and exclusive end of every secret in `text`.

    Spans of the same kind never overlap. Different kinds may, and ties on start are ordered assign, access, hex,
    random. The `scanner` configures where an assignment's span starts. Null or empty text yields no spans, duplicate
    rows are preserved, and an existing `secrets` column is overwritten.
    """
    return docs.withColumn("secrets", scanner.spans(text_or_empty()))


def mask_secrets(
    docs: DataFrame, scanner: SecretScanner, mask: str = MASK
) -> DataFrame:
    """Replace secrets in `text` with `mask`, preserving all rows, other columns, and null or secret-free text."""
    masked_text = let(
        scanner.spans(text_or_empty()),
        lambda spans: _mask_spans(text_or_empty(), spans, mask),
    )
    return docs.withColumn("text", coalesce(masked_text, "text"))
