"""Normalization of user-entered text from booking forms and tracking links."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    lower,
    regexp_replace,
    trim,
    when,
)

MISSING_TAG = "(none)"

# Digit counts of the shortest local number and the longest international number.
_PHONE_DIGIT_RANGE = (7, 15)


def normalized(text: Column) -> Column:
    """Trim and lowercase `text`, returning null if the result is empty."""
    trimmed = trim(text)
    return when(trimmed != "", lower(trimmed))


def normalize_tag(text: Column) -> Column:
    """Normalize a tracking tag, defaulting to `MISSING_TAG` if it is null or blank."""
    return coalesce(normalized(text), lit(MISSING_TAG))


def phone_digits(text: Column) -> Column:
    """Extract the digits of `text`, returning null unless their count is valid for a phone number."""
    digits = regexp_replace(text, "[^0-9]+", "")
    return when(length(digits).between(*_PHONE_DIGIT_RANGE), digits)
