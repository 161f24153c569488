"""String validation, parsing and normalization."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    get,
    lit,
    lower,
    map_from_arrays,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    split,
    transform,
    trim,
    try_element_at,
    when,
)

UUID_PATTERN = r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
INTEGER_PATTERN = r"\A-?[0-9]+\z"


def is_uuid(text: Column | str) -> Column:
    """Return true for a lowercase UUID in 8-4-4-4-12 hex format and false otherwise, including for null."""
    return regexp_like(text, lit(UUID_PATTERN)).eqNullSafe(True)


def parse_integer(text: Column, integer_type: str) -> Column:
    """Parse digits with an optional minus sign, returning null for other formats or on overflow."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast(integer_type))


def contains_ignoring_case(text: Column | str, substring: str) -> Column:
    """Check whether the text contains the literal `substring`, ignoring case."""
    return lower(text).contains(substring.lower())


def comma_field(text: Column | str, index: int) -> Column:
    """Return the untrimmed comma-separated field at zero-based `index`, or null if there are too few fields."""
    return get(split(text, ",", index + 2), index)


def normalize_text(text: Column | str) -> Column:
    """Lowercase the text and trim leading and trailing spaces."""
    return lower(trim(text))


def extract_digits(text: Column | str) -> Column:
    """Remove all characters except the digits 0-9."""
    return regexp_replace(text, "[^0-9]+", "")


def tokenize_words(
    text: Column | str, abbreviations: Mapping[str, str] | None = None
) -> Column:
    """Split text into lowercase words on spaces and non-breaking spaces, expanding whole-word abbreviations."""
    words = regexp_extract_all(lower(text), lit("[^ \u00a0]+"), 0)
    if not abbreviations:
        return words
    expansions = map_from_arrays(
        lit(list(abbreviations)), lit(list(abbreviations.values()))
    )
    return transform(
        words, lambda word: coalesce(try_element_at(expansions, word), word)
    )
