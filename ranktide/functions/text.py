"""Tokenization and hashtag extraction for titles, descriptions and queries."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    size,
    transform,
    try_divide,
)

WORD_PATTERN = r"([\p{L}\p{Nd}]+)"
HASHTAG_PATTERN = r"#([\p{L}\p{Nd}_]+)"


def _extract_distinct_matches(text: Column | str, pattern: str) -> Column:
    # Lowercase after matching, because lowercasing can introduce combining marks.
    matches = regexp_extract_all(coalesce(text, lit("")), lit(pattern), 1)
    return array_distinct(transform(matches, lower))


def words(text: Column | str) -> Column:
    """Extract distinct lowercase alphanumeric tokens. Null input yields an empty array."""
    return _extract_distinct_matches(text, WORD_PATTERN)


def hashtags(text: Column | str) -> Column:
    """Extract distinct lowercase hashtags without the ``#``. Null input yields an empty array."""
    return _extract_distinct_matches(text, HASHTAG_PATTERN)


def query_match_ratio(query: Column | str, text: Column | str) -> Column:
    """Return the fraction of query words found in the text, or 0 if the query has no words."""
    query_words = words(query)
    n_matches = size(array_intersect(query_words, words(text)))
    return coalesce(try_divide(n_matches, size(query_words)), lit(0.0))
