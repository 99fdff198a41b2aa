"""Normalize, tokenize and compare titles, names and other free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    reflect,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    try_divide,
    when,
)


def is_blank(text: Column) -> Column:
    """Return whether the text is null or empty. Never null."""
    return text.isNull() | (text == "")


def fold(text: Column) -> Column:
    """Fold case and accents: decompose (NFD), strip combining marks and lowercase.

    Spark has no function for Unicode normalization, so this calls the ICU library that Spark
    ships for its collations. Select the result as a column before joining or grouping on it.
    """
    decomposed = reflect(
        lit("com.ibm.icu.text.Normalizer"), lit("decompose"), text, lit(False)
    )
    has_non_ascii = octet_length(text) > length(text)
    return lower(
        when(has_non_ascii, regexp_replace(decomposed, r"\p{M}", "")).otherwise(text)
    )


def words(text: Column) -> Column:
    """Split text into alphanumeric tokens, in order. Returns an empty array for null."""
    return regexp_extract_all(coalesce(text, lit("")), lit(r"[\p{L}\p{N}]+"), 0)


def squash(text: Column) -> Column:
    """Remove all non-alphanumeric characters. Returns an empty string for null."""
    return regexp_replace(coalesce(text, lit("")), r"[^\p{L}\p{N}]+", "")


def title_parts(title: Column) -> Column:
    """Split a video title such as ``Artist - Song (Live)`` on dashes, pipes, quotes and
    brackets. Segments without a letter or digit are dropped."""
    segments = split(coalesce(title, lit("")), r'\s[-–—]\s|[|"“”()\[\]]')
    return F.filter(segments, lambda segment: squash(segment) != "")


def containment_ratio(query: Column, candidate: Column) -> Column:
    """Return the fraction of distinct ``query`` elements in ``candidate``; 0 for an empty query."""
    ratio = try_divide(
        size(array_intersect(query, candidate)), size(array_distinct(query))
    )
    return coalesce(ratio, lit(0.0))
