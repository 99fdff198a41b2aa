"""Derive video URLs from upload filenames and parse image URLs."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    nullif,
    regexp_extract,
    right,
    substr,
    substring_index,
    when,
)

# Upload filename format: <folder, 8 characters><key, usually 11 characters>___<anything>.
FOLDER_PREFIX_LENGTH = 8
KEY_LENGTH = 11
KEY_DELIMITER = "___"
VALID_KEY_PATTERN = f"[A-Za-z0-9_-]{{{KEY_LENGTH}}}"


def upload_name(filename: Column) -> Column:
    """Strip the folder prefix from a filename."""
    return substr(filename, lit(FOLDER_PREFIX_LENGTH + 1))


def opens_with_delimiter(basename: Column) -> Column:
    """Return whether an upload's key itself starts with the delimiter."""
    return basename.startswith(KEY_DELIMITER)


def video_key(filename: Column) -> Column:
    """Extract the upload name up to the delimiter. A leading delimiter is part of the key."""
    basename = upload_name(filename)
    remainder = substr(basename, lit(len(KEY_DELIMITER) + 1))
    return when(
        opens_with_delimiter(basename),
        concat(lit(KEY_DELIMITER), substring_index(remainder, KEY_DELIMITER, 1)),
    ).otherwise(substring_index(basename, KEY_DELIMITER, 1))


def build_video_url(filename: Column, prefix: str) -> Column:
    """Build the watch URL for an upload. Returns null for a null filename."""
    return concat(lit(prefix), video_key(filename))


def extract_video_key(url: Column) -> Column:
    """Extract the video key from the end of a watch URL."""
    return right(url, lit(KEY_LENGTH))


def canonicalize_url(url: Column, prefix: str, short_prefixes: Sequence[str]) -> Column:
    """Return the canonical watch URL, expanding short links and dropping extra parameters.

    Returns null if the URL is not recognized.
    """
    prefix_pattern = "|".join(
        re.escape(url_prefix) for url_prefix in (prefix, *short_prefixes)
    )
    key = regexp_extract(
        url, rf"\A(?:{prefix_pattern})({VALID_KEY_PATTERN})(?:[?&#]|\z)", 1
    )
    return concat(lit(prefix), nullif(key, lit("")))


def url_host(url: Column) -> Column:
    """Return the lowercased host of an ``http://`` or ``https://`` URL, else an empty string."""
    return coalesce(lower(regexp_extract(url, r"^https?://([^/?#:]*)", 1)), lit(""))
