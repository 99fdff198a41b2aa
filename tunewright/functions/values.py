"""Expressions for IDs, flags, timestamps and numbers in the catalog's storage formats."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    isnull,
    length,
    lit,
    md5,
    upper,
    when,
    xxhash64,
)


def deterministic_id(namespace: str, *parts: Column) -> Column:
    """Return a 32-character hex ID derived only from the namespace and the non-null ``parts``.

    Task retries and reruns produce the same ID, which makes appends idempotent. Each part is
    length-prefixed, so different parts never concatenate to the same string.
    """
    hash_inputs = [lit(namespace)]
    for part in parts:
        text = part.cast("string")
        hash_inputs += [length(text), text]
    return upper(md5(concat_ws(":", *hash_inputs)))


def checksum(columns: Sequence[str]) -> Column:
    """Return an aggregate checksum of the given columns that is independent of row order."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*columns, *[isnull(name) for name in columns])
    return F.sum(row_hash.cast("decimal(38,0)")).cast("string")


def is_flag_set(flag: str) -> Column:
    """Return whether a 0/1 flag column such as ``valid`` equals 1. Never null."""
    return col(flag).eqNullSafe(1)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, unaffected by the session or system time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def milliseconds(seconds: Column) -> Column:
    """Convert seconds to whole milliseconds, rounding half up. Null if negative, NaN or too large."""
    rounded = F.round(seconds * 1000)
    return when((seconds >= 0) & (rounded < float(2**63)), rounded.try_cast("long"))


def whole_number(text: Column) -> Column:
    """Parse a string of 1 to 18 digits as a long. Returns null for any other input."""
    return when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("long"))
