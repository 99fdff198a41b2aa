"""Deduplication, top-N and row numbering that avoid sorting an entire group in one task."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
)

from tunewright.operators.joins import lookup_join
from tunewright.session import materialize

# monotonically_increasing_id() stores the row index in these low bits and the partition ID above.
_INDEX_BITS = 33


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by`` (ascending, nulls first).

    The remaining columns break ties, and null is a valid key. Each task partially aggregates its
    rows before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    first_df = df.groupBy(*keys).agg(
        F.min(struct(*order_by, *other_cols)).alias("_first")
    )
    return first_df.select(
        *[name if name in keys else f"_first.{name}" for name in df.columns]
    )


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    output_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based row number in ``output_col``.

    For limits up to 1000, Spark applies the limit within each task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(col(output_col) <= limit)


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Sort by ``order_by`` and add a consecutive, 1-based global row number in ``output_col``.

    Rows are range-partitioned and sorted, and each partition is offset by the row count of the
    preceding ones. Only one count per partition is collected to the driver.
    """
    sorted_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _INDEX_BITS).cast("int")
    row_index = col(output_col).bitwiseAND((1 << _INDEX_BITS) - 1)
    counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (counts.get(i, 0) for i in range(max(counts, default=0))), initial=1
    )
    offset = from_json(lit(json.dumps(list(offsets))), "array<bigint>")[partition_id]
    return sorted_df.withColumn(output_col, offset + row_index)


def with_row_number_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a ``row_number`` partitioned by non-null ``keys``, spreading large groups over tasks."""
    numbered_df = with_row_number(df, [*keys, *order_by], output_col)
    offsets_df = numbered_df.groupBy(*keys).agg(F.min(output_col).alias("_start"))
    return lookup_join(numbered_df, offsets_df, keys).select(
        *df.columns, (col(output_col) - col("_start") + 1).alias(output_col)
    )
