"""Skew-tolerant equi-joins. Null join keys never match."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_if,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from tunewright.session import materialize

TILE_ROWS = 2000
BROADCAST_BYTES = 32 * 2**20


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` with few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if both join inputs come directly
    from a shuffle. A table just aggregated by the join key does not, so a hot key would end up in
    one task. Adding the key's hash to the join keys forces a separate shuffle on each side. As the
    leading key, the hash also avoids sort comparisons of long strings with a common prefix.
    Integer keys already sort efficiently, so only one hash bit is appended, which compresses well.
    """
    key_hash, join_keys = F.hash(*on), ["_route", *on]
    if isinstance(df.schema[on[0]].dataType, IntegralType):
        key_hash = key_hash.bitwiseAND(1)
        join_keys = [*on, "_route"]
    return (
        df.withColumn("_route", key_hash)
        .join(lookup_df.withColumn("_route", key_hash), join_keys, how)
        .drop("_route")
    )


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return rows that match ``keys_df`` on all of its columns. Duplicate keys have no effect."""
    return lookup_join(df, keys_df.distinct(), keys_df.columns, "left_semi").select(
        *df.columns
    )


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return rows with no match in ``keys_df``, the complement of ``semi_join``."""
    return lookup_join(df, keys_df.distinct(), keys_df.columns, "left_anti").select(
        *df.columns
    )


def flag_matching(df: DataFrame, keys_df: DataFrame, flag_col: str) -> DataFrame:
    """Add a non-null boolean ``flag_col`` that is true for rows ``semi_join`` would return."""
    flagged_keys_df = keys_df.distinct().withColumn(flag_col, lit(True))
    return lookup_join(df, flagged_keys_df, keys_df.columns, "left").select(
        *df.columns, col(flag_col).isNotNull().alias(flag_col)
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if its JSON size is within ``BROADCAST_BYTES``.

    Spark cannot predict that a filter is highly selective, and would shuffle the other join side.
    """
    df = materialize(df)
    size_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return broadcast(df) if (size_bytes or 0) <= BROADCAST_BYTES else df


def adaptive_semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Like ``semi_join``, but broadcast the keys when they are small to avoid shuffling ``df``."""
    return lookup_join(
        df, broadcast_if_small(keys_df.distinct()), keys_df.columns, "left_semi"
    ).select(*df.columns)


def tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Inner join for many-to-many keys that may be skewed on both sides.

    AQE cannot detect keys with a small input but a huge join output, so rows are first counted per
    key. Hot keys are salted into a grid of tiles with about ``tile_rows`` rows per side, and each
    tile is joined independently. Every match is returned exactly once.
    """
    keys_df = left.select(*on, lit(True).alias("_left")).union(
        right.select(*on, lit(False))
    )
    sizes_df = keys_df.groupBy(*on).agg(
        ceil(count_if("_left") / tile_rows).alias("_height"),
        ceil(count_if(~col("_left")) / tile_rows).alias("_width"),
    )
    grids_df = materialize(sizes_df.filter(col("_height") * col("_width") > 1))
    join_keys = list(on)
    if not grids_df.isEmpty():
        left = _assign_tiles(left, grids_df, on, own="_height", across="_width")
        right = _assign_tiles(right, grids_df, on, own="_width", across="_height")
        join_keys += ["_height", "_width"]
    # Broadcasting or coalescing a small input would concentrate the output in a few tasks.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    joined_df = left.repartition(num_partitions, *join_keys).join(
        right.hint("merge"), join_keys
    )
    return joined_df.drop("_height", "_width")


def _assign_tiles(
    df: DataFrame, grids_df: DataFrame, on: Sequence[str], own: str, across: str
) -> DataFrame:
    """Salt each row along the ``own`` grid axis and replicate it along the ``across`` axis."""
    return (
        lookup_join(df, grids_df, on, "left")
        .fillna(1, [own, across])
        .withColumn(own, pmod(xxhash64(*df.columns), col(own)))
        .withColumn(across, explode(sequence(lit(0), col(across) - 1)))
    )
