"""Count inversions (discordant pairs) between two orderings without a self-join.

With both positions written in base 32, the most significant differing digit of each determines
whether a pair of rows is inverted. For each combination of digit positions, rows that share all
higher digits are aggregated into a 32 x 32 grid, and inversions are counted between its cells.
Group size is therefore bounded by the grid size, regardless of the number of rows per key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    collect_list,
    explode,
    length,
    lit,
    sequence,
    shiftright,
    struct,
)

from tunewright.operators.joins import lookup_join

DIGIT_BITS = 5


def count_inversions(df: DataFrame, key: str, x: str, y: str) -> DataFrame:
    """Count ``inversions`` per key: pairs where one row is lower in ``x`` and higher in ``y``.

    Both columns must be non-null 32-bit integers. Ties are not counted. ``df`` is scanned twice.
    """
    points_df = df.select(
        key, col(x).cast("long").alias("x"), col(y).cast("long").alias("y")
    )
    ranges_df = points_df.groupBy(key).agg(
        *[F.min(axis).alias(f"{axis}_low") for axis in "xy"],
        *[
            length(F.bin(F.max(axis) - F.min(axis))).alias(f"{axis}_bits")
            for axis in "xy"
        ],
    )
    prefixes_df = lookup_join(points_df, ranges_df, [key])
    for axis in "xy":
        shifts = sequence(lit(0), col(f"{axis}_bits") - 1, lit(DIGIT_BITS))
        leading_digits = call_function(
            "shiftright", col(axis) - col(f"{axis}_low"), col(f"{axis}_shift")
        )
        prefixes_df = prefixes_df.withColumn(f"{axis}_shift", explode(shifts))
        prefixes_df = prefixes_df.withColumn(axis, leading_digits)
    group_cols = [key, "x_shift", "y_shift"]
    return (
        prefixes_df.groupBy(*group_cols, "x", "y")
        .count()
        .groupBy(*group_cols, shiftright("x", DIGIT_BITS), shiftright("y", DIGIT_BITS))
        .agg(collect_list(struct("x", "y", "count")).alias("cells"))
        .select(key, _count_grid_inversions(col("cells")).alias("inversions"))
        .groupBy(key)
        .agg(F.sum("inversions").alias("inversions"))
    )


def _count_grid_inversions(cells: Column) -> Column:
    zero = lit(0).cast("long")

    def count_discordant(cell: Column) -> Column:
        discordant = F.filter(
            cells, lambda other: (other.x > cell.x) & (other.y < cell.y)
        )
        return aggregate(discordant, zero, lambda acc, other: acc + other["count"])

    return aggregate(
        cells, zero, lambda acc, cell: acc + cell["count"] * count_discordant(cell)
    )
