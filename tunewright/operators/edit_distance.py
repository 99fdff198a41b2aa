"""Exact edit-distance join that uses segment blocking to avoid all-pairs comparison per group.

Each right-side string is split into ``max_edits + 2`` segments. Edits can affect at most
``max_edits`` of them, so at least two also appear unchanged in a matching left-side string,
shifted only by the net length change before them. Both sides generate a blocking key for each
possible pair of unchanged segments, and only strings that share a key are compared.
"""

import json
from collections.abc import Sequence
from itertools import accumulate, combinations, product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    from_json,
    length,
    levenshtein,
    lit,
    substr,
    xxhash64,
)

from tunewright.operators.joins import tiled_join


class Alignment(NamedTuple):
    """Two unchanged segments, their shifts in the left string, and its net length change."""

    first: int
    second: int
    first_shift: int = 0
    second_shift: int = 0
    gained: int = 0


def edit_distance_join(
    left: DataFrame,
    right: DataFrame,
    left_col: str,
    right_col: str,
    on: Sequence[str],
    max_edits: int,
) -> DataFrame:
    """Return distinct row pairs that match on ``on`` and are within ``max_edits`` edits.

    An edit inserts, deletes or substitutes one code point. Adds a ``distance`` column.
    """
    unshifted = [Alignment(*pair) for pair in combinations(range(max_edits + 2), 2)]
    probe_df = _with_segment_hashes(
        left, left_col, _enumerate_alignments(max_edits), max_edits
    )
    index_df = _with_segment_hashes(right, right_col, unshifted, max_edits)
    return (
        tiled_join(probe_df, index_df, ["_remains", *on])
        .drop("_remains")
        .withColumn("distance", levenshtein(left_col, right_col, max_edits))
        .filter(col("distance") >= 0)
        .distinct()
    )


def _enumerate_alignments(max_edits: int) -> list[Alignment]:
    """Return all alignments of two unchanged segments reachable within ``max_edits`` edits."""
    last = max_edits + 1
    alignments = []
    for first, second in combinations(range(last + 1), 2):
        # Length can change before, between or after the pair, if that gap contains a segment.
        gaps = (first, second - first - 1, last - second)
        delta_ranges = [
            range(-max_edits, max_edits + 1) if gap else [0] for gap in gaps
        ]
        alignments += [
            Alignment(first, second, *accumulate(deltas))
            for deltas in product(*delta_ranges)
            if sum(map(abs, deltas)) <= max_edits
        ]
    return alignments


def _with_segment_hashes(
    df: DataFrame, text_col: str, alignments: Sequence[Alignment], max_edits: int
) -> DataFrame:
    """Explode to one row per alignment, with a blocking key hashed from its two segments."""
    alignment_array = from_json(lit(json.dumps(alignments)), "array<array<int>>")
    first, second, first_shift, second_shift, length_delta = (
        col("_alignment")[i] for i in range(len(Alignment._fields))
    )
    right_length = length(text_col) - length_delta

    def offset(index: Column) -> Column:
        return floor(right_length * index / (max_edits + 2)).cast("int")

    def segment(index: Column, shift: Column) -> Column:
        return substr(
            col(text_col), offset(index) + shift + 1, offset(index + 1) - offset(index)
        )

    blocking_key = xxhash64(
        right_length,
        first,
        second,
        segment(first, first_shift),
        segment(second, second_shift),
    )
    return df.withColumn("_alignment", explode(alignment_array)).select(
        *df.columns, blocking_key.alias("_remains")
    )
