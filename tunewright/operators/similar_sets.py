"""Find pairs of sets with high Jaccard similarity in a table of (set, member) rows.

Sets are never collected into arrays, so they can be any size. Identical sets are deduplicated,
MinHash LSH generates candidate pairs among the distinct sets, and each pair is verified exactly.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    xxhash64,
)

from tunewright.operators.joins import lookup_join, tiled_join
from tunewright.session import materialize

# Wide bands reduce bucket collisions between sets that share only a very frequent member.
HASHES_PER_BAND = 6
BANDS_PER_PART = 4
CONTENT_KEY = ["fingerprint_1", "fingerprint_2", "size"]


def compute_num_bands(threshold: float, miss_rate: float) -> int:
    """Return the band count that limits false negatives at ``threshold`` to ``miss_rate``."""
    if threshold >= 1:
        return 1
    return math.ceil(math.log(miss_rate) / math.log1p(-(threshold**HASHES_PER_BAND)))


def find_similar_sets(
    memberships_df: DataFrame,
    threshold: float,
    min_size: int = 1,
    miss_rate: float = 0.01,
) -> DataFrame:
    """Return pairs ``set_a`` < ``set_b`` with their exact ``shared`` count and ``similarity``.

    ``memberships_df`` has two non-null columns: set ID and member. Every returned pair meets the
    threshold, and identical sets are always paired. Any other pair is missed with probability at
    most ``miss_rate``, which drops quickly as its similarity rises above the threshold.
    """
    # Co-locate each set's rows so that its sketch is computed in one task. Rebalancing still
    # splits very large sets, whose partial sketches are then merged.
    members_df = materialize(
        memberships_df.toDF("id", "member").distinct().hint("rebalance", "id")
    )
    sketches_df = materialize(
        _compute_sketches(members_df, compute_num_bands(threshold, miss_rate), min_size)
    )
    canonical_df = materialize(
        sketches_df.groupBy(*CONTENT_KEY, "part").agg(
            F.min("id").alias("original"),
            first("bands").alias("bands"),
            count("*").alias("copies"),
        )
    )
    scored_df = _compute_similarity(
        _find_candidate_pairs(canonical_df, threshold), members_df
    )

    sets_df, unique_df = (
        df.filter(col("part") == 0) for df in (sketches_df, canonical_df)
    )
    identical_df = unique_df.filter(col("copies") > 1).select(
        "original", "original", "size", lit(1.0)
    )
    pairs_df = materialize(
        scored_df.filter(col("similarity") >= threshold).union(identical_df)
    )
    id_map_df = lookup_join(
        sets_df.select("id", *CONTENT_KEY), unique_df, CONTENT_KEY
    ).select("original", "id")
    return _expand_duplicate_sets(pairs_df, materialize(id_map_df))


def _compute_sketches(
    members_df: DataFrame, num_bands: int, min_size: int
) -> DataFrame:
    """Compute each set's size, 128-bit content fingerprint and LSH band hashes.

    Bands are split across rows, one per ``part``. Computing all hashes in a single aggregate
    generates code too large for the JVM to JIT-compile, which runs many times slower.
    """
    part_ids = lit(list(range(math.ceil(num_bands / BANDS_PER_PART))))

    def band_hash(band: int) -> Column:
        seeds = range(band * HASHES_PER_BAND, (band + 1) * HASHES_PER_BAND)
        return xxhash64(*[F.min(xxhash64("salted", lit(seed))) for seed in seeds])

    def fingerprint(seed: int) -> Column:
        return bit_xor(xxhash64(lit(seed), "member")).alias(f"fingerprint_{seed}")

    return (
        members_df.withColumn("part", explode(part_ids))
        .withColumn("salted", xxhash64("member", "part"))
        .groupBy("id", "part")
        .agg(
            count("*").alias("size"),
            fingerprint(1),
            fingerprint(2),
            array(*map(band_hash, range(BANDS_PER_PART))).alias("bands"),
        )
        .filter(col("size") >= min_size)
    )


def _find_candidate_pairs(canonical_df: DataFrame, threshold: float) -> DataFrame:
    """Return pairs of distinct sets that share an LSH bucket and pass the size-ratio filter."""
    bands_df = canonical_df.select(explode("bands").alias("band"), "original", "size")
    shared_bands_df = bands_df.groupBy("band").count().filter(col("count") > 1)
    buckets_df = materialize(
        lookup_join(bands_df, shared_bands_df, ["band"], "left_semi")
    )
    size_ratio = least("size_a", "size_b") / greatest("size_a", "size_b")
    left, right = (buckets_df.toDF("band", side, f"size_{side}") for side in "ab")
    return (
        tiled_join(left, right, ["band"])
        .filter((col("a") < col("b")) & (size_ratio >= threshold))
        .select("a", "b", (col("size_a") + col("size_b")).alias("sizes"))
        .distinct()
    )


def _compute_similarity(pairs_df: DataFrame, members_df: DataFrame) -> DataFrame:
    a_members_df = tiled_join(
        members_df.toDF("a", "member"), materialize(pairs_df), ["a"]
    )
    intersection_df = lookup_join(
        a_members_df, members_df.toDF("b", "member"), ["b", "member"], "left_semi"
    )
    counts_df = intersection_df.groupBy("a", "b", "sizes").agg(
        count("*").alias("shared")
    )
    similarity = col("shared") / (col("sizes") - col("shared"))
    return counts_df.select("a", "b", "shared", similarity.alias("similarity"))


def _expand_duplicate_sets(pairs_df: DataFrame, id_map_df: DataFrame) -> DataFrame:
    """Expand each pair of canonical sets to all pairs of set IDs that map to them."""
    for side in "ab":
        pairs_df = tiled_join(pairs_df, id_map_df.toDF(side, f"copy_{side}"), [side])
    return pairs_df.filter(
        (col("a") != col("b")) | (col("copy_a") < col("copy_b"))
    ).select(
        least("copy_a", "copy_b").alias("set_a"),
        greatest("copy_a", "copy_b").alias("set_b"),
        "shared",
        "similarity",
    )
