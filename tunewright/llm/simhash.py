"""Near-duplicate detection using SimHash fingerprints and pivot distance tables.

A pivot table holds each fingerprint's Hamming distances to a fixed set of reference fingerprints.
By the triangle inequality, the largest difference in any coordinate is a lower bound on the
distance between two fingerprints. That bound prunes pairs, and the remaining ones are verified.

A single table over the whole corpus would still take quadratic time, so distinct fingerprints are
first bucketed into cells of bounded size. If a cell's varying bits are split into ``radius + 1``
bands, any pair within the radius matches on at least one band and shares that band's cell, so
bucketing introduces no false negatives.
"""

from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    min_by,
    shiftleft,
    size,
    struct,
    to_json,
)
from xxhash import xxh64_intdigest

from tunewright.llm.batches import Columns, map_slices, with_computed_columns
from tunewright.llm.corpus import document_key, wrap_with_document_key, text_bytes
from tunewright.llm.ragged import fixed_randoms
from tunewright.llm.scratch import Scratch, stored
from tunewright.operators.components import find_connected_components
from tunewright.operators.joins import anti_join, lookup_join

HASH_SEED = 42
PIVOTS = fixed_randoms(32)
CELL_ROWS = 8192
_BLOCK_ROWS = 32
_CELL_KEY = ["mask", "shared_bits"]


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4, cell_rows: int = CELL_ROWS
) -> DataFrame:
    """Return each ``doc_id``, its 64-bit ``fingerprint`` and its group's ``component_id``.

    Fingerprints within Hamming distance ``radius`` are connected by an edge. Each connected
    component is a group, identified by its minimum id. ``cell_rows`` limits the size of a pivot
    table and does not affect the result.

    Every input row produces an output row, including duplicates. Other columns are ignored. Null
    and blank texts have fingerprint zero and are matched normally. Rows with a null id still
    connect other rows, but ``component_id`` is null only if every id in the group is null.
    """
    members_df = _members(docs, shingle_words, radius, cell_rows)
    component_ids_df = members_df.groupBy("root").agg(
        F.min("doc.doc_id").alias("component_id")
    )
    return lookup_join(members_df, component_ids_df, ["root"]).select(
        "doc.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4, cell_rows: int = CELL_ROWS
) -> DataFrame:
    """Keep exactly one row per group from ``near_duplicate_groups``, preserving all columns.

    The row with the lowest id is kept, with nulls sorted last. Ties are broken by row contents.
    """
    doc_counts_df = (
        _members(docs, shingle_words, radius, cell_rows).groupBy("root", "doc").count()
    )
    sort_key = struct(col("doc.doc_id").isNull(), "doc", "count")
    canonical_df = stored(
        doc_counts_df.groupBy("root")
        .agg(F.min(sort_key).alias("first"))
        .select("first.doc", "first.count")
    )
    keyed_df = wrap_with_document_key(docs)
    duplicate_keys_df = canonical_df.filter(col("count") > 1)
    deduplicated_df = lookup_join(
        keyed_df, canonical_df.filter(col("count") == 1), ["doc"], "left_semi"
    )
    if not duplicate_keys_df.isEmpty():
        ties_df = lookup_join(keyed_df, duplicate_keys_df, ["doc"], "left_semi")
        deduplicated_df = deduplicated_df.union(
            ties_df.groupBy("doc").agg(min_by("row", to_json("row")))
        )
    return deduplicated_df.select("row.*")


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute a signed fingerprint from the bits set in over half of the text's shingle hashes.

    Only ASCII letters are lowercased. A text shorter than one shingle is treated as one shingle.
    """
    words = text.lower().split()
    shifted_words = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def find_component_roots(fingerprints: np.ndarray, radius: int) -> np.ndarray:
    """Map each fingerprint to the minimum of its connected component within one cell."""
    order = np.argsort(np.bitwise_count(fingerprints.view(np.uint64) ^ PIVOTS[0]))
    sorted_bits = fingerprints.view(np.uint64)[order]
    distances = np.bitwise_count(PIVOTS[:, None] ^ sorted_bits).view(np.int8)
    roots = np.arange(len(sorted_bits))
    for start in range(0, len(sorted_bits), _BLOCK_ROWS):
        block = slice(start, start + _BLOCK_ROWS)
        # Rows are sorted by distance to the first pivot, so all rows past the window can be pruned.
        window = slice(
            start,
            np.searchsorted(
                distances[0], int(distances[0, block][-1]) + radius, "right"
            ),
        )
        lower_bound = np.abs(
            distances[:, block, None] - distances[:, None, window]
        ).max(axis=0)
        candidates = start + np.argwhere(
            (lower_bound <= radius) & (roots[block, None] != roots[window])
        )
        is_match = (
            np.bitwise_count(
                sorted_bits[candidates[:, 0]] ^ sorted_bits[candidates[:, 1]]
            )
            <= radius
        )
        roots = _merged(roots, candidates[is_match])
    min_fingerprints = fingerprints[order]
    np.minimum.at(min_fingerprints, roots, fingerprints[order])
    return min_fingerprints[roots][np.argsort(order)]


def _members(
    docs: DataFrame, shingle_words: int, radius: int, cell_rows: int
) -> DataFrame:
    """Return each row's ``doc``, ``fingerprint`` and ``root`` (its group's minimum fingerprint)."""
    if shingle_words < 1 or radius < 0 or cell_rows < 2**radius:
        raise ValueError(
            "Need shingle_words >= 1, radius >= 0 and cell_rows >= 2 ** radius"
        )
    hashed_df = with_computed_columns(
        docs.select(document_key(), text_bytes()),
        lambda text: (simhash(text, shingle_words),),
        "fingerprint long",
        "text",
    )
    with Scratch(docs.sparkSession) as scratch:
        fingerprints_df = scratch.store(hashed_df.drop("text"))
        cells_df = _cells(
            fingerprints_df.select("fingerprint").distinct(), radius, cell_rows, scratch
        )
        edges_df = map_slices(
            cells_df,
            partial(_build_spanning_edges, radius=radius),
            "one long, other long",
        )
        roots_df = find_connected_components(edges_df).toDF("fingerprint", "root")
        return stored(
            lookup_join(fingerprints_df, roots_df, ["fingerprint"], "left").withColumn(
                "root", coalesce("root", "fingerprint")
            )
        )


def _cells(
    fingerprints_df: DataFrame, radius: int, cell_rows: int, scratch: Scratch
) -> DataFrame:
    """Bucket distinct fingerprints into arrays of at most ``cell_rows`` elements.

    Every pair within ``radius`` appears together in at least one array.
    """

    def assign_cells(df: DataFrame, masks: Column) -> DataFrame:
        exploded_df = df.select("fingerprint", explode(masks).alias("mask"))
        return exploded_df.withColumn(
            "shared_bits", col("fingerprint").bitwiseAND(col("mask"))
        )

    band_masks = [
        sum(1 << bit for bit in range(band, 64, radius + 1))
        for band in range(radius + 1)
    ]
    pending_df = assign_cells(
        fingerprints_df, lit(np.array(band_masks, np.uint64).view(np.int64))
    )
    finished_dfs = []
    varying_mask = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
    while True:
        oversized_df = scratch.store(
            pending_df.groupBy(*_CELL_KEY)
            .agg(count("*").alias("size"), varying_mask.alias("varying"))
            .filter(col("size") > cell_rows)
            .select(*_CELL_KEY, _split_masks(col("varying"), radius + 1).alias("masks"))
        )
        if oversized_df.isEmpty():
            break
        finished_dfs.append(anti_join(pending_df, oversized_df.select(*_CELL_KEY)))
        pending_df = scratch.store(
            assign_cells(
                lookup_join(pending_df, oversized_df, _CELL_KEY), col("masks")
            ).distinct()
        )
    return (
        reduce(DataFrame.union, finished_dfs, pending_df)
        .groupBy(*_CELL_KEY)
        .agg(collect_set("fingerprint").alias("fingerprints"))
        .filter(size("fingerprints") > 1)
        .select("fingerprints")
    )


def _split_masks(varying_mask: Column, num_bands: int) -> Column:
    """Split the varying bits into bands and return one mask per band, including constant bits."""
    all_bits = array(*[shiftleft(lit(1).cast("long"), bit) for bit in range(64)])
    varying_bits = F.filter(all_bits, lambda bit: bit.bitwiseAND(varying_mask) != 0)

    def build_mask(band: int) -> Column:
        band_bits = F.filter(varying_bits, lambda _, i: i % num_bands == band)
        return aggregate(
            band_bits, bitwise_not(varying_mask), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return array(*map(build_mask, range(num_bands)))


def _build_spanning_edges(cells: pa.RecordBatch, radius: int) -> Columns:
    """Build a spanning forest per cell, preserving components with at most one edge per member."""
    cell_fingerprints = [cell.values.to_numpy() for cell in cells["fingerprints"]]
    src = np.concatenate(cell_fingerprints)
    dst = np.concatenate(
        [find_component_roots(cell, radius) for cell in cell_fingerprints]
    )
    return {"one": src[src != dst], "other": dst[src != dst]}


def _merged(roots: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Union the pairs and return each row's root.

    Higher roots are attached to lower ones, followed by path compression.
    """
    while len(pairs := pairs[roots[pairs[:, 0]] != roots[pairs[:, 1]]]):
        pair_roots = roots[pairs]
        np.minimum.at(roots, pair_roots.max(axis=1), pair_roots.min(axis=1))
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
    return roots
