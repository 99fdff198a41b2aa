"""Document fingerprinting with content-defined chunking, and containment scoring between texts.

A chunk ends where a rolling gear hash of the last 16 bytes falls below a threshold, so an edit only
shifts nearby boundaries. Chunk sizes are normalised as in FastCDC (Xia et al., 2016): the threshold
is stricter before the normal size and looser after it. A fingerprint is the set of chunk digests,
each of which also encodes its chunk's length for use as a weight.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_join,
    coalesce,
    col,
    lit,
    lower,
    lpad,
    size,
    transform,
    try_divide,
)
from xxhash import xxh3_64_intdigest

from tunewright.llm.batches import with_computed_columns
from tunewright.llm.ragged import fixed_randoms

GEAR_TABLE = fixed_randoms(256).astype(np.uint16)
# Each chunk is packed into a long: its digest in the high 48 bits, its byte length in the low 16.
LENGTH_MASK = 0xFFFF


@dataclass(frozen=True)
class ChunkSizes:
    """Chunk sizes in bytes. Only the last chunk of a text may be shorter than ``smallest``."""

    smallest: int = 8
    normal: int = 32
    largest: int = 128

    def __post_init__(self) -> None:
        if not 0 < self.smallest <= self.normal <= self.largest <= LENGTH_MASK:
            raise ValueError(f"Need 0 < smallest <= normal <= largest <= {LENGTH_MASK}")


def with_fingerprints(
    df: DataFrame, text_columns: Mapping[str, str], sizes: ChunkSizes = ChunkSizes()
) -> DataFrame:
    """Add a fingerprint column for each text column, e.g. ``{"fingerprint": "text"}``.

    A fingerprint is a sorted array of distinct longs, so identical texts have identical
    fingerprints and a repeated chunk counts once. Null or empty text yields an empty array. All
    rows are preserved, including duplicates. Existing columns are kept unless a new column has the
    same name.
    """
    schema = ", ".join(f"`{name}` array<long>" for name in text_columns)
    inputs = [
        coalesce(col(name).cast("binary"), lit(b"")) for name in text_columns.values()
    ]
    return with_computed_columns(
        df,
        lambda *texts: tuple(fingerprint(text, sizes) for text in texts),
        schema,
        *inputs,
    )


def containment(part: Column | str, whole: Column | str) -> Column:
    """Return the fraction (0 to 1) of the bytes in ``part`` whose chunks also occur in ``whole``.

    If ``part`` is empty, the score is 1 when ``whole`` is also empty and 0 otherwise.
    """
    ratio = try_divide(
        _total_chunk_bytes(array_intersect(part, whole)), _total_chunk_bytes(part)
    )
    return coalesce(ratio, (size(whole) == 0).cast("double"))


def fingerprint_to_hex(chunks: Column | str) -> Column:
    """Format a fingerprint as a string of 16 lowercase hex digits per chunk."""
    hex_chunks = transform(chunks, lambda chunk: lpad(F.hex(chunk), 16, "0"))
    return lower(array_join(hex_chunks, ""))


def find_chunk_boundaries(text: bytes, sizes: ChunkSizes = ChunkSizes()) -> list[int]:
    """Return the start offset of each chunk, followed by the end offset of the last one."""
    hashes = GEAR_TABLE.take(np.frombuffer(text, np.uint8))
    # Vectorised rolling hash: four doubling steps give hash = 2 * previous hash + gear at each byte.
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    strict_mask, loose_mask = (
        (hashes < 2**bits // sizes.normal).tobytes() for bits in (15, 17)
    )
    boundaries, start = [0], 0
    while start < len(text):
        start = (
            strict_mask.find(1, start + sizes.smallest - 1, start + sizes.normal) + 1
            or loose_mask.find(1, start + sizes.normal, start + sizes.largest) + 1
            or min(start + sizes.largest, len(text))
        )
        boundaries.append(start)
    return boundaries


def fingerprint(text: bytes, sizes: ChunkSizes = ChunkSizes()) -> np.ndarray:
    """Return the sorted, distinct chunk digests of a text."""
    boundaries = find_chunk_boundaries(text, sizes)
    digests = np.array(
        [xxh3_64_intdigest(text[a:b]) for a, b in pairwise(boundaries)], np.uint64
    )
    return np.unique(digests.view(np.int64) & ~LENGTH_MASK | np.diff(boundaries))


def _total_chunk_bytes(chunks: Column | str) -> Column:
    zero = lit(0).cast("long")
    return aggregate(
        chunks, zero, lambda acc, chunk: acc + chunk.bitwiseAND(LENGTH_MASK)
    )
