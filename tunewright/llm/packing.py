"""Pack documents into training sequences using shortest-pack-first histogram packing.

See Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). The packing plan
is built from the length histogram alone, so its size depends on the sequence length rather than the
corpus size. Pieces are then ranked by length and joined to the plan by rank to get their positions.
"""

import heapq
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import accumulate, groupby
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    rpad,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from tunewright.llm.batches import Columns, map_slices, resident
from tunewright.llm.corpus import doc_id, sanitized_text
from tunewright.llm.encoder import ID, Encoder, split_into_pieces, read_tokenizer_file
from tunewright.llm.scratch import stored
from tunewright.operators.ranking import with_row_number
from tunewright.session import create_summary_df

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_MIN_BANDS = 8192


class PackingPattern(NamedTuple):
    """``count`` sequences, each with pieces of the given ``lengths`` totalling ``filled`` tokens."""

    filled: int
    lengths: tuple[int, ...]
    count: int


def pack_documents(
    docs: DataFrame, tokenizer_path: str | Path, end_id: int, capacity: int = 2048
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``capacity`` tokens.

    Each document is encoded as its token ids followed by ``end_id``. Only documents longer than
    ``capacity`` are split, into full-length pieces and a remainder. Returns one row per piece:
    ``doc_id``, ``start`` within the document, ``length``, ``doc_tokens``, ``ids`` (little-endian
    uint32), ``sequence_id`` (consecutive from 0) and ``offset`` within that sequence.

    Null or empty text is encoded as just ``end_id``. Rows are not deduplicated, and null ids are
    preserved. Pieces of equal length are ordered by content hash, so the result is independent of
    partitioning. Other columns are ignored, and empty input produces empty output.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    tokenize = partial(
        _tokenize_into_pieces, read_tokenizer_file(tokenizer_path), end_id, capacity
    )
    pieces_df = stored(
        map_slices(
            docs.select(doc_id(), sanitized_text()), tokenize, PIECE_SCHEMA
        ).withColumns(
            {
                "tie": xxhash64("doc_id", "start", "ids"),
                "piece": monotonically_increasing_id(),
            }
        )
    )
    histogram = dict(pieces_df.groupBy("length").count().collect())
    ranked_df = with_row_number(
        pieces_df.select("piece", "length", "tie"),
        [desc("length"), "tie", "piece"],
        "rank",
    )
    positions_df = _assign_positions(
        ranked_df, shortest_pack_first(histogram, capacity)
    )
    return pieces_df.join(positions_df, "piece").drop("piece", "tie")


def assemble_sequences(
    pieces_df: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Aggregate the output of ``pack_documents`` into one row per sequence.

    Each row has ``sequence_id``, ``ids`` (padded to ``capacity``), ``doc_ids`` and ``lengths``.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padding = lit(pad_id.to_bytes(ID.itemsize, "little"))
    return (
        pieces_df.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            rpad(ids, capacity * ID.itemsize, padding).alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign lengths in descending order to the least-filled sequences that have room for them.

    Each length splits at most one pattern and creates at most two new ones, so there are at most
    ``3 * capacity`` patterns.
    """
    patterns: list[PackingPattern] = []

    def push_pattern(lengths: tuple[int, ...], count: int) -> None:
        if lengths and count:
            heapq.heappush(patterns, PackingPattern(sum(lengths), lengths, count))

    for length, unassigned in sorted(histogram.items(), reverse=True):
        while unassigned and patterns and patterns[0].filled + length <= capacity:
            _, lengths, count = heapq.heappop(patterns)
            assigned = min(count, unassigned)
            push_pattern((*lengths, length), assigned)
            push_pattern(lengths, count - assigned)
            unassigned -= assigned
        num_full, remainder = divmod(unassigned, capacity // length)
        push_pattern((length,) * (capacity // length), num_full)
        push_pattern((length,) * remainder, 1)
    return sorted(patterns, reverse=True)


def _tokenize_into_pieces(
    vocabulary: bytes, end_id: int, capacity: int, docs: pa.RecordBatch
) -> Columns:
    tokens = resident(Encoder, vocabulary).ids(docs["text"], end_id)
    pieces, row_indices, starts = split_into_pieces(tokens, capacity)
    return {
        "doc_id": docs["doc_id"].take(row_indices),
        "start": starts,
        "length": pieces.lengths,
        "doc_tokens": tokens.lengths[row_indices],
        "ids": pieces.binary(),
    }


def _assign_positions(
    ranked_df: DataFrame, patterns: Sequence[PackingPattern]
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``.

    A slot is all positions for one length in one pattern, and covers a range of ranks. The range
    join runs as an equi-join on equal-width rank bands, so common lengths do not cause key skew.
    """
    slots = _slots(patterns)
    band_width = 1 + (slots[-1][1] // max(len(slots), _MIN_BANDS) if slots else 0)

    def rank_to_band(rank_col: str) -> Column:
        return expr(f"{rank_col} div {band_width}")

    plan_df = create_summary_df(
        ranked_df.sparkSession,
        slots,
        "first_rank long, last_rank long, first_sequence long, first_offset long, repeats long",
    ).withColumn(
        "band", explode(sequence(rank_to_band("first_rank"), rank_to_band("last_rank")))
    )
    return (
        ranked_df.withColumn("band", rank_to_band("rank"))
        .join(plan_df, "band")
        .filter("rank BETWEEN first_rank AND last_rank")
        .selectExpr(
            "piece",
            "first_sequence + (rank - first_rank) div repeats AS sequence_id",
            "first_offset + (rank - first_rank) % repeats * length AS offset",
        )
    )


def _slots(patterns: Sequence[PackingPattern]) -> list[tuple[int, ...]]:
    runs = []
    first_sequence_ids = accumulate((pattern.count for pattern in patterns), initial=0)
    for pattern, sequence_id in zip(patterns, first_sequence_ids):
        offset = 0
        for length, run in groupby(pattern.lengths):
            repeats = len(list(run))
            runs.append((-length, sequence_id, offset, repeats, pattern.count))
            offset += repeats * length
    slots, last_rank = [], 0
    for _, sequence_id, offset, repeats, count in sorted(runs):
        slots.append(
            (last_rank + 1, last_rank + repeats * count, sequence_id, offset, repeats)
        )
        last_rank += repeats * count
    return slots
