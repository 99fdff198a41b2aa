"""Token id matrices for training, built with best-fit-decreasing sequence packing.

See Ding et al., "Fewer Truncations Improve Language Modeling" (2024). Each task encodes its own
documents and packs them in shards of bounded size, so tokens are never shuffled. The output is
Parquet with fixed-width binary values: a column's bytes are the matrix in row-major order.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id
from tokenizers import Tokenizer

from tunewright.llm.batches import Columns, map_partitions, resident
from tunewright.llm.corpus import doc_id, sanitized_text
from tunewright.llm.encoder import Encoder, split_into_pieces, read_tokenizer_file
from tunewright.llm.ragged import Ragged
from tunewright.sources.outputs import Output

DATASET_NAME = "token_matrices"
SEQUENCE_SCHEMA = (
    "n_tokens int, doc_ids array<long>, doc_starts array<long>, cu_seqlens array<int>, "
    "dtype string, input_ids binary, position_ids binary"
)
_TOKENS_PER_BATCH = 2**20


@dataclass(frozen=True)
class MatrixLayout:
    """Packing settings: ``capacity`` ids per row and about ``shard_tokens`` tokens per shard."""

    end_id: int
    pad_id: int
    capacity: int = 2048
    shard_tokens: int = 2**24

    def __post_init__(self) -> None:
        if (
            min(self.end_id, self.pad_id) < 0
            or min(self.capacity, self.shard_tokens) < 1
        ):
            raise ValueError("Ids must not be negative, and sizes must be positive")


class MatrixBatch(NamedTuple):
    """A batch of token ids and position ids, with each row's cumulative segment lengths."""

    input_ids: np.ndarray
    position_ids: np.ndarray
    cu_seqlens: list[list[int]]


class _Segment(NamedTuple):
    doc_id: int | None
    start: int
    ids: np.ndarray


def write_token_matrices(
    docs: DataFrame,
    tokenizer_file: str | Path,
    layout: MatrixLayout,
    out_dir: str | None = None,
) -> DataFrame:
    """Pack the documents into ``<out_dir>/token_matrices`` and return one row per sequence.

    * ``sequence_id`` is unique but not consecutive, and ``n_tokens`` excludes padding.
    * ``input_ids`` and ``position_ids`` each hold ``capacity`` values of the NumPy type ``dtype``.
      Positions restart at 0 for each segment and are 0 for padding.
    * Segment ``i`` spans ``cu_seqlens[i]`` to ``cu_seqlens[i + 1]``. It starts at token offset
      ``doc_starts[i]`` of document ``doc_ids[i]``, so every document can be reconstructed.

    The end id is appended to every document, including null or empty texts. A document is split
    only if it exceeds the row capacity. Duplicate rows are each packed, null ids are preserved,
    and segments of equal length keep their input order. Other columns are ignored. Empty input
    produces an empty dataset. The write is atomic and fails if the dataset already exists.
    """
    vocabulary = read_tokenizer_file(tokenizer_file)
    vocab_ids = Tokenizer.from_buffer(vocabulary).get_vocab().values()
    max_value = max(*vocab_ids, layout.end_id, layout.pad_id, layout.capacity - 1)
    pack_fn = partial(
        _pack_partition, vocabulary, layout, "<u2" if max_value < 2**16 else "<u4"
    )
    sequences_df = map_partitions(
        docs.select(doc_id(), sanitized_text()), pack_fn, SEQUENCE_SCHEMA
    )
    output_df = sequences_df.select(
        monotonically_increasing_id().alias("sequence_id"), "*"
    )
    return Output(docs.sparkSession, out_dir, codec="snappy").write(
        DATASET_NAME, output_df
    )


def read_matrices(file: str | Path, rows: int = 1024) -> Iterator[MatrixBatch]:
    """Read one output file as NumPy batches of at most ``rows`` sequences, for a data loader."""
    with pq.ParquetFile(file) as parquet_file:
        for batch in parquet_file.iter_batches(rows):
            input_ids, position_ids = (
                Ragged.from_binary(batch[name], batch["dtype"][0].as_py()).values
                for name in ("input_ids", "position_ids")
            )
            shape, cu_seqlens = (batch.num_rows, -1), batch["cu_seqlens"].to_pylist()
            yield MatrixBatch(
                input_ids.reshape(shape), position_ids.reshape(shape), cu_seqlens
            )


class CapacityTree:
    """Segment tree that indexes open rows by remaining capacity for logarithmic best-fit lookups.

    Leaf ``r`` stores ``r`` if some row has exactly that much free space. Each internal node stores
    the maximum of its leaves.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._rows: dict[int, list[int]] = defaultdict(list)

    def add(self, row: int, free_space: int) -> None:
        """Insert a row with the given free space."""
        self._rows[free_space].append(row)
        self._set(free_space, free_space)

    def take(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit row for ``length``. Return it and its free space, or None if none fit."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node if self._largest[2 * node] >= length else 2 * node + 1
        free_space = node - self._leaves
        row = self._rows[free_space].pop()
        if not self._rows[free_space]:
            self._set(free_space, 0)
        return row, free_space

    def _set(self, free_space: int, value: int) -> None:
        node = self._leaves + free_space
        self._largest[node] = value
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items longest first into the fullest row they fit, and return each row's item indices."""
    tree, rows = CapacityTree(capacity), []
    for item_idx in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        row, free_space = tree.take(lengths[item_idx]) or (len(rows), capacity)
        if row == len(rows):
            rows.append([])
        rows[row].append(item_idx)
        tree.add(row, free_space - lengths[item_idx])
    return rows


def _pack_partition(
    vocabulary: bytes, layout: MatrixLayout, dtype: str, parts: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    shard, buffered_tokens = [], 0
    for batch in parts:
        tokens = resident(Encoder, vocabulary).ids(batch["text"], layout.end_id)
        chunks, row_indices, starts = split_into_pieces(tokens, layout.capacity)
        chunk_tokens = np.split(chunks.values.astype(dtype), chunks.bounds[1:-1])
        for segment in map(
            _Segment,
            batch["doc_id"].take(row_indices).to_pylist(),
            starts.tolist(),
            chunk_tokens,
        ):
            shard.append(segment)
            buffered_tokens += len(segment.ids)
            # Also cap the segment count, since per-object memory overhead dominates for tiny ones.
            if buffered_tokens >= layout.shard_tokens or len(shard) >= 2**17:
                yield from _pack_shard(shard, layout, dtype)
                shard, buffered_tokens = [], 0
    yield from _pack_shard(shard, layout, dtype)


def _pack_shard(
    shard: list[_Segment], layout: MatrixLayout, dtype: str
) -> Iterator[Columns]:
    packed_indices = best_fit_decreasing(
        [len(segment.ids) for segment in shard], layout.capacity
    )
    rows = [[shard[i] for i in row] for row in packed_indices]
    rows_per_batch = max(_TOKENS_PER_BATCH // layout.capacity, 1)
    for start in range(0, len(rows), rows_per_batch):
        yield _build_matrix_columns(rows[start : start + rows_per_batch], layout, dtype)


def _build_matrix_columns(
    rows: list[list[_Segment]], layout: MatrixLayout, dtype: str
) -> Columns:
    input_ids = np.full((len(rows), layout.capacity), layout.pad_id, dtype)
    position_ids = np.zeros_like(input_ids)
    position_range = np.arange(layout.capacity, dtype=dtype)
    cu_seqlens = [
        list(accumulate((len(segment.ids) for segment in row), initial=0))
        for row in rows
    ]
    for i, row in enumerate(rows):
        for segment, start, end in zip(row, cu_seqlens[i], cu_seqlens[i][1:]):
            input_ids[i, start:end] = segment.ids
            position_ids[i, start:end] = position_range[: end - start]
    row_offsets = np.arange(len(rows) + 1) * layout.capacity
    return {
        "n_tokens": [offsets[-1] for offsets in cu_seqlens],
        "doc_ids": [[segment.doc_id for segment in row] for row in rows],
        "doc_starts": [[segment.start for segment in row] for row in rows],
        "cu_seqlens": cu_seqlens,
        "dtype": [dtype] * len(rows),
        "input_ids": Ragged(input_ids.ravel(), row_offsets).binary(),
        "position_ids": Ragged(position_ids.ravel(), row_offsets).binary(),
    }
