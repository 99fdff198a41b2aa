"""Test best-fit-decreasing packing against a linear search, and round-trip the written matrices."""

import math
import random
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.compare import to_multiset
from tests.llm.texts import EDGE_CASE_ROWS
from tunewright.llm.queries import BYTE_BPE, token_matrices, resolve_tokenizer_path
from tunewright.llm.token_matrices import (
    MatrixLayout,
    best_fit_decreasing,
    read_matrices,
    write_token_matrices,
)


def reference_segments(rows, layout):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(BYTE_BPE)))
    for doc_id, text in rows:
        ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            layout.end_id,
        ]
        for start in range(0, len(ids), layout.capacity):
            yield doc_id, start, ids[start : start + layout.capacity]


def unpack_sequences(sequences, layout):
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    for row in sequences:
        ids = np.frombuffer(row.input_ids, row.dtype).tolist()
        positions = np.frombuffer(row.position_ids, row.dtype).tolist()
        padding = layout.capacity - row.n_tokens
        assert (row.cu_seqlens[0], row.cu_seqlens[-1]) == (0, row.n_tokens)
        assert ids[row.n_tokens :] == [layout.pad_id] * padding
        assert positions[row.n_tokens :] == [0] * padding
        for i, (doc_id, start) in enumerate(
            zip(row.doc_ids, row.doc_starts, strict=True)
        ):
            low, high = row.cu_seqlens[i : i + 2]
            assert positions[low:high] == list(range(high - low))
            yield doc_id, start, ids[low:high]


@pytest.mark.parametrize("capacity", [1, 7, 32, 100])
def test_best_fit_decreasing_matches_linear_search(capacity):
    rng, free_slots = random.Random(capacity), []
    lengths = [rng.randint(1, capacity) for _ in range(500)]
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (free for free in free_slots if free >= length), default=capacity
        )
        if best_fit < capacity:
            free_slots.remove(best_fit)
        free_slots.append(best_fit - length)
    bins = best_fit_decreasing(lengths, capacity)
    assert sorted(item for items in bins for item in items) == list(range(500))
    assert sorted(
        capacity - sum(lengths[item] for item in items) for items in bins
    ) == sorted(free_slots)


def test_sample_corpus_round_trips_through_parquet(
    spark, small_sample, sample_rows, out_dir
):
    layout = MatrixLayout(end_id=50256, pad_id=50256)
    sequences = token_matrices(spark, small_sample, out_dir).collect()
    assert to_multiset(unpack_sequences(sequences, layout)) == to_multiset(
        reference_segments(sample_rows, layout)
    )
    min_sequences = math.ceil(sum(row.n_tokens for row in sequences) / 2048)
    assert len(sequences) <= min_sequences + 1

    files = Path(out_dir, "token_matrices").glob("*.parquet")
    batches = [batch for file in files for batch in read_matrices(file, rows=16)]
    assert batches[0].input_ids.shape == batches[0].position_ids.shape == (16, 2048)
    loaded = [
        (i.tobytes(), p.tobytes(), cu_seqlens)
        for batch in batches
        for i, p, cu_seqlens in zip(*batch)
    ]
    assert to_multiset(loaded) == to_multiset(
        (row.input_ids, row.position_ids, row.cu_seqlens) for row in sequences
    )
    with pytest.raises(FileExistsError):
        token_matrices(spark, small_sample, out_dir)


def test_edge_cases_with_small_shards_and_ids_above_uint16(odd_docs):
    layout = MatrixLayout(end_id=70_000, pad_id=3, capacity=50, shard_tokens=1000)
    sequences = write_token_matrices(
        odd_docs, resolve_tokenizer_path(BYTE_BPE), layout
    ).collect()
    assert to_multiset(unpack_sequences(sequences, layout)) == to_multiset(
        reference_segments(EDGE_CASE_ROWS, layout)
    )


def test_handles_empty_input(no_docs):
    assert write_token_matrices(
        no_docs, resolve_tokenizer_path(BYTE_BPE), MatrixLayout(0, 0)
    ).isEmpty()
