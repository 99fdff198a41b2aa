"""Test histogram-based packing against piece-by-piece packing, and for a lossless round trip."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.compare import to_multiset
from tests.llm.texts import EDGE_CASE_ROWS, documents
from tunewright.llm.packing import (
    assemble_sequences,
    pack_documents,
    shortest_pack_first,
)
from tunewright.llm.queries import WORD_BPE, packed_pieces, resolve_tokenizer_path


def reference_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(WORD_BPE)))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), capacity):
            piece = ids[start : start + capacity]
            yield doc_id, start, len(piece), len(ids), piece.tobytes()


def validate_and_group_sequences(pieces, capacity):
    """Group pieces by sequence, asserting they are contiguous from offset 0 and within capacity."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(prev.length for prev in sequences[piece.sequence_id])
        assert piece.offset + piece.length <= capacity
        sequences[piece.sequence_id].append(piece)
    assert sorted(sequences) == list(range(len(sequences)))
    return sequences


@pytest.mark.parametrize("seed", range(20))
def test_patterns_match_worst_fit_decreasing(seed):
    rng, capacity = random.Random(seed), 40
    lengths = [
        rng.randint(1, rng.choice([5, 20, capacity]))
        for _ in range(rng.randint(0, 400))
    ]
    pack_sizes = []
    for length in sorted(lengths, reverse=True):
        pack_sizes.sort()
        if pack_sizes and pack_sizes[0] + length <= capacity:
            pack_sizes[0] += length
        else:
            pack_sizes.append(length)

    patterns = shortest_pack_first(Counter(lengths), capacity)
    packs = [pattern.lengths for pattern in patterns for _ in range(pattern.count)]
    assert (
        sorted(map(sum, packs)) == sorted(pack_sizes) and len(patterns) <= 3 * capacity
    )
    assert sorted(length for pack in packs for length in pack) == sorted(lengths)


def test_pattern_count_does_not_grow_with_corpus_size():
    histogram = {length: 10**9 + length for length in range(1, 257)}
    patterns = shortest_pack_first(histogram, 256)
    assert len(patterns) <= 3 * 256
    assert sum(p.filled * p.count for p in patterns) == sum(
        n * k for n, k in histogram.items()
    )


def test_sample_corpus_matches_reference_and_packs_efficiently(
    spark, small_sample, sample_rows
):
    pieces = packed_pieces(spark, small_sample).collect()
    expected = [
        (*row[:3], zlib.crc32(row[4]), row[3])
        for row in reference_pieces(sample_rows, 2048)
    ]
    assert to_multiset(piece[:5] for piece in pieces) == to_multiset(expected)
    assert sum(piece.length for piece in pieces) > 0.98 * 2048 * len(
        validate_and_group_sequences(pieces, 2048)
    )


def test_edge_cases_and_skewed_lengths_round_trip_regardless_of_partitioning(spark):
    rows = [*EDGE_CASE_ROWS, *[(100 + i, "all of the same length") for i in range(600)]]
    docs = documents(spark, rows)
    tokenizer_path = resolve_tokenizer_path(WORD_BPE)
    packed_df = pack_documents(docs, tokenizer_path, end_id=1, capacity=64)
    pieces = packed_df.collect()
    assert to_multiset(piece[:5] for piece in pieces) == to_multiset(
        reference_pieces(rows, 64)
    )
    assert to_multiset(
        pack_documents(docs.repartition(5), tokenizer_path, end_id=1, capacity=64)
    ) == to_multiset(pieces)

    sequences = validate_and_group_sequences(pieces, 64)
    for row in assemble_sequences(packed_df, pad_id=7, capacity=64).collect():
        sequence_pieces = sequences.pop(row.sequence_id)
        ids = np.frombuffer(
            b"".join(piece.ids for piece in sequence_pieces), "<u4"
        ).tolist()
        assert np.frombuffer(row.ids, "<u4").tolist() == ids + [7] * (64 - len(ids))
        assert list(zip(row.doc_ids, row.lengths)) == [
            (p.doc_id, p.length) for p in sequence_pieces
        ]
    assert not sequences


def test_empty_input(no_docs):
    assert pack_documents(no_docs, resolve_tokenizer_path(WORD_BPE), end_id=1).isEmpty()
