"""Test chunking against a byte-by-byte rolling hash, and containment against Python sets."""

import random
from itertools import pairwise

import pytest
from pyspark.sql.functions import coalesce, lit

from tests.compare import to_multiset
from tests.llm.texts import EDGE_CASE_ROWS, prose, text_of
from tests.tables import make_df
from tunewright.llm.fingerprints import (
    GEAR_TABLE,
    ChunkSizes,
    fingerprint_to_hex,
    find_chunk_boundaries,
    containment,
    with_fingerprints,
)


def reference_chunks(data, sizes=ChunkSizes()):
    chunks, rolling_hash, start = [], 0, 0
    for end, byte in enumerate(data, 1):
        rolling_hash = (2 * rolling_hash + int(GEAR_TABLE[byte])) % 2**16
        size = end - start
        threshold = (2**15 if size <= sizes.normal else 2**17) // sizes.normal
        if (
            size >= sizes.smallest
            and rolling_hash < threshold
            or size == sizes.largest
            or end == len(data)
        ):
            chunks.append(data[start:end])
            start = end
    return chunks


def reference_containment(part, whole):
    part_chunks, whole_chunks = (
        set(reference_chunks((text or "").encode())) for text in (part, whole)
    )
    return (
        sum(map(len, part_chunks & whole_chunks)) / sum(map(len, part_chunks))
        if part_chunks
        else float(not whole_chunks)
    )


@pytest.mark.parametrize(
    "sizes", [ChunkSizes(), ChunkSizes(1, 1, 1), ChunkSizes(64, 256, 300)]
)
def test_chunk_boundaries_match_reference_rolling_hash(sizes):
    texts = [(text or "").encode() for _, text in EDGE_CASE_ROWS] + [
        random.Random(1).randbytes(9000)
    ]
    for data in texts:
        chunks = [
            data[start:end]
            for start, end in pairwise(find_chunk_boundaries(data, sizes))
        ]
        assert chunks == reference_chunks(data, sizes)


def test_containment_is_shift_resistant_and_length_weighted(spark):
    body = text_of(prose("body", 800))
    other = text_of(prose("other", 2400))
    pairs = [
        (body, body),
        (body, "x" + body),
        (body, other + body),
        (other + body, body),
    ]
    pairs += [(body, other), (body * 5, body), (None, ""), ("", body), (body, None)]
    df = with_fingerprints(
        make_df(spark, "part whole", pairs), {"one": "part", "two": "whole"}
    )
    scores = [row[0] for row in df.select(containment("one", "two")).collect()]
    assert scores == pytest.approx([reference_containment(*pair) for pair in pairs])
    assert scores == pytest.approx([1, 1, 1, 0.25, 0, 1, 1, 0, 0], abs=0.04)


def test_edge_cases_preserve_columns_and_equal_texts_share_fingerprint(
    odd_docs, no_docs
):
    df = with_fingerprints(odd_docs, {"fingerprint": "text"})
    assert to_multiset(df.drop("fingerprint")) == to_multiset(
        odd_docs.drop("fingerprint")
    )
    text_digests = set(
        df.select(
            coalesce("text", lit("")), fingerprint_to_hex("fingerprint")
        ).collect()
    )
    assert (
        len(text_digests)
        == len(dict(text_digests))
        == len({digest for _, digest in text_digests})
    )
    assert all(
        len(digest) == 16 * len(set(reference_chunks(t.encode())))
        for t, digest in text_digests
    )
    assert with_fingerprints(no_docs, {"fingerprint": "text"}).isEmpty()
