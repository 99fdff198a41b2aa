"""Test SimHash near-duplicate groups against a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.compare import to_multiset
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    lower_ascii,
    prose,
    text_of,
    split_words,
)
from tunewright.llm.queries import simhash_groups
from tunewright.llm.simhash import (
    drop_near_duplicates,
    find_component_roots,
    near_duplicate_groups,
)


def reference_simhash(text):
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def reference_connected_components(fingerprints, radius=4):
    components = {fp: {fp} for fp in fingerprints}
    for left in components:
        for right in components:
            if (
                (left ^ right) % 2**64
            ).bit_count() <= radius and right not in components[left]:
                merged = components[left] | components[right]
                components.update(dict.fromkeys(merged, merged))
    return components


def reference_groups(rows):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    components = reference_connected_components([fp for _, fp in fingerprints])
    rows_with_id = [row for row in fingerprints if row[0] is not None]
    return [
        (
            doc_id,
            fp,
            min(
                (i for i, other_fp in rows_with_id if other_fp in components[fp]),
                default=None,
            ),
        )
        for doc_id, fp in fingerprints
    ]


def collect_unsigned_groups(groups_df):
    return to_multiset(
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in groups_df.collect()
    )


def make_near_duplicate_chain(count):
    """Yield texts that each differ from the previous by one word, forming chains, not cliques."""
    rng, words = random.Random(3), prose("drift", 150)
    for doc_id in range(100, 100 + count):
        words[rng.randrange(len(words))] = f"edit{doc_id}"
        yield doc_id, text_of(words)


def test_sample_corpus_matches_reference(spark, small_sample, sample_rows):
    expected = [
        (i, f"{fp:016x}", group) for i, fp, group in reference_groups(sample_rows)
    ]
    assert to_multiset(simhash_groups(spark, small_sample)) == to_multiset(expected)


def test_edge_cases_and_chains_match_reference_when_cells_are_split(spark):
    rows = [*EDGE_CASE_ROWS, *make_near_duplicate_chain(90)]
    expected = reference_groups(rows)
    assert (
        5
        < len({group for *_, group in expected})
        < len({fp for _, fp, _ in expected}) - 30
    )
    assert collect_unsigned_groups(
        near_duplicate_groups(documents(spark, rows), cell_rows=16)
    ) == to_multiset(expected)


@pytest.mark.parametrize("radius", [0, 1, 4, 7])
def test_pivot_table_preserves_connected_components(radius):
    rng, fingerprints = random.Random(radius), set()
    for _ in range(40):
        fp = rng.getrandbits(64)
        for _ in range(8):
            fp ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, radius + 2))
            )
            fingerprints.add(fp - 2**63)
    components = reference_connected_components(fingerprints, radius)
    cell = list(fingerprints)
    assert find_component_roots(np.array(cell), radius).tolist() == [
        min(components[fp]) for fp in cell
    ]


def test_deduplication_keeps_one_full_row_per_group(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *make_near_duplicate_chain(10),
        *[(900 + i, "the same text") for i in range(500)],
    ]
    docs = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and not to_multiset(
        deduped_df
    ) - to_multiset(docs)
    expected = reference_groups(rows)
    components = reference_connected_components([fp for _, fp, _ in expected])
    representatives = {min(components[fp]): (group,) for _, fp, group in expected}
    assert to_multiset(deduped_df.select("doc_id")) == to_multiset(
        representatives.values()
    )


def test_handles_empty_input(no_docs):
    assert near_duplicate_groups(no_docs).isEmpty()


def test_rejects_cell_size_too_small_to_split(no_docs):
    with pytest.raises(ValueError, match="cell_rows"):
        near_duplicate_groups(no_docs, cell_rows=15)
