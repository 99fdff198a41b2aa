"""Test token attribution against a brute-force comparison of every token with every section."""

import re
from itertools import accumulate, pairwise

import pytest
from pyspark.sql.functions import array, lit, struct
from tokenizers import Tokenizer

from tests.compare import to_multiset
from tests.llm.texts import EDGE_CASE_ROWS
from tests.tables import make_df
from tunewright.llm.queries import (
    BYTE_BPE,
    WORD_BPE,
    sentence_token_counts,
    resolve_tokenizer_path,
)
from tunewright.llm.token_counts import (
    CROSSING_RULES,
    count_field_tokens,
    count_section_tokens,
)


def reference_token_counts(tokenizer, doc_id, text, lengths, rule):
    boundaries = [min(end, len(text)) for end in accumulate(lengths, initial=0)]
    sections = list(
        pairwise(
            boundaries
            if lengths and boundaries[-1] == len(text)
            else [*boundaries, len(text)]
        )
    )
    spans = tokenizer.encode(text, add_special_tokens=False).offsets
    counts = [[0.0, 0, 0] for _ in sections]
    for start, end in spans:
        overlaps = {
            i: min(end, high) - max(start, low)
            for i, (low, high) in enumerate(sections)
        }
        overlapping = [i for i, overlap in overlaps.items() if overlap > 0]
        section_by_rule = {
            "majority": max(overlapping, key=overlaps.get),
            "first": overlapping[0],
        }
        for i in overlapping:
            fraction = overlaps[i] / (end - start)
            is_assigned = i == section_by_rule.get(rule, overlapping[-1])
            counts[i][0] += fraction if rule == "proportional" else is_assigned
            counts[i][1 if len(overlapping) == 1 else 2] += 1
    return [
        (doc_id, i, *sections[i], *counts[i], len(spans)) for i in range(len(sections))
    ]


def test_sample_corpus_sentence_counts_match_reference(
    spark, small_sample, sample_rows
):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(BYTE_BPE)))
    expected = []
    for doc_id, text in sample_rows:
        lengths = [
            len(sentence)
            for sentence in re.split(r"(?<=[.!?] )|(?<=\n)", text)
            if sentence
        ]
        expected += reference_token_counts(tokenizer, doc_id, text, lengths, "majority")
    assert to_multiset(
        sentence_token_counts(spark, small_sample).drop("name")
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    ("rule", "name"),
    [*[(rule, BYTE_BPE) for rule in CROSSING_RULES], ("majority", WORD_BPE)],
)
def test_edge_cases_with_mid_word_section_boundaries(odd_docs, rule, name):
    lengths = [1, 1, 0, None, 2, -4, 5, 100, 31]
    sections = array(*[struct(lit("part"), lit(n).cast("int")) for n in lengths])
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    clamped_lengths = [max(length or 0, 0) for length in lengths]
    expected = [
        reference_token_counts(tokenizer, i, text or "", clamped_lengths, rule)
        for i, text in EDGE_CASE_ROWS
    ]
    counts_df = count_section_tokens(
        odd_docs, sections, resolve_tokenizer_path(name), rule
    )
    assert to_multiset(counts_df.drop("name")) == to_multiset(sum(expected, []))


def test_token_can_span_field_boundary(spark):
    records_df = make_df(
        spark, "doc_id title text", [(1, "Hel", "lo world"), (2, None, "Hello")]
    )
    counts_df = count_field_tokens(
        records_df, ["title", "text"], resolve_tokenizer_path(BYTE_BPE), separator=""
    )
    assert to_multiset(
        counts_df.select("doc_id", "name", "tokens", "crossing_tokens")
    ) == to_multiset(
        [
            (1, "title", 1.0, 1),
            (1, "text", 1.0, 1),
            (2, "title", 0.0, 0),
            (2, "text", 1.0, 0),
        ]
    )


def test_handles_null_sections_and_empty_input(odd_docs, no_docs):
    counts = count_section_tokens(
        odd_docs, lit(None), resolve_tokenizer_path(BYTE_BPE)
    ).collect()
    assert len(counts) == len(EDGE_CASE_ROWS)
    assert all(row.name is None and row.tokens == row.doc_tokens for row in counts)
    assert count_section_tokens(
        no_docs, lit(None), resolve_tokenizer_path(BYTE_BPE)
    ).isEmpty()
