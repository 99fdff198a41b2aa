"""Test chaining against the quadratic recurrence, and passage removal on synthetic duplicates."""

import random
from collections import defaultdict
from itertools import product

import pytest

from tests.brute_force import edit_distance
from tests.compare import to_multiset
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    lower_ascii,
    prose,
    text_of,
    split_words,
)
from tunewright.llm.chaining import Anchor, align_chain, find_collinear_chains
from tunewright.llm.passages import remove_repeated_passages, find_repeated_passages
from tunewright.llm.queries import deduplicated_texts


def find_remaining_duplicates(rows, results):
    """Return the document IDs for each 50-gram left intact in two or more documents."""
    texts = dict(rows)
    doc_ids_by_ngram = defaultdict(set)
    for row in results:
        text = lower_ascii(texts[row.doc_id])
        bounds = [
            0,
            *(offset for span in row.removed for offset in span[:2]),
            len(text),
        ]
        retained_segments = [
            split_words(text[start:end])
            for start, end in zip(bounds[::2], bounds[1::2])
        ]
        assert sum(retained_segments, []) == split_words(lower_ascii(row.text))
        assert row.removed_words == len(split_words(text)) - len(split_words(row.text))
        for words in retained_segments:
            for i in range(len(words) - 49):
                doc_ids_by_ngram[tuple(words[i : i + 50])].add(row.doc_id)
    return [ids for ids in doc_ids_by_ngram.values() if len(ids) > 1]


def count_missed_words(rows, results):
    """Count, per document, the unremoved words of 50-grams that occur in an earlier document."""
    removed_spans = {row.doc_id: row.removed for row in results}
    seen = set()
    missed = {}
    for doc_id, text in sorted(rows):
        words = split_words(lower_ascii(text))
        ngrams = [tuple(words[i : i + 50]) for i in range(len(words) - 49)]
        duplicate_positions = {
            i + j for i, ngram in enumerate(ngrams) if ngram in seen for j in range(50)
        }
        seen.update(ngrams)
        for start, end, _ in removed_spans[doc_id]:
            duplicate_positions -= set(
                range(len(split_words(text[:start])), len(split_words(text[:end])))
            )
        if duplicate_positions:
            missed[doc_id] = len(duplicate_positions)
    return missed


@pytest.mark.parametrize("seed", range(15))
def test_first_chain_has_optimal_score(seed):
    rng = random.Random(seed)
    anchors = [
        Anchor(pos, rng.randrange(600)) for pos in sorted(rng.sample(range(600), 80))
    ]

    def transition_score(prev, curr):
        return 8 - 0.1 * (
            curr.place - prev.place + curr.source_place - prev.source_place
        )

    best_scores = []
    for anchor in anchors:
        predecessors = [
            pair
            for pair in zip(anchors, best_scores)
            if pair[0].source_place < anchor.source_place
        ]
        best_scores.append(
            max(
                [
                    8,
                    *(
                        score + transition_score(prev, anchor)
                        for prev, score in predecessors
                    ),
                ]
            )
        )

    chains = find_collinear_chains(anchors, 8, 0.1)
    assert 8 + sum(map(transition_score, chains[0], chains[0][1:])) == pytest.approx(
        max(best_scores)
    )
    assert sorted(sum(chains, [])) == anchors
    assert all(
        a[0] < b[0] and a[1] < b[1]
        for chain in chains
        for a, b in zip(chain, chain[1:])
    )


@pytest.mark.parametrize("seed", range(15))
def test_reported_block_edits_bound_edit_distance(seed):
    rng = random.Random(seed)
    source = [rng.randrange(30) for _ in range(160)]
    halves = [source[:75], source[85:]]
    for half in halves:
        for _ in range(5):
            pos = rng.randrange(len(half))
            half[pos : pos + rng.randrange(2)] = [99] * rng.randrange(2)
    words = [*halves[0], *source[75:85], *halves[1]]
    (block,) = align_chain(words, source, [Anchor(len(halves[0]), 75)], 0.8, 50)
    block_words = words[block.start : block.end]
    source_words = source[block.source_start : block.source_end]
    assert len(block_words) > 120
    assert (
        edit_distance(block_words, source_words)
        <= block.edits
        <= 0.2 * max(len(block_words), len(source_words))
    )


def test_removes_injected_duplicate_passages(spark):
    passage = prose("passage", 120)
    edited = [
        f"new{i}" if i % 17 == 9 else word for i, word in enumerate(passage) if i != 60
    ]
    cases = {
        "exact": (passage[10:60], []),
        "too short": (passage[10:59], passage[10:59]),
        "capitals": ([word.upper() for word in passage], []),
        "edited": (edited, []),
        "interrupted": (
            passage[:35] + prose("aside", 20) + passage[35:70],
            prose("aside", 20),
        ),
        "reordered": (passage[80:110] + passage[:30],) * 2,
        "repeats itself": (prose("own", 60) * 3,) * 2,
    }
    rows = [(0, text_of(passage))]
    expected = [(0, text_of(passage))]
    for doc_id, (name, (injected, retained)) in enumerate(cases.items(), 1):
        rows.append((doc_id, text_of(prose(name, 40), injected, prose(doc_id, 40))))
        expected.append((doc_id, text_of(prose(name, 40), retained, prose(doc_id, 40))))
    rows += [(20, f"Intro {text_of(passage)}\n\nOutro"), (21, f" {text_of(passage)}\n")]
    expected += [(20, "Intro\n\nOutro"), (21, "")]
    rows += [(100 + i, text_of([f"own{i}"], passage)) for i in range(300)]
    expected += [(100 + i, f"own{i}") for i in range(300)]

    results = remove_repeated_passages(documents(spark, rows)).collect()
    assert sorted((row.doc_id, row.text) for row in results) == expected
    assert {span.source_id for row in results for span in row.removed} == {0}
    assert not find_remaining_duplicates(rows, results)


def test_no_duplicates_remain_when_earlier_docs_contain_fragments(spark):
    rng = random.Random(8)
    shared_words = prose("stock", 400)
    rows = [
        (start, text_of(shared_words[start : start + 28])) for start in range(0, 380, 4)
    ]
    for doc_id in range(1000, 1060):
        starts = [rng.randrange(340) for _ in range(2)]
        parts = [
            shared_words[start : start + rng.randint(45, 60)]
            + prose((doc_id, start), 9)
            for start in starts
        ]
        rows.append((doc_id, text_of(*parts)))
    rows += [
        (2000, "la " * 90),
        (2001, "la " * 70),
        (2002, "a b c " * 30),
        (2003, "b c a " * 30),
    ]
    results = remove_repeated_passages(documents(spark, rows)).collect()
    assert not find_remaining_duplicates(rows, results)
    assert not any(row.removed for row in results if row.doc_id <= 1000)


def test_removes_edited_passage_when_earlier_docs_contain_fragments(spark):
    rows, expected = [], {}
    edits = (["changed"], [], ["two", "more"])
    for i, (size, padding, edit) in enumerate(product((28, 48), (0, 40), edits)):
        base_id = 1000 * i
        passage = prose(("fragmented", i), 90)
        for start in range(0, 94 - size, 4):
            prefix, suffix = (prose((side, i, start), padding) for side in "<>")
            rows.append(
                (
                    base_id + start,
                    text_of(prefix, passage[start : start + size], suffix),
                )
            )
        unique_words = [f"own{i}"]
        rows.append((base_id + 500, text_of(prose(i, 30), passage)))
        rows.append(
            (
                base_id + 501,
                text_of(unique_words, passage[:45], edit, passage[46:], unique_words),
            )
        )
        expected[base_id + 501] = text_of(unique_words, unique_words)
    results = remove_repeated_passages(documents(spark, rows)).collect()
    assert {
        row.doc_id: row.text for row in results if row.doc_id in expected
    } == expected


def test_removes_every_word_of_ngrams_seen_in_earlier_docs(spark):
    rng, texts = random.Random(3), []
    for i in range(20):
        first = prose(("one", i), 60)
        second = prose(("other", i), 60)
        tail = prose(i, i + 1)
        texts += [
            first,
            first + tail,
            first + tail,
            second,
            first + second,
            first[-25:] + second[:25],
        ]
    for _ in range(150):
        parts = [
            text[rng.randrange(30) :][: rng.randint(20, 90)]
            for text in rng.sample(texts, 2)
        ]
        texts.append(
            parts[0] + ["la", "di"][: rng.randrange(3)] * rng.randrange(40) + parts[1]
        )
    rows = list(enumerate(map(text_of, texts)))
    results = remove_repeated_passages(documents(spark, rows)).collect()
    assert not count_missed_words(rows, results)
    assert not any(row.removed for row in results if row.doc_id in range(0, 120, 3))


def test_deduplicates_sample_corpus(spark, small_sample, sample_rows):
    results = deduplicated_texts(spark, small_sample).collect()
    assert len(results) == len(sample_rows) and not find_remaining_duplicates(
        sample_rows, results
    )
    assert not count_missed_words(sample_rows, results)
    words_by_doc = {
        doc_id: split_words(lower_ascii(text)) for doc_id, text in sample_rows
    }
    blocks = (
        find_repeated_passages(documents(spark, sample_rows))
        .filter("end - start < 300")
        .collect()
    )
    assert blocks
    for block in blocks:
        block_words = words_by_doc[block.doc.doc_id][block.start : block.end]
        source_words = words_by_doc[block.source.doc_id][
            block.source_start : block.source_end
        ]
        assert (
            block.source.doc_id < block.doc.doc_id
            and edit_distance(block_words, source_words) <= block.edits
        )


def test_edge_cases_preserve_columns(spark):
    duplicates = [
        (9, EDGE_CASE_ROWS[-1][1]),
        (9, EDGE_CASE_ROWS[-1][1]),
        (-9, text_of(prose("no id", 65))),
    ]
    docs = documents(spark, EDGE_CASE_ROWS + duplicates)
    deduped_df = remove_repeated_passages(docs).drop("removed", "removed_words")
    assert deduped_df.columns == docs.columns
    assert to_multiset(deduped_df) == to_multiset(
        documents(spark, EDGE_CASE_ROWS + [(9, ""), (9, ""), (-9, "")])
    )


def test_empty_input(no_docs):
    assert remove_repeated_passages(no_docs).isEmpty()
