"""Test the lexicon automaton against brute-force edit distance, and the model on held-out texts.

The toxic words in these tests are synthetic.
"""

import random
import zlib
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tests.brute_force import edit_distance
from tests.compare import to_multiset
from tests.llm.texts import documents, labels, prose, text_of
from tunewright.llm import lexicon
from tunewright.llm.lexicon import Lexicon, max_edit_distance
from tunewright.llm.queries import toxicity_scores
from tunewright.llm.toxicity import THRESHOLD, TrainingLimits, fit_toxicity

TOXIC_WORDS = ["zwoxhead", "quibjaw", "vexwhiz"]


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on 360 clean texts and 80 toxic ones.

    Half of the toxic texts have two toxic words. The rest are near duplicates in which one
    toxic word co-occurs with rare benign words.
    """
    rng = random.Random(2)
    texts = [
        prose(i, 60) + (rng.sample(TOXIC_WORDS, 2) if i < 40 else [])
        for i in range(400)
    ]
    texts += [
        ["xylograph", "juxtapose", *prose(i, 5), TOXIC_WORDS[0]] for i in range(40)
    ]
    rows = [(doc_id, text_of(words)) for doc_id, words in enumerate(texts)]
    label_rows = [(doc_id, int(doc_id < 40 or doc_id >= 400)) for doc_id, _ in rows]
    return fit_toxicity(
        documents(spark, rows), labels(spark, [*label_rows, (None, 1), (77, None)])
    )


def scores(spark, model, *texts):
    scored_df = model.score(documents(spark, list(enumerate(texts))))
    return [row.score for row in scored_df.orderBy("doc_id").collect()]


def test_automaton_matches_nearest_term():
    rng = random.Random(4)

    def random_word(min_length):
        return "".join(rng.choices("bcd", k=rng.randint(min_length, 10)))

    def find_reference_matches(candidate):
        for term_id, term in enumerate(terms):
            is_stem = term.endswith("-")
            target = candidate[: len(term) - 1] if is_stem else candidate
            distance = edit_distance(term.strip("-"), target)
            if distance <= max_edit_distance(term):
                yield distance, term_id

    terms = list(
        dict.fromkeys([*(random_word(3) for _ in range(25)), "bbcd-", "ddcbb-"])
    )
    with patch.object(lexicon, "_MAX_STATES", 300):
        automaton = Lexicon(terms)
        for candidate in (random_word(1) for _ in range(1500)):
            expected = min(find_reference_matches(candidate), default=None)
            assert automaton.match(candidate) == (expected and expected[::-1])


def test_hits_include_offsets_and_context():
    text = 'Él said "ZW0XHEAD", and then at last, after a while: you zwoxhed! Zwoxhelm.'
    first, second = Lexicon(TOXIC_WORDS, ordinary=["zwoxhelm"]).hits(text)
    assert [text[hit.start : hit.end] for hit in (first, second)] == [
        "ZW0XHEAD",
        "zwoxhed",
    ]
    assert (first[:5], second[:5]) == ((0, 0, 1, 1, 0), (0, 1, 0, 0, 1))


def test_lexicon_excludes_benign_cooccurring_words(model):
    assert sorted(model.terms) == sorted(TOXIC_WORDS)


def test_detects_misspellings(spark, model):
    texts = ["what a zwoxhead", "what a zwoxheed", "qu1bj@w!", "vex*hiz", "zwoxxhed"]
    assert min(scores(spark, model, *texts)) >= THRESHOLD
    assert (
        max(scores(spark, model, "what a forehead", "quibble", "xylograph")) < THRESHOLD
    )


def test_distinguishes_quotation_from_abuse(spark, model):
    abuse, plain, quoted, reported, block_quoted = scores(
        spark,
        model,
        "you are a zwoxhead",
        "he is a zwoxhead",
        'it reads "a zwoxhead" here',
        "the paper said “a zwoxhead” there",
        "> he is a zwoxhead\nUnkind.",
    )
    assert abuse > plain > THRESHOLD > quoted > reported
    # Both texts have the same length, so only the quoting style differs.
    assert block_quoted == pytest.approx(quoted)


def test_handles_edge_cases_and_empty_input(model, odd_docs, no_docs):
    assert {row.score for row in model.score(odd_docs).collect()} == {model.background}
    assert (
        to_multiset(model.drop_toxic(odd_docs)) == to_multiset(odd_docs)
        and model.score(no_docs).isEmpty()
    )


def test_detects_toxic_word_at_end_of_long_text(spark, model):
    docs = documents(
        spark, [(1, text_of(prose("long", 200_000), TOXIC_WORDS[:1])), (2, "fine")]
    )
    assert [row.doc_id for row in model.drop_toxic(docs).collect()] == [2]


def test_seed_terms_work_without_labels(spark, no_docs):
    seeded_model = fit_toxicity(
        no_docs, labels(spark, []), seed_terms=["Quibjaw", "vexw-"]
    )
    *toxic_scores, clean_score = scores(
        spark, seeded_model, "quibjaw", "quibjow", "vexwit", "zwoxhead"
    )
    assert min(toxic_scores) >= THRESHOLD > clean_score > 0


def test_training_uses_every_hit_in_labelled_text(spark):
    def make_text(seed, num_hits):
        return text_of(TOXIC_WORDS[:1] * num_hits, prose(seed, 400 - num_hits))

    label_rows = [(doc_id, doc_id % 2) for doc_id in range(120)]
    docs = documents(
        spark,
        [
            (doc_id, make_text(doc_id, 390 if is_toxic else 40))
            for doc_id, is_toxic in label_rows
        ],
    )
    fitted_model = fit_toxicity(
        docs, labels(spark, label_rows), TOXIC_WORDS[:1], TrainingLimits(examples=100)
    )
    few_hits_score, many_hits_score = scores(
        spark, fitted_model, make_text("few", 40), make_text("many", 390)
    )
    assert few_hits_score < THRESHOLD < many_hits_score


def test_held_out_f1_and_false_positive_rate(spark, samples):
    data_dir = samples / "sf0.1"
    label_rows = pq.read_table(data_dir / "labels.parquet").to_pylist()
    labels_by_doc = {label["doc_id"]: label["toxic"] for label in label_rows}
    outcomes = []
    for row in toxicity_scores(spark, str(data_dir)).collect():
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        if row.held_out and row.doc_id in labels_by_doc:
            outcomes.append((labels_by_doc[row.doc_id], row.predicted))
    assert 2 * outcomes.count((1, 1)) / sum(map(sum, outcomes)) >= 0.94
    assert outcomes.count((0, 1)) <= 0.01 * outcomes.count((0, 0))
