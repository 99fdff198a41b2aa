"""Test PPM and the unigram baseline against reference models trained one symbol at a time."""

import math
import zlib
from collections import Counter, defaultdict

import pytest

from tests.llm.texts import EDGE_CASE_ROWS, documents, lower_ascii, split_words
from tunewright.llm.ppm import PpmModel, count_contexts
from tunewright.llm.queries import language_model_scores
from tunewright.llm.scoring import score_texts
from tunewright.llm.unigram import UnigramModel


class ReferencePpm:
    def __init__(self, texts, order):
        self.order = order
        self.seen = defaultdict(Counter)
        for context, byte in (event for text in texts for event in self.events(text)):
            for backoff in range(order + 1):
                self.seen[context[backoff:]][byte] += 1
                if self.seen[context[backoff:]][byte] > 1:
                    break

    def events(self, text):
        data = (
            "\n" * self.order + " ".join(split_words(lower_ascii(text))) + "\n"
        ).encode()
        return [
            (data[i - self.order : i], data[i]) for i in range(self.order, len(data))
        ]

    def chance(self, context, byte):
        escape_prob, excluded = 1.0, set()
        for backoff in range(self.order + 1):
            candidates = {
                b: n
                for b, n in self.seen[context[backoff:]].items()
                if b not in excluded
            }
            if byte in candidates:
                return escape_prob * (candidates[byte] - 0.5) / sum(candidates.values())
            if candidates:
                escape_prob *= len(candidates) / 2 / sum(candidates.values())
            excluded |= candidates.keys()
        return escape_prob / (256 - len(excluded))

    def score(self, text):
        return sum(math.log10(self.chance(*event)) for event in self.events(text))


def tokens_of(text):
    return [*split_words(lower_ascii(text)), None]


def reference_unigram_score(counts, text):
    tokens = tokens_of(text)
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    score = sum(math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens)
    return score, len(tokens), sum(token in counts for token in tokens)


def test_sample_corpus_scores_match_reference(spark, small_sample, sample_rows):
    held_out = {
        doc_id
        for doc_id, _ in sample_rows
        if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    train_texts = [text for doc_id, text in sample_rows if doc_id not in held_out]
    ppm = ReferencePpm(train_texts, 5)
    counts = Counter(sum(map(tokens_of, train_texts), []))
    scores = sorted(language_model_scores(spark, small_sample).collect())
    for row, (doc_id, text) in zip(scores, sorted(sample_rows), strict=True):
        assert (
            row[:2] == (doc_id, doc_id in held_out)
            and row.train_tokens == counts.total()
        )
        assert (row.base_score, *row[2:4]) == pytest.approx(
            reference_unigram_score(counts, text), rel=1e-9
        )
        assert row.score == pytest.approx(ppm.score(text), rel=1e-9)
    bits_per_byte = sorted(row.bits_per_byte for row in scores if row.held_out)
    assert bits_per_byte[len(bits_per_byte) // 2] < 3


def test_edge_case_scores_are_independent_of_broadcast_size(spark, odd_docs):
    train_rows = EDGE_CASE_ROWS[:8]
    docs = documents(spark, train_rows)
    texts = [text for _, text in train_rows]
    models = {"words": UnigramModel(docs), "ppm": PpmModel(count_contexts(docs, 3), 3)}
    ppm = ReferencePpm(texts, 3)
    counts = Counter(sum(map(tokens_of, texts), []))
    expected = sorted(
        (*reference_unigram_score(counts, text), ppm.score(text))
        for _, text in EDGE_CASE_ROWS
    )
    assert sum(ppm.chance(b"ba ", byte) for byte in range(256)) == pytest.approx(1)
    for broadcast_bytes in (0, 12_000):
        rows = score_texts(odd_docs, broadcast_bytes, **models).collect()
        scores = sorted((*row.words, row.ppm.log_prob) for row in rows)
        assert sum(scores, ()) == pytest.approx(sum(expected, ()), rel=1e-9)


def test_untrained_model_scores_eight_bits_per_byte(spark, no_docs):
    models = {"words": UnigramModel(no_docs), "ppm": PpmModel(count_contexts(no_docs))}
    row = score_texts(documents(spark, [(1, "A  bc")]), **models).first()
    assert (*row.words, *row.ppm) == pytest.approx(
        (0, 3, 0, -5 * math.log10(256), 5, 0)
    )
    assert score_texts(no_docs, **models).isEmpty()
