"""Test segmentation sampling against exhaustive enumeration, and decoding against SentencePiece."""

import math
import struct
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit
from sentencepiece import SentencePieceProcessor

from tests.compare import to_multiset
from tests.llm.texts import EDGE_CASE_ROWS, documents
from tunewright.llm.queries import (
    SENTENCEPIECE_MODEL_FILE,
    sampled_segmentations,
    resolve_tokenizer_path,
)
from tunewright.llm.segmentation import decode_segmentations, sample_segmentations


@pytest.fixture(scope="module")
def model_file():
    return resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def processor(model_file):
    return SentencePieceProcessor(model_file=str(model_file))


def decode_token_ids(row):
    return tuple(np.frombuffer(row.ids, "<u2").tolist())


def enumerate_segmentations(processor, text, alpha):
    """Map every segmentation to its probability, with normal pieces weighted by Zipf's law."""
    ranks = {
        processor.id_to_piece(piece_id): piece_id - 258
        for piece_id in range(259, processor.get_piece_size())
    }
    normalizer = sum(1 / rank for rank in ranks.values())

    def iter_paths(suffix):
        if not suffix:
            yield (), 1.0
        for piece in (
            suffix[:end] for end in range(1, len(suffix) + 1) if suffix[:end] in ranks
        ):
            for ids, weight in iter_paths(suffix[len(piece) :]):
                yield (processor.piece_to_id(piece), *ids), weight / (
                    ranks[piece] * normalizer
                ) ** alpha

    weights = dict(iter_paths(processor.normalize(text)))
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def build_unigram_model(scores):
    """Serialize a SentencePiece unigram model from a mapping of pieces to log probabilities."""

    def serialize_piece(piece, score, piece_type=1):
        encoded = piece.encode()
        fields = b"\x0a%c%b\x15%b\x18%c" % (
            len(encoded),
            encoded,
            struct.pack("<f", score),
            piece_type,
        )
        return b"\x0a%c%b" % (len(fields), fields)

    return serialize_piece("<unk>", 0, piece_type=2) + b"".join(
        map(serialize_piece, scores, scores.values())
    )


def test_sample_corpus_segmentations_round_trip(
    spark, small_sample, sample_rows, processor
):
    samples_by_doc = defaultdict(set)
    for row in sampled_segmentations(spark, small_sample).collect():
        assert row.round_trips and row.n_tokens == len(decode_token_ids(row))
        assert (
            math.isfinite(row.log_inclusion)
            and max(row.log_inclusion, row.log_prob) <= 0
        )
        samples_by_doc[row.doc_id].add(decode_token_ids(row))
    for doc_id, text in sample_rows:
        assert {processor.decode(list(ids)) for ids in samples_by_doc[doc_id]} == {text}
        assert len(samples_by_doc[doc_id]) == 4 or len(text) < 4


def test_oversized_sample_returns_each_segmentation_once(spark, model_file, processor):
    texts = ["there", "a  in", "é東"]
    rows = sample_segmentations(
        documents(spark, list(enumerate(texts))), model_file, 60
    ).collect()
    for doc_id, text in enumerate(texts):
        doc_rows = [row for row in rows if row.doc_id == doc_id]
        expected = enumerate_segmentations(processor, text, 0.5)
        assert sorted(row.sample for row in doc_rows) == list(range(len(expected)))
        assert {
            decode_token_ids(r): math.exp(r.log_prob) for r in doc_rows
        } == pytest.approx(expected, rel=1e-5)
        assert {row.log_inclusion for row in doc_rows} == {0}


def test_unigram_sampling_uses_model_scores(spark, tmp_path):
    # Synthetic vocabulary created for this test.
    scores = {
        "▁": -2.5,
        "a": -2.25,
        "b": -3.5,
        "ab": -1.75,
        "▁a": -2.0,
        "ba": -4.5,
        "▁ab": -3.25,
    }
    (path := tmp_path / "unigram.model").write_bytes(build_unigram_model(scores))
    processor = SentencePieceProcessor(model_file=str(path))
    texts = ["abab ab", " ba  a", "ab東a"]
    rows = sample_segmentations(
        documents(spark, list(enumerate(texts))), path, 99, 0.7
    ).collect()
    for doc_id, text in enumerate(texts):
        doc_rows = [row for row in rows if row.doc_id == doc_id]
        weights = {
            tuple(ids): math.exp(0.7 * sum(map(processor.get_score, ids)))
            for ids in processor.nbest_encode_as_ids(text, 99)
        }
        expected = {
            ids: weight / sum(weights.values()) for ids, weight in weights.items()
        }
        assert {
            decode_token_ids(r): math.exp(r.log_prob) for r in doc_rows
        } == pytest.approx(expected, rel=1e-5)
        assert {row.round_trips for row in doc_rows} == {doc_id == 0}


def test_frequencies_match_sampling_without_replacement(spark, model_file, processor):
    num_docs, text = 20_000, "to be"
    docs = spark.range(num_docs).select(
        col("id").alias("doc_id"), lit(text).alias("text")
    )
    probs = enumerate_segmentations(processor, text, 0.1)
    frequencies, estimates = Counter(), Counter()
    for row in sample_segmentations(docs, model_file, samples=3, alpha=0.1).collect():
        frequencies[row.sample, decode_token_ids(row)] += 1 / num_docs
        estimates[decode_token_ids(row)] += (
            math.exp(row.log_prob - row.log_inclusion) / num_docs
        )
    for ids, prob in probs.items():
        second_draw_prob = sum(
            p * prob / (1 - p) for other_ids, p in probs.items() if other_ids != ids
        )
        assert frequencies[0, ids] == pytest.approx(prob, abs=0.012)
        assert frequencies[1, ids] == pytest.approx(second_draw_prob, abs=0.012)
        assert estimates[ids] == pytest.approx(prob, abs=0.012)


def test_edge_case_samples_are_deterministic_and_round_trip(odd_docs, model_file):
    samples_df = sample_segmentations(odd_docs, model_file, samples=2)
    baseline = to_multiset(samples_df)
    assert (
        to_multiset(
            sample_segmentations(odd_docs.repartition(5), model_file, samples=2)
        )
        == baseline
    )
    assert (
        to_multiset(sample_segmentations(odd_docs, model_file, samples=2, seed=1))
        != baseline
    )
    decoded_df = decode_segmentations(samples_df, model_file).select("doc_id", "text")
    expected = [
        (doc_id, text or "")
        for doc_id, text in EDGE_CASE_ROWS
        for _ in range(2 if text else 1)
    ]
    assert to_multiset(decoded_df) == to_multiset(expected)


def test_handles_empty_input_null_text_and_null_token_ids(spark, no_docs, model_file):
    assert sample_segmentations(no_docs, model_file).isEmpty()
    samples_df = sample_segmentations(documents(spark, [(1, None)]), model_file)
    assert [tuple(row) for row in samples_df.collect()] == [
        (1, 0, 0, 0.0, 0.0, True, b"")
    ]
    null_ids_df = samples_df.withColumn("ids", lit(None).cast("binary"))
    assert decode_segmentations(null_ids_df, model_file).first().text is None
