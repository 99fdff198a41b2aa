"""Test that encoding with a per-unit cache matches running the tokenizer on whole texts."""

import json
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tunewright.llm import encoder
from tunewright.llm.queries import BYTE_BPE, WORD_BPE, resolve_tokenizer_path

EDGE_CASE_FRAGMENTS = [
    *"aB1 \n\t.,!?;:'sé東🎵Σ́ \u0085 　 \x1c",
    "  ",
    "'re",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8")).map(
        "".join
    )
)


def assert_same_tokens(fast_encoder, tokenizer, texts):
    text_array = pa.array(texts, pa.string())
    ids = fast_encoder.ids(text_array)
    spans = fast_encoder.spans(text_array)
    for i, expected in enumerate(
        tokenizer.encode_batch(texts, add_special_tokens=False)
    ):
        assert ids.values[ids.bounds[i] : ids.bounds[i + 1]].tolist() == expected.ids
        assert (
            spans.values[spans.bounds[i] : spans.bounds[i + 1]].tolist()
            == expected.offsets
        )


@pytest.fixture(scope="module", params=[WORD_BPE, BYTE_BPE])
def encoders(request):
    tokenizer_json = encoder.read_tokenizer_file(resolve_tokenizer_path(request.param))
    return encoder.Encoder(tokenizer_json), Tokenizer.from_buffer(tokenizer_json)


@settings(max_examples=300, deadline=None, database=None)
@given(TEXTS)
def test_matches_tokenizer_on_arbitrary_text(encoders, texts):
    assert encoders[0].by_units
    assert_same_tokens(*encoders, texts)


def test_cache_eviction_does_not_change_tokens(encoders, sample_rows):
    with patch.object(encoder, "MEMORY_BYTES", 10_000):
        for start in range(0, 60, 20):
            assert_same_tokens(
                *encoders, [text for _, text in sample_rows[start : start + 20]]
            )


def test_full_cache_retains_hot_words_first_seen_late():
    fast_encoder = encoder.Encoder(
        encoder.read_tokenizer_file(resolve_tokenizer_path(BYTE_BPE))
    )
    # Each text adds new synthetic words, and all texts but the first two end with the same word.
    texts = [
        "".join(f" w{i}x{j}" for j in range(100)) + " late" * (i > 1) for i in range(30)
    ]
    with (
        patch.object(encoder, "MEMORY_BYTES", 20_000),
        patch.object(
            fast_encoder, "_encoded", wraps=fast_encoder._encoded
        ) as encode_spy,
    ):
        for text in texts:
            fast_encoder.ids(pa.array([text]))
    cache_misses = [
        value
        for call in encode_spy.call_args_list
        for value in call.args[0].to_pylist()
    ]
    assert b"".join(cache_misses).count(b" late") == 1
    assert len(cache_misses) == len(texts)


def test_context_dependent_tokenizer_falls_back_to_whole_texts():
    config = json.loads(encoder.read_tokenizer_file(resolve_tokenizer_path(BYTE_BPE)))
    config["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer_json = json.dumps(config).encode()
    fast_encoder = encoder.Encoder(tokenizer_json)
    assert not fast_encoder.by_units
    assert_same_tokens(
        fast_encoder, Tokenizer.from_buffer(tokenizer_json), ["Hello, world.", ""]
    )
