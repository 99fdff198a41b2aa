"""Encode texts into token ids and character spans using a ``tokenizers`` vocabulary.

Subword tokenizers never merge across certain boundaries, such as the start of a word. Texts are
split into units at those boundaries and each worker caches the tokens per unit, which gives the
same ids as a plain ``encode`` several times faster. If a probe string shows that splitting changes
a tokenizer's output, the encoder falls back to encoding whole texts.
"""

import os
import string
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from tunewright.llm.ragged import Ragged, Units, lengths_to_offsets, ranges
from tunewright.llm.unit_memory import UnitCache

ID = np.dtype("<u4")
SPAN = np.dtype([("start", "<i4"), ("end", "<i4")])
MEMORY_BYTES = 80 * 2**20
_UNITS_PER_CALL, _UNITS_PER_LINE = 4096, 128
_PROBE = "It's 12,5 km.  He said: no...\n\n Élan, e.g.x\t  á ΟΔΟΣ. 東京!? <|x|> end; "


def _make_byte_mask(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


_LETTER = _make_byte_mask(string.ascii_letters.encode())
_PUNCTUATION = _make_byte_mask(b".,!?;:")
# Visible ASCII, plus UTF-8 lead bytes that never start a whitespace character.
_SURELY_VISIBLE = _make_byte_mask(
    bytes([*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)])
)


def _is_word_leading_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces that are followed by a visible character."""
    mask = np.zeros(len(data), bool)
    mask[:-1] = (data[:-1] == ord(" ")) & _SURELY_VISIBLE.take(data[1:])
    return mask


def _get_token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return byte lengths by token id, or None unless the tokenizer is byte-level with no normalizer."""
    is_byte_level = isinstance(tokenizer.pre_tokenizer, pre_tokenizers.ByteLevel)
    if tokenizer.normalizer is not None or not is_byte_level:
        return None
    vocabulary = tokenizer.get_vocab()
    byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
    byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        byte_lengths[token_id] = len(token.content.encode())
    return byte_lengths


def read_tokenizer_file(path: str | Path) -> bytes:
    """Read a tokenizer file. Its bytes are shipped with tasks, so executors need no local copy."""
    return Path(path).read_bytes()


class Encoder:
    """Encodes batches of texts without special tokens, truncation or padding."""

    def __init__(self, vocabulary: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = {ID: UnitCache(), SPAN: UnitCache()}
        self._widths = _get_token_byte_lengths(self._tokenizer)
        self.by_units = True
        probe = pa.array([_PROBE])
        expected = self._tokenizer.encode(_PROBE, add_special_tokens=False)
        self.by_units = (
            self.ids(probe).values.tolist() == expected.ids
            and self.spans(probe).values.tolist() == expected.offsets
        )

    def ids(self, texts: pa.Array, end_id: int | None = None) -> Ragged:
        """Return the token ids of each text, with ``end_id`` appended if given."""
        units = self._cut(Ragged.from_binary(texts))
        tokens = self._tokens(units, ID)
        bounds = tokens.bounds[units.text_bounds]
        if end_id is None:
            return Ragged(tokens.values, bounds)
        return Ragged(
            np.insert(tokens.values, bounds[1:], end_id),
            bounds + np.arange(len(bounds)),
        )

    def spans(self, texts: pa.Array) -> Ragged:
        """Return each token's ``start`` and ``end`` as code point offsets into its text."""
        data = Ragged.from_binary(texts)
        units = self._cut(data)
        tokens = self._tokens(units, SPAN)
        char_offsets = lengths_to_offsets(data.values & 0xC0 != 0x80)
        text_starts = np.repeat(
            char_offsets[data.bounds[:-1]], np.diff(units.text_bounds)
        )
        shifts = np.repeat(char_offsets[units.starts] - text_starts, tokens.lengths)
        spans = tokens.values.copy()
        spans["start"] += shifts
        spans["end"] += shifts
        return Ragged(spans, tokens.bounds[units.text_bounds])

    def _cut(self, texts: Ragged) -> Units:
        """Split texts before each word's leading space and between a letter and punctuation."""
        data = texts.values
        split_mask = np.zeros(len(texts.values), bool)
        if self.by_units:
            split_mask = _is_word_leading_space(data)
            split_mask[1:] |= _LETTER.take(data[:-1]) & _PUNCTUATION.take(data[1:])
        return Units.cut(texts, split_mask)

    def _tokens(self, units: Units, kind: np.dtype) -> Ragged:
        cache = self._known[kind]
        while cache.nbytes > MEMORY_BYTES:
            cache.forget_half()
        indices = cache.find(units.distinct)
        misses = units.distinct.filter(indices < 0)
        indices[indices < 0] = cache.count + np.arange(len(misses))
        for start in range(0, len(misses), _UNITS_PER_CALL):
            batch = misses.slice(start, _UNITS_PER_CALL)
            cache.add(
                batch, self._ids_of(batch) if kind == ID else self._encoded(batch, kind)
            )
        return Ragged.from_binary(cache.values(indices).take(units.codes), kind)

    def _ids_of(self, units: pa.Array) -> pa.Array:
        """Return the token ids of each unit.

        The tokenizer is much faster on lines than on single words, so units are concatenated at
        safe boundaries and the ids are split back using token byte lengths. Falls back to encoding
        each unit separately if token and unit boundaries do not line up.
        """
        if self._widths is None or not self.by_units:
            return self._encoded(units, ID)
        data = Ragged.from_binary(units)
        can_merge = _is_word_leading_space(data.values)[data.bounds[:-1]] & (
            data.lengths > 1
        )
        can_merge[::_UNITS_PER_LINE] = False
        lines = Ragged(data.values, data.bounds[np.append(~can_merge, True)]).binary()
        ids = Ragged.from_binary(self._encoded(lines, ID), ID).values
        token_offsets = lengths_to_offsets(self._widths[ids])
        bounds = np.searchsorted(token_offsets, data.bounds)
        if (
            token_offsets[-1] != data.bounds[-1]
            or (token_offsets[bounds] != data.bounds).any()
        ):
            return self._encoded(units, ID)
        return Ragged(ids, bounds).binary()

    def _encoded(self, units: pa.Array, kind: np.dtype) -> pa.Array:
        texts = units.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        if kind == ID:
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            tokens = [encoding.ids for encoding in encodings]
        else:
            encodings = self._tokenizer.encode_batch(texts, add_special_tokens=False)
            tokens = [encoding.offsets for encoding in encodings]
        values = np.fromiter(chain.from_iterable(tokens), kind)
        return Ragged(values, lengths_to_offsets(list(map(len, tokens)))).binary()


def split_into_pieces(
    tokens: Ragged, capacity: int
) -> tuple[Ragged, np.ndarray, np.ndarray]:
    """Split each row into pieces of at most ``capacity`` tokens.

    Returns the pieces, the row index of each piece and its start offset within that row.
    """
    counts = -(-tokens.lengths // capacity)
    row_indices = np.repeat(np.arange(len(counts)), counts)
    starts = ranges(0, counts) * capacity
    bounds = np.append(tokens.bounds[row_indices] + starts, len(tokens.values))
    return Ragged(tokens.values, bounds), row_indices, starts
