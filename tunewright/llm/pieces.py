"""Array representation of a SentencePiece vocabulary, used for lattice building and decoding."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tunewright.llm.ragged import Ragged

SPACE_MARKER = "▁"


class PieceVocabulary:
    """Vocabulary of a unigram or BPE model, with the space marker replaced by a literal space.

    Unigram models provide their own ``log_probs``. BPE models only rank their pieces, so their
    probabilities are derived from Zipf's law. Text that matches no piece falls back to byte pieces,
    or to the unknown piece if the model has no byte pieces.
    """

    def __init__(self, model_proto: bytes):
        self._model = processor = SentencePieceProcessor(model_proto=model_proto)
        ids = range(processor.get_piece_size())
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        normal_ids = [i for i in ids if not any(check(i) for check in special_checks)]
        piece_bytes = [self._spelling(i) for i in ids]
        self._spellings = pa.array(piece_bytes, pa.large_binary())
        self.dtype = np.dtype("<u2" if len(ids) <= 2**16 else "<u4")
        self.widths = np.array(list(map(len, piece_bytes)), np.int16)
        self._build_trie({piece_bytes[i]: i for i in normal_ids})

        scores = np.array([processor.get_score(i) for i in normal_ids])
        if np.all(scores == np.round(scores)):
            zipf_weights = 1 / np.arange(1, len(normal_ids) + 1)
            scores = np.log(zipf_weights / zipf_weights.sum())
        self.log_probs = np.full(len(ids), scores.min())
        self.log_probs[normal_ids] = scores

        self.fallback_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        char_widths = 1 + np.searchsorted([0xC0, 0xE0, 0xF0], np.arange(256), "right")
        self.fallback_widths = np.where(
            self.fallback_ids == processor.unk_id(), char_widths, 1
        )

    def normalized(self, texts: pa.Array) -> Ragged:
        """Apply the model's normalization and return the bytes to segment for each text."""
        normalized_texts = [
            self._model.normalize(text).replace(SPACE_MARKER, " ")
            for text in texts.tolist()
        ]
        return Ragged.from_binary(pa.array(normalized_texts, pa.large_string()))

    def breaks(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes that start a character at a boundary no piece can span."""
        is_boundary = np.ones(len(data), bool)
        is_boundary[1:] = ~self._joined.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        return is_boundary

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each row of ids to bytes, stripping the leading space if the model adds one."""
        piece_bytes = Ragged.from_binary(self._spellings.take(ids.values))
        texts = Ragged(piece_bytes.values, piece_bytes.bounds[ids.bounds]).binary()
        if not self._model.normalize("a").startswith(SPACE_MARKER):
            return texts
        trimmed = pc.binary_replace_slice(texts, 0, 1, b"")
        return pc.if_else(pc.starts_with(texts, " "), trimmed, texts)

    def _spelling(self, piece_id: int) -> bytes:
        piece = self._model.id_to_piece(piece_id)
        if self._model.is_byte(piece_id):
            return bytes.fromhex(piece[3:5])
        if self._model.is_control(piece_id) or self._model.is_unknown(piece_id):
            return self._model.decode([piece_id]).encode()
        return piece.replace(SPACE_MARKER, " ").encode()

    def _build_trie(self, piece_to_id: dict[bytes, int]) -> None:
        """Build the transition table ``trie[256 * state + byte]``. State 0 is the root and also means no match."""
        prefixes = sorted(
            {piece[:end] for piece in piece_to_id for end in range(len(piece) + 1)}
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        self.piece_at = np.array(
            [piece_to_id.get(prefix, -1) for prefix in prefixes], np.int32
        )
        self.trie = np.zeros(256 * len(prefixes), np.min_scalar_type(len(prefixes)))
        self._joined = np.arange(2**16) & 0xC0 == 0x80
        for prefix in prefixes[1:]:
            self.trie[256 * states[prefix[:-1]] + prefix[-1]] = states[prefix]
            if len(prefix) > 1:
                self._joined[int.from_bytes(prefix[-2:])] = True
