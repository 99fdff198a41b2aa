"""Sample multiple distinct SentencePiece segmentations per document, and decode them.

Training on varied segmentations makes a model robust to tokenization. Sampling without replacement
avoids duplicate samples, and the inclusion probabilities allow unbiased estimates.
"""

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from tunewright.llm.batches import (
    Columns,
    map_partitions,
    resident,
    with_computed_columns,
)
from tunewright.llm.corpus import doc_id, sanitized_text
from tunewright.llm.encoder import read_tokenizer_file
from tunewright.llm.lattice import Lattice
from tunewright.llm.pieces import PieceVocabulary
from tunewright.llm.ragged import Ragged

SAMPLE_SCHEMA = (
    "doc_id long, sample int, n_tokens long, log_prob double, log_inclusion double, "
    "round_trips boolean, ids binary"
)
# Keep batches small: a lattice uses about 100 times the memory of its text.
_SLICE_BYTES = 3 * 2**19


def sample_segmentations(
    docs: DataFrame,
    model_file: str | Path,
    samples: int = 4,
    alpha: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Draw ``samples`` distinct segmentations of each full text, or all of them if fewer exist.

    A segmentation's probability is proportional to the product of its piece probabilities raised to
    the power ``alpha``. Each output row has ``doc_id``, the ``sample`` index in draw order,
    ``n_tokens``, the segmentation's ``log_prob`` (natural log), and its log inclusion probability
    ``log_inclusion``. Weighting by ``exp(log_prob - log_inclusion)`` estimates a mean over all
    segmentations. ``ids`` are little-endian uint16, or uint32 for larger vocabularies.
    ``round_trips`` is true if they decode to exactly the original text, which holds unless the
    model's normalization changes the text or a character is out of vocabulary.

    Sampling is deterministic given the id, the text and ``seed``, so duplicate rows and retried
    tasks produce the same samples. A null id is treated like any other key. A null or empty text
    yields one empty sample. Segmentations with equal probability are equally likely to be drawn.
    Other columns are ignored.
    """
    if samples < 1 or alpha < 0:
        raise ValueError("Need samples >= 1 and alpha >= 0")
    seeded_docs = docs.select(
        doc_id(), sanitized_text(), xxhash64(doc_id(), lit(seed)).alias("seed")
    )
    sample_fn = partial(
        _sample_partition, read_tokenizer_file(model_file), samples, alpha
    )
    return map_partitions(seeded_docs, sample_fn, SAMPLE_SCHEMA, _SLICE_BYTES)


def decode_segmentations(df: DataFrame, model_file: str | Path) -> DataFrame:
    """Add a ``text`` column decoded from ``ids``. Null ids decode to a null text."""
    decode_fn = partial(_decode_ids, read_tokenizer_file(model_file))
    return with_computed_columns(df, decode_fn, "text string", "ids")


def _sample_partition(
    model: bytes, count: int, alpha: float, parts: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    vocab = resident(PieceVocabulary, model)
    for batch in parts:
        texts = batch["text"]
        seeds = batch["seed"].to_numpy()
        samples = list(
            Lattice(vocab, vocab.normalized(texts), alpha).samples(seeds, count)
        )
        thresholds = np.empty(len(seeds))
        for sample in samples:
            thresholds[sample.texts] = sample.next_key
        for sample_index, sample in enumerate(samples):
            original_texts = texts.take(sample.texts).cast(pa.large_binary())
            yield {
                "doc_id": batch["doc_id"].take(sample.texts),
                "sample": np.full(len(sample.texts), sample_index),
                "n_tokens": sample.ids.lengths,
                "log_prob": sample.log_prob,
                "log_inclusion": _log_inclusion_prob(
                    sample.log_prob - thresholds[sample.texts]
                ),
                "round_trips": pc.equal(vocab.decode(sample.ids), original_texts),
                "ids": sample.ids.binary(),
            }


def _log_inclusion_prob(margins: np.ndarray) -> np.ndarray:
    """Return the log probability that Gumbel noise exceeds ``-margin``, avoiding underflow."""
    exact = np.log(-np.expm1(-np.exp(np.clip(margins, -30, 30))))
    return np.where(margins < -30, margins, exact)


def _decode_ids(model: bytes, ids: bytes | None) -> tuple[str | None]:
    if ids is None:
        return (None,)
    vocab = resident(PieceVocabulary, model)
    text = vocab.decode(Ragged.from_binary(pa.array([ids]), vocab.dtype))[0].as_py()
    return (text.decode(errors="replace"),)
