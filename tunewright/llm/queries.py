"""Jobs that run the operators with production parameters, given a session and a corpus directory."""

import math
import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, lit, lower, lpad

from tunewright.llm.corpus import in_fold, read_documents, read_labels
from tunewright.llm.fingerprints import with_fingerprints
from tunewright.llm.packing import pack_documents
from tunewright.llm.passages import remove_repeated_passages
from tunewright.llm.ppm import PpmModel, count_contexts
from tunewright.llm.quality import QualityScreen
from tunewright.llm.scoring import score_texts
from tunewright.llm.segmentation import sample_segmentations
from tunewright.llm.simhash import near_duplicate_groups
from tunewright.llm.token_counts import (
    SENTENCE_END_PATTERN,
    count_section_tokens,
    split_into_sections,
)
from tunewright.llm.token_matrices import MatrixLayout, write_token_matrices
from tunewright.llm.toxicity import THRESHOLD, ToxicityModel, fit_toxicity
from tunewright.llm.unigram import UnigramModel

# Tokenizer files and their end-of-document token ids.
WORD_BPE, WORD_BPE_END = "word_bpe_49k.json", 1
BYTE_BPE = "byte_bpe_50k.json"
BYTE_BPE_END = 50256
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
# The fold held out from each model's training data, as arguments to ``in_fold``.
TOXICITY_HOLDOUT = (4, 2)
LANGUAGE_HOLDOUT = (10, 0)


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the lowest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and checksum."""
    tokenizer_path = resolve_tokenizer_path(WORD_BPE, tokenizer_dir)
    pieces = pack_documents(
        read_documents(spark, data_dir), tokenizer_path, WORD_BPE_END
    )
    return pieces.withColumn("ids_crc32", crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the quality rules, calibrated per language on the labels."""
    quality_filter = QualityScreen(
        read_documents(spark, data_dir), read_labels(spark, data_dir, "quality")
    )
    return quality_filter.verdicts().select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def sentence_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count how many of a document's tokens belong to each of its sentences."""
    return count_section_tokens(
        read_documents(spark, data_dir),
        split_into_sections(SENTENCE_END_PATTERN, "sentence"),
        resolve_tokenizer_path(BYTE_BPE, tokenizer_dir),
    )


def token_matrices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as rows of 2048 token ids, and return the rows as written."""
    return write_token_matrices(
        read_documents(spark, data_dir),
        resolve_tokenizer_path(BYTE_BPE, tokenizer_dir),
        MatrixLayout(end_id=BYTE_BPE_END, pad_id=BYTE_BPE_END),
        out_dir,
    )


def sampled_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample four distinct SentencePiece segmentations per document, with a round-trip check."""
    model_path = resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    return sample_segmentations(read_documents(spark, data_dir), model_path)


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    return remove_repeated_passages(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def chunk_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's set of chunk digests, used to compute ``containment``."""
    fingerprinted_docs = with_fingerprints(
        read_documents(spark, data_dir), {"fingerprint": "text"}
    )
    return fingerprinted_docs.select("doc_id", "fingerprint")


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on ``docs`` with the labels in ``data_dir``, excluding the holdout."""
    labels = read_labels(docs.sparkSession, data_dir, "toxic")
    return fit_toxicity(docs, labels.filter(~in_fold(*TOXICITY_HOLDOUT)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it was held out from training."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    scored = train_toxicity_model(docs, data_dir).score(docs)
    return scored.select(
        "doc_id",
        in_fold(*TOXICITY_HOLDOUT).alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's log10 probability under PPM and word unigram models trained on a 90% split."""
    docs = read_documents(spark, data_dir)
    train_docs = docs.filter(~in_fold(*LANGUAGE_HOLDOUT))
    unigram_model = UnigramModel(train_docs)
    return score_texts(
        docs, words=unigram_model, ppm=PpmModel(count_contexts(train_docs))
    ).select(
        "doc_id",
        in_fold(*LANGUAGE_HOLDOUT).alias("held_out"),
        col("words.n_keys").alias("n_tokens"),
        "words.n_known",
        lit(unigram_model.tokens).cast("long").alias("train_tokens"),
        col("words.log_prob").alias("base_score"),
        col("ppm.log_prob").alias("score"),
        (-col("ppm.log_prob") / math.log10(2) / col("ppm.n_keys")).alias(
            "bits_per_byte"
        ),
    )
