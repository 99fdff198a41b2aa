"""Corpus table readers and shared helpers for document text, labels and keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from tunewright.session import configure_session

# Words are delimited by ASCII whitespace, consistent with ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DOCUMENT_KEY_TYPE = "struct<doc_id:long,text_hash:long>"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table ``documents.parquet`` of a corpus folder."""
    return configure_session(spark).read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """``doc_id`` and ``label``, which is the column ``name`` of ``labels.parquet``."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return labels.select("doc_id", col(label_col).alias("label"))


def doc_id() -> Column:
    """Return the document id cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def sanitized_text() -> Column:
    """Return the document text as valid UTF-8, with null replaced by an empty string."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def text_bytes() -> Column:
    """Return ``sanitized_text`` cast to binary."""
    return sanitized_text().cast("binary").alias("text")


def document_key() -> Column:
    """Return a key that distinguishes documents even when ids are null or duplicated.

    The key is a struct of the id and a text hash, so it sorts by id, nulls first.
    """
    return struct(doc_id(), xxhash64(sanitized_text()).alias("text_hash")).alias("doc")


def wrap_with_document_key(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select the ``doc`` key and ``extra_cols``, nesting the input in ``row`` to avoid name clashes."""
    return docs.select(document_key(), *extra_cols, struct("*").alias("row"))


def in_fold(num_folds: int, fold: int) -> Column:
    """Check if the CRC-32 of the decimal id modulo ``num_folds`` is ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def get_consistent_labels(labels: DataFrame) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, dropping nulls and ids with conflicting labels."""
    label = col("label").cast("int")
    return (
        labels.filter(col("doc_id").isNotNull() & label.isin(0, 1))
        .groupBy(doc_id())
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .filter(col("label") == col("highest"))
        .drop("highest")
    )
