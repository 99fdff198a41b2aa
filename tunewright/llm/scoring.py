"""Distributed counting and scoring for language models too large to fit on a single machine.

A model splits a text into keys, and the text's log probability is the sum over those keys. The most
frequent keys (the head) are broadcast, up to a fixed size in bytes, and summed map-side. This covers
most of each text and all hot keys. The remaining keys (the tail) are joined to the full table.
"""

from collections.abc import Callable, Mapping
from functools import partial
from itertools import accumulate
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    struct,
    zeroifnull,
)

from tunewright.llm.batches import Columns, map_slices
from tunewright.llm.corpus import doc_id, text_bytes
from tunewright.llm.ragged import find_indices
from tunewright.llm.scratch import Scratch, stored
from tunewright.operators.joins import lookup_join

HEAD_BYTES = 24 * 2**20
_SLICE_BYTES = 5 * 2**20

KeyExtractor = Callable[[list[bytes]], pa.ListArray]


class CountModel(Protocol):
    """A count-based language model whose ``table`` has columns ``key``, ``count`` and ``log_prob``.

    ``keys_of`` returns one or more keys per text. It receives texts as words joined by single spaces.
    """

    keys_of: KeyExtractor
    table: DataFrame

    def unseen(self, keys: DataFrame) -> DataFrame:
        """Return ``key`` and ``log_prob`` for distinct keys that are missing from the table."""


def count_keys(
    docs: DataFrame, key_extractor: KeyExtractor, key_type: str
) -> DataFrame:
    """Return each ``key`` with its total ``count``, pre-aggregating each batch before the shuffle."""

    def count_batch(batch: pa.RecordBatch) -> Columns:
        counts = pc.value_counts(key_extractor(_normalize_texts(batch)).flatten())
        return {"key": counts.field("values"), "count": counts.field("counts")}

    schema = f"key {key_type}, count long"
    partial_counts = map_slices(
        docs.select(text_bytes()), count_batch, schema, _SLICE_BYTES
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def score_texts(
    docs: DataFrame, head_bytes: int = HEAD_BYTES, **models: CountModel
) -> DataFrame:
    """Score the texts in a single pass, returning ``doc_id`` and one struct column per named model.

    Each struct holds the text's base-10 ``log_prob``, its number of keys (``n_keys``), and how many
    of them the model has seen (``n_known``). ``head_bytes`` limits each model's broadcast size and
    does not affect the results.

    Texts are split into words with A-Z lower-cased. Null or blank texts are scored on the
    end-of-text marker alone. Duplicate rows and null ids are scored normally, other columns are
    ignored, and empty input produces empty output.
    """
    spark = docs.sparkSession
    heads = spark.sparkContext.broadcast(
        {n: _select_head_keys(m.table, head_bytes) for n, m in models.items()}
    )
    score_batch = partial(
        _score_head_batch,
        {name: model.keys_of for name, model in models.items()},
        heads,
    )
    schema = "doc_id long, " + ", ".join(
        f"{name} struct<total:double,n_keys:long,rest:array<{dict(model.table.dtypes)['key']}>>"
        for name, model in models.items()
    )
    with Scratch(spark) as scratch:
        head_scores = map_slices(
            docs.select(doc_id(), text_bytes()), score_batch, schema, _SLICE_BYTES
        )
        indexed_scores = scratch.store(
            head_scores.withColumn("row", monotonically_increasing_id())
        )
        heads.destroy()
        scores = indexed_scores.withColumns(
            {name: col(name).dropFields("rest") for name in models}
        )
        for name, model in models.items():
            tail_keys = indexed_scores.select(
                "row", explode(col(name).rest).alias("key")
            )
            score = struct(
                (col(name).total + zeroifnull("rest")).alias("log_prob"),
                col(name).n_keys.alias("n_keys"),
                (col(name).n_keys - zeroifnull("n_unseen")).alias("n_known"),
            )
            joined = scores.join(
                _sum_tail_log_probs(tail_keys, model, scratch), "row", "left"
            )
            scores = joined.withColumn(name, score).drop("rest", "n_unseen")
        return stored(scores.drop("row"))


def _normalize_texts(docs: pa.RecordBatch) -> list[bytes]:
    return [b" ".join(text.lower().split()) for text in docs["text"].tolist()]


def _select_head_keys(table: DataFrame, max_bytes: int) -> pa.Table:
    """Collect the most frequent keys that fit in ``max_bytes``, using a histogram of log counts."""
    bucket = floor(8 * log2("count"))
    entry_size = lit(16) + (
        octet_length("key") if dict(table.dtypes)["key"] == "binary" else 0
    )
    bucket_sizes = dict(
        sorted(table.groupBy(bucket).agg(F.sum(entry_size)).collect(), reverse=True)
    )
    head_buckets = [
        b
        for b, total in zip(bucket_sizes, accumulate(bucket_sizes.values()))
        if total <= max_bytes
    ]
    head = table.filter(bucket >= head_buckets[-1] if head_buckets else lit(False))
    return head.select("key", "log_prob").toArrow().combine_chunks()


def _score_head_batch(
    cutters: Mapping[str, KeyExtractor], heads: Broadcast, docs: pa.RecordBatch
) -> Columns:
    texts = _normalize_texts(docs)
    sums = {
        name: _sum_head_log_probs(extractor(texts), heads.value[name])
        for name, extractor in cutters.items()
    }
    return {"doc_id": docs["doc_id"], **sums}


def _sum_head_log_probs(keys: pa.ListArray, head: pa.Table) -> pa.StructArray:
    """Return each text's head log probability (``total``), key count and tail keys (``rest``)."""
    encoded_keys = keys.flatten().dictionary_encode()
    offsets = keys.offsets.to_numpy()
    head_indices = find_indices(head["key"], encoded_keys.dictionary)
    log_probs = np.zeros(len(head_indices))
    codes = encoded_keys.indices.to_numpy()
    log_probs[head_indices >= 0] = head["log_prob"].take(
        head_indices[head_indices >= 0]
    )
    tail_positions = np.flatnonzero((head_indices < 0)[codes])
    tail_keys = pa.ListArray.from_arrays(
        np.searchsorted(tail_positions, offsets), keys.flatten().take(tail_positions)
    )
    fields = [
        np.add.reduceat(log_probs[codes], offsets[:-1]),
        np.diff(offsets),
        tail_keys,
    ]
    return pa.StructArray.from_arrays(fields, ["total", "n_keys", "rest"])


def _sum_tail_log_probs(
    tail_keys: DataFrame, model: CountModel, scratch: Scratch
) -> DataFrame:
    """Sum the log probabilities of each ``row``'s tail keys and count how many are unseen."""
    distinct_keys = tail_keys.select("key").distinct()
    joined = scratch.store(
        distinct_keys.join(model.table.select("key", "log_prob"), "key", "left")
    )
    is_missing = col("log_prob").isNull()
    unseen = model.unseen(joined.filter(is_missing).select("key")).withColumn(
        "unseen", lit(True)
    )
    log_probs = (
        joined.filter(~is_missing).withColumn("unseen", lit(False)).unionByName(unseen)
    )
    return (
        lookup_join(tail_keys, log_probs, ["key"])
        .groupBy("row")
        .agg(F.sum("log_prob").alias("rest"), count_if("unseen").alias("n_unseen"))
    )
