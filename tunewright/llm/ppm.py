"""Byte-level prediction by partial matching (PPM) language model, backed by Spark tables.

Each byte is predicted from the longest context in which it occurred during training. Every longer
context contributes an escape probability, estimated with method D: half a count per distinct byte
seen in that context. Those bytes are then excluded from the shorter contexts. Below the empty
context, the distribution is uniform over the remaining bytes. As in adaptive PPM, a shorter context
counts a byte only when the next longer context escaped on it (update exclusion).

The context trie is stored as a table. A node's key is a 1 bit followed by the bytes on its path, so
its parent is ``key >> 8``, and its suffix link drops the oldest byte.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    collect_list,
    count,
    explode,
    lit,
    log10,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
)

from tunewright.llm.ragged import lengths_to_offsets
from tunewright.llm.scoring import count_keys
from tunewright.llm.scratch import stored
from tunewright.operators.joins import lookup_join

DEFAULT_ORDER = 5
ALPHABET_SIZE = 256
# Normalization collapses whitespace to single spaces, so a newline can mark a text's start and end.
BOUNDARY_BYTE = b"\n"


def count_contexts(docs: DataFrame, order: int = DEFAULT_ORDER) -> DataFrame:
    """Count how often each byte follows each context of ``order`` bytes across ``docs``.

    The result fully defines the pretrained model. It can be persisted, and multiple count tables
    can be merged by summing per key.
    """
    if not 1 <= order <= 6:
        raise ValueError(
            "order must be from 1 to 6, so that a trie node fits in a long"
        )
    return count_keys(docs, partial(_compute_leaf_keys, order), "long")


class PpmModel:
    """PPM model for ``score_texts``, built from ``count_contexts`` output with the same ``order``.

    A text's code length in bits is its ``log_prob`` divided by ``-log10(2)``. If the count table is
    empty, every byte costs eight bits.
    """

    def __init__(self, counts: DataFrame, order: int = DEFAULT_ORDER):
        self._order = order
        self.keys_of = partial(_compute_leaf_keys, order)
        leaves = stored(counts.select("key", "count")).withColumn(
            "depth", lit(order + 1)
        )
        self._inner = stored(self._inner_nodes(leaves))
        self._contexts = stored(self._context_sums(leaves.unionByName(self._inner)))
        probability = (col("count") - 0.5) / col("total")
        self.table = stored(
            lookup_join(
                leaves.withColumn("context", _parent_key()), self._contexts, ["context"]
            ).select("key", "count", log10(probability).alias("log_prob"))
        )

    def unseen(self, keys: DataFrame) -> DataFrame:
        """Return log probabilities, including escapes, for bytes unseen in their full context."""
        steps = self._suffixes(keys.withColumn("leaf", col("key")), 1, self._order + 1)
        steps = lookup_join(
            steps.withColumn("context", _parent_key()),
            self._contexts,
            ["context"],
            "left",
        )
        steps = lookup_join(steps, self._inner.drop("depth"), ["key"], "left").fillna(0)
        step = struct("depth", "count", "total", "distinct", "shorter_total")
        return (
            steps.groupBy(col("leaf").alias("key"))
            .agg(sort_array(collect_list(step), asc=False).alias("steps"))
            .select(
                "key", log10(_probability_with_escapes(col("steps"))).alias("log_prob")
            )
        )

    def _inner_nodes(self, leaves: DataFrame) -> DataFrame:
        """Build the internal trie nodes. A node's count is its number of incoming suffix links."""
        suffixes = self._suffixes(leaves.select("key"), 1, self._order).distinct()
        nodes = leaves.select("key", "depth").union(suffixes.filter(col("depth") > 1))
        suffix_depth = col("depth") - 1
        return nodes.groupBy(
            _suffix_key(suffix_depth).alias("key"), suffix_depth.alias("depth")
        ).count()

    def _context_sums(self, nodes: DataFrame) -> DataFrame:
        """Aggregate each context's ``total`` count, its number of ``distinct`` bytes, and the count
        of those bytes in the next shorter context, where they are excluded after an escape.
        """
        linked_nodes = nodes.withColumn("link", _suffix_key(col("depth") - 1))
        suffix_counts = self._inner.selectExpr("key AS link", "count AS shorter_count")
        return (
            lookup_join(linked_nodes, suffix_counts, ["link"], "left")
            .groupBy(_parent_key().alias("context"))
            .agg(
                F.sum("count").alias("total"),
                count("*").alias("distinct"),
                F.sum("shorter_count").alias("shorter_total"),
            )
        )

    @staticmethod
    def _suffixes(nodes: DataFrame, min_depth: int, max_depth: int) -> DataFrame:
        depths = explode(sequence(lit(min_depth), lit(max_depth)))
        return nodes.withColumn("depth", depths).withColumn(
            "key", _suffix_key(col("depth"))
        )


def _compute_leaf_keys(order: int, texts: list[bytes]) -> pa.ListArray:
    """Return the leaf key (context followed by byte) for each text's bytes and its end marker."""
    padded = (BOUNDARY_BYTE * 7 + text + BOUNDARY_BYTE for text in texts)
    windows = [np.ndarray(len(data) - 7, ">i8", data, strides=(1,)) for data in padded]
    keys = np.concatenate(windows, dtype=np.int64)
    sentinel_bit = ALPHABET_SIZE ** (order + 1)
    keys &= sentinel_bit - 1
    keys |= sentinel_bit
    return pa.ListArray.from_arrays(lengths_to_offsets(list(map(len, windows))), keys)


def _parent_key() -> Column:
    return shiftright("key", 8)


def _suffix_key(depth: Column) -> Column:
    """Return the key of the node for the last ``depth`` bytes of the ``key`` column."""
    sentinel_bit = call_function("shiftleft", lit(1).cast("long"), 8 * depth)
    return col("key").bitwiseAND(sentinel_bit - 1).bitwiseOR(sentinel_bit)


def _probability_with_escapes(steps: Column) -> Column:
    """Compute a byte's probability by backing off to the longest context that contains it."""

    def make_state(*values: Column) -> Column:
        names = ("chance", "found", "n_excluded", "excluded")
        return struct(*[value.alias(name) for value, name in zip(values, names)])

    def back_off(acc: Column, step: Column) -> Column:
        total = step["total"] - acc.excluded
        n_candidates = step["distinct"] - acc.n_excluded
        factor = (
            when(acc.found | (n_candidates == 0), 1.0)
            .when(step["count"] > 0, (step["count"] - 0.5) / total)
            .otherwise(n_candidates / (2 * total))
        )
        found = acc.found | (step["count"] > 0)
        return make_state(
            acc.chance * factor, found, step["distinct"], step["shorter_total"]
        )

    def finalize(acc: Column) -> Column:
        return when(acc.found, acc.chance).otherwise(
            acc.chance / (ALPHABET_SIZE - acc.n_excluded)
        )

    zero = lit(0).cast("long")
    return aggregate(
        steps, make_state(lit(1.0), lit(False), zero, zero), back_off, finalize
    )
