"""A smoothed word-level unigram model, used as the baseline for other scores."""

import math

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, log10, zeroifnull

from tunewright.llm.scoring import count_keys
from tunewright.llm.scratch import stored


class UnigramModel:
    """Unigram language model with additive smoothing.

    A token's probability is ``(count + s) / (tokens + s * (distinct tokens + 1))``, where ``s`` is
    ``smoothing``. A text's tokens are its words plus one end-of-text token. All rows of ``docs``
    are counted, including duplicates.
    """

    def __init__(self, docs: DataFrame, smoothing: float = 0.1):
        counts_df = stored(count_keys(docs, self.keys_of, "binary"))
        self.tokens, vocab_size = counts_df.agg(
            zeroifnull(F.sum("count")), count("*")
        ).first()
        smoothed_total = self.tokens + smoothing * (vocab_size + 1)
        self.table = counts_df.withColumn(
            "log_prob", log10((col("count") + smoothing) / smoothed_total)
        )
        self._floor = math.log10(smoothing / smoothed_total)

    @staticmethod
    def keys_of(texts: list[bytes]) -> pa.ListArray:
        """Split each text into tokens, using an empty string as the end-of-text token."""
        return pc.split_pattern(
            pa.array([text and text + b" " for text in texts]), b" "
        )

    def unseen(self, keys_df: DataFrame) -> DataFrame:
        """Assign the same log probability to every out-of-vocabulary word."""
        return keys_df.withColumn("log_prob", lit(self._floor))
