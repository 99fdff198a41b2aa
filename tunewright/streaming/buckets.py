"""Hash-partitioned datasets that let a micro-batch read only the buckets it needs."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tunewright.operators.changes import create_empty_df
from tunewright.operators.joins import lookup_join, broadcast_if_small
from tunewright.sources.outputs import Output

BUCKET_COLUMN = "bucket"
BUCKET_COUNT_FILE = "_buckets"


class BucketPartitioner:
    """Partitions rows into buckets by the hash of the ``by`` columns.

    An output directory's bucket count is set to the shuffle partition count of its first stream
    and never changes afterwards, as with Spark's own streaming state.
    """

    def __init__(self, output: Output, by: Sequence[str]):
        if not output.folder.exists(BUCKET_COUNT_FILE):
            output.publish_text(
                BUCKET_COUNT_FILE, output.spark.conf.get("spark.sql.shuffle.partitions")
            )
        self._out = output
        self._bucket = pmod(
            xxhash64(*by), lit(int(output.folder.read_text(BUCKET_COUNT_FILE)))
        )

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Write rows to a new dataset partitioned by bucket and return the stored rows."""
        bucketed_df = rows.withColumn(BUCKET_COLUMN, self._bucket).hint(
            "rebalance", BUCKET_COLUMN
        )
        return self._out.write(name, bucketed_df, [BUCKET_COLUMN]).drop(BUCKET_COLUMN)

    def read(
        self, names: Sequence[str], schema: StructType, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read bucketed datasets, optionally semi-joined to ``keys`` on all of its columns.

        ``keys`` must include the bucketing columns. Other buckets are pruned before file listing,
        and if ``keys`` is small enough to broadcast, unmatched rows are dropped without a shuffle.
        """
        if keys is None:
            return self._read(names, "*", schema)
        keys = broadcast_if_small(keys.distinct())
        rows = self.read_around(names, schema, keys)
        return lookup_join(rows, keys, keys.columns, "left_semi").select(*schema.names)

    def read_around(
        self, names: Sequence[str], schema: StructType, keys: DataFrame
    ) -> DataFrame:
        """Read all rows in the buckets that ``keys`` hash to."""
        bucket_ids = keys.agg(collect_set(self._bucket)).first()[0]
        return self._read(names, _glob_alternation(map(str, bucket_ids)), schema)

    def _read(
        self, names: Sequence[str], bucket_glob: str, schema: StructType
    ) -> DataFrame:
        pattern = f"{_glob_alternation(names)}/{BUCKET_COLUMN}={bucket_glob}"
        if self._out.folder.has_match(pattern):
            return self._out.read([pattern], schema)
        return create_empty_df(self._out.spark, schema)


class LookupTable:
    """Static lookup data, written to buckets once when a stream is set up."""

    def __init__(self, output: Output, name: str, rows: DataFrame, key: Sequence[str]):
        self._buckets = BucketPartitioner(output, key)
        self._name = output.next_version(f"lookups/{name}")
        self._key, self._schema = key, self._buckets.write(self._name, rows).schema

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the stored rows whose key appears in ``rows``."""
        return self._buckets.read([self._name], self._schema, rows.select(*self._key))


def _glob_alternation(choices: Iterable[str]) -> str:
    return "{" + ",".join(choices) + "}"
