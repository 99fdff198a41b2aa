"""Shared streaming utilities: file sources, idempotent micro-batch writes and query lifecycle."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, rank
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from tunewright.operators.changes import create_empty_df, filter_new_rows
from tunewright.session import configure_session, materialize
from tunewright.sources.outputs import Output
from tunewright.sources.schemas import SCHEMAS
from tunewright.streaming.buckets import BucketPartitioner

FULL_SNAPSHOT_MARKER = "_whole"
COMPACTION_INTERVAL = 100
POLL_SECONDS = 5


def read_table_stream(
    spark: SparkSession, input_dir: str, table: str, **options: object
) -> DataFrame:
    """Stream Parquet files recursively from ``input_dir`` using the schema of ``table``.

    ``options`` are passed to Spark's file source; ``maxBytesPerTrigger`` limits the batch size. All
    rows of a worksheet must arrive in the same micro-batch.
    """
    reader = configure_session(spark).readStream.schema(SCHEMAS[table])
    return reader.options(recursiveFileLookup=True, **options).parquet(input_dir)


class AppendOnlyTable:
    """A table that stores each micro-batch in its own directory.

    Directories are named by batch ID, so writes are idempotent when Spark replays a batch after a
    restart. Reads apply ``merge`` to the rows of all batches; by default they are returned as is.
    Every ``rewrite_every`` batches, the table is compacted into a full snapshot and older
    directories are no longer read. Merging incrementally must therefore give the same result as
    merging all rows at once.

    If later batches look up rows in the table, set ``divided_by`` to bucket it by the lookup key.
    """

    def __init__(
        self,
        output: Output,
        name: str,
        schema: StructType,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
        rewrite_every: int = COMPACTION_INTERVAL,
        divided_by: Sequence[str] = (),
    ):
        self.out = output
        self.name = name
        self.schema = schema
        self.merge = merge
        self.rewrite_every = rewrite_every
        self._store = BucketPartitioner(output, divided_by) if divided_by else output

    def read(
        self, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state just before batch ID ``before``.

        With ``keys``, a bucketed table scans only their buckets and returns only the matching rows.
        """
        return self._merged(before, keys)

    def read_around(self, before: int, keys: DataFrame) -> DataFrame:
        """Read all rows in the buckets that ``keys`` hash to, for callers that do their own join."""
        return self._merged(before, keys, whole_buckets=True)

    def commit(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a micro-batch idempotently and return the stored rows."""
        batch_dir = self._folder(batch_id)
        if self.out.folder.exists(batch_dir):
            # Evaluate the replayed batch anyway, or Spark's state store will not advance.
            df.write.format("noop").mode("append").save()
            stored_df = self._store.read([batch_dir], df.schema)
        else:
            stored_df = self._store.write(batch_dir, df)
        if (batch_id + 1) % self.rewrite_every == 0 and not self.out.folder.exists(
            batch_dir + FULL_SNAPSHOT_MARKER
        ):
            self._store.write(
                batch_dir + FULL_SNAPSHOT_MARKER, self._merged(before=batch_id + 1)
            )
        return stored_df

    def commit_unseen(
        self, df: DataFrame, batch_id: int, key: Sequence[str]
    ) -> DataFrame:
        """Commit to a bucketed table, skipping rows whose ``key`` an earlier batch already wrote."""
        df = materialize(df)
        return self.commit(
            filter_new_rows(df, self.read(batch_id, df.select(*key)), key), batch_id
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self.name}/batch{batch_id:010d}"

    def _merged(
        self,
        before: int | None,
        keys: DataFrame | None = None,
        whole_buckets: bool = False,
    ) -> DataFrame:
        batch_dirs = [
            f"{self.name}/{child}" for child in self.out.folder.children(self.name)
        ]
        if before is not None:
            batch_dirs = [
                batch_dir
                for batch_dir in batch_dirs
                if batch_dir < self._folder(before)
            ]
        if not batch_dirs:
            return create_empty_df(self.out.spark, self.schema)
        start_index = max(
            (
                i
                for i, name in enumerate(batch_dirs)
                if name.endswith(FULL_SNAPSHOT_MARKER)
            ),
            default=0,
        )
        if keys is None:
            return self.merge(self._store.read(batch_dirs[start_index:], self.schema))
        read = self._store.read_around if whole_buckets else self._store.read
        return self.merge(read(batch_dirs[start_index:], self.schema, keys))


class UpsertTable(AppendOnlyTable):
    """A table in which a micro-batch's rows replace all earlier rows with the same ``key``."""

    def __init__(
        self,
        output: Output,
        name: str,
        schema: StructType,
        key: Sequence[str],
        rewrite_every: int = COMPACTION_INTERVAL,
        divided_by: Sequence[str] = (),
    ):
        versioned_schema = StructType([*schema, StructField("_batch", LongType())])
        super().__init__(
            output, name, versioned_schema, self._newest, rewrite_every, divided_by
        )
        self.key = key

    def read(
        self, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        return super().read(before, keys).drop("_batch")

    def commit(self, df: DataFrame, batch_id: int) -> DataFrame:
        versioned_df = df.withColumn("_batch", lit(batch_id).cast("long"))
        return super().commit(versioned_df, batch_id).drop("_batch")

    def _newest(self, history_df: DataFrame) -> DataFrame:
        recency_rank = rank().over(
            Window.partitionBy(*self.key).orderBy(desc("_batch"))
        )
        return (
            history_df.withColumn("_age", recency_rank)
            .filter(col("_age") == 1)
            .drop("_age")
        )


@dataclass(frozen=True)
class StreamingJob:
    """A set of streaming queries, ready to start, and the table they maintain.

    Checkpoints are stored in the output directory, so each run resumes where the last one ended.
    ``view`` hides internal state columns that are only needed by later batches.
    """

    table: AppendOnlyTable
    writers: Sequence[DataStreamWriter]
    view: Callable[[DataFrame], DataFrame] | None = None

    def current(self) -> DataFrame:
        """Return the result of all committed batches. Safe to call while the stream is running."""
        df = self.table.read()
        return self.view(df) if self.view else df

    def save_current(self, name: str) -> DataFrame:
        """Save the result as a new version of a plain dataset that needs no merge on read."""
        return self.table.out.save(name, self.current())

    def start(self, **trigger: object) -> list[StreamingQuery]:
        """Start the queries with a Spark trigger, such as ``processingTime="1 minute"``."""
        return [writer.trigger(**trigger).start() for writer in self.writers]

    def run(self, **trigger: object) -> DataFrame:
        """Run the queries until they terminate and return the result. If one fails, stop all."""
        queries = self.start(**trigger)
        try:
            while not all([query.awaitTermination(POLL_SECONDS) for query in queries]):
                continue
        finally:
            for query in queries:
                query.stop()
        return self.current()

    def catch_up(self) -> DataFrame:
        """Process all available input, stop, and return the result."""
        return self.run(availableNow=True)


def create_stream_writer(
    table: AppendOnlyTable,
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], object] | None = None,
    mode: str = "append",
) -> DataStreamWriter:
    """Create a ``foreachBatch`` writer that calls ``batch_handler`` (default: ``table.commit``)."""
    folder = table.out.folder
    checkpoint_dir = f"_progress/{table.name}"
    if folder.exists(table.name) and not folder.exists(checkpoint_dir):
        # Batch IDs would restart at 0, and new batches would be skipped as already committed.
        raise FileNotFoundError(
            f"{folder.path(table.name)} cannot be resumed without {checkpoint_dir}"
        )
    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", folder.path(checkpoint_dir)
    )
    return writer.foreachBatch(batch_handler or table.commit)
