"""The catalog of twelve tables, passed to jobs as a single argument."""

import json
from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tunewright.operators.changes import filter_new_rows, conform_to_schema
from tunewright.session import configure_session
from tunewright.sources.outputs import Output
from tunewright.sources.schemas import PRIMARY_KEYS, SCHEMAS

# Subfolder in which an output folder records the base folders that it overlays.
BASE_PREFIX = "_base"


class Catalog:
    """Tables stored as ``<folder>/<table>.parquet``, each a file or a folder of files.

    ``catalog["tracks"]`` lazily loads a table with its declared schema.

    The output folder of a job that modifies tables is also a catalog. It overlays the job's input
    catalog: its snapshots replace base tables, its appended parts extend them, and all other tables
    are read from the base. This lets jobs be chained without copying data. ``folder`` may also be
    a comma-separated list of folders, in which later folders take precedence.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tables: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = configure_session(spark)
        self.folder = folder
        self._tables = dict(tables or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self.spark.read.schema(SCHEMAS[name]).parquet(
                *self._paths(name)
            )
        return self._tables[name]

    def replace(self, **tables: DataFrame) -> "Catalog":
        """Return a copy with the given tables overridden, e.g. by a newer snapshot or a stream."""
        if unknown_tables := tables.keys() - SCHEMAS.keys():
            raise KeyError(f"Not catalog tables: {sorted(unknown_tables)}")
        return Catalog(self.spark, self.folder, {**self._tables, **tables})

    def output(self, out_dir: str | None) -> Output:
        """Return an output folder that overlays this catalog's folders."""
        out = Output(self.spark, out_dir)
        base_uris = [uri for uri in self._layers if uri != out.folder.uri("")]
        if base_uris != _read_base_folders(out):
            out.publish_text(out.next_version(BASE_PREFIX), json.dumps(base_uris))
        return out

    def append(
        self,
        out: Output,
        table: str,
        df: DataFrame,
        unique: Sequence[str] | None = None,
    ) -> DataFrame:
        """Append rows to the table's working copy in ``out`` and return the full updated table.

        Only new rows are written. A row is skipped if it matches an existing row on the ``unique``
        columns, which default to the primary key.
        """
        root = self.output(out.folder.root).folder.root
        existing_df = Catalog(self.spark, root)[table]
        new_df = filter_new_rows(
            conform_to_schema(df, SCHEMAS[table]),
            existing_df,
            unique or PRIMARY_KEYS[table],
        )
        out.write(out.next_part(table), new_df)
        return Catalog(self.spark, root)[table]

    @cached_property
    def _layers(self) -> dict[str, Output]:
        """All overlay layers keyed by URI, from lowest to highest precedence."""
        outputs = [Output(self.spark, folder) for folder in str(self.folder).split(",")]
        uris = [
            uri
            for out in outputs
            for uri in (*_read_base_folders(out), out.folder.uri(""))
        ]
        return {uri: Output(self.spark, uri) for uri in uris}

    def _paths(self, table: str) -> list[str]:
        """Return the paths of a table's topmost full snapshot and the parts appended to it."""
        part_paths: list[str] = []
        for layer in reversed(self._layers.values()):
            if layer_parts := layer.parts(table):
                part_paths += map(layer.folder.path, layer_parts)
            elif layer.folder.exists(table):
                return [
                    layer.folder.path([table, *layer.versions(table)][-1]),
                    *part_paths,
                ]
            if layer.folder.exists(parquet_name := f"{table}.parquet"):
                return [layer.folder.path(parquet_name), *part_paths]
        raise FileNotFoundError(f"{self.folder} has no table {table}")


def _read_base_folders(out: Output) -> list[str]:
    versions = out.versions(BASE_PREFIX)
    return json.loads(out.folder.read_text(versions[-1])) if versions else []
