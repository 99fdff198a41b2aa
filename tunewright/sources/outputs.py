"""Atomic, versioned storage for job outputs.

Every dataset is staged under ``_unfinished`` and renamed into place once fully written, so visible
datasets are always complete and a failed job leaves earlier ones intact. Nothing is ever
overwritten or deleted. Concurrent jobs must not write to the same output folder.
"""

import json
import re
from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tunewright.session import get_checkpoint_dir
from tunewright.sources.files import Folder
from tunewright.sources.schemas import SCHEMAS

# An empty partitioned dataset has no data files, so the schema is stored in a sidecar file.
SCHEMA_FILE = "_schema.json"


class Output:
    """A job's output folder. ``root`` defaults to a new folder in the shared checkpoint directory.

    It holds three kinds of dataset:

    * ``<name>``: a write-once report (``write``);
    * ``<name>/v000001``, ...: versions, of which the latest is current (``save``, ``latest``);
    * ``<name>/part000001``, ...: appended parts, read together (``next_part``, ``parts``).

    Methods that write a DataFrame return it read back from storage to avoid recomputation.
    The default ``codec`` compresses the tables' many hexadecimal IDs by half, which Snappy cannot.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, codec: str = "zstd"
    ):
        self.spark, self.codec = spark, codec
        self.folder = Folder(
            spark, root or f"{get_checkpoint_dir(spark)}/tunewright-{uuid4().hex}"
        )

    def inside(self, name: str) -> "Output":
        """Return an ``Output`` rooted at a subfolder."""
        return Output(self.spark, self.folder.path(name), self.codec)

    def publish(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Call ``write_fn`` on a staging path, rename it to ``name`` and return the final path."""
        self.require_free(name)
        staging_path = _new_staging_path()
        write_fn(self.folder.path(staging_path))
        self.folder.rename(staging_path, name)
        return self.folder.path(name)

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file of run metadata."""
        staging_path = _new_staging_path()
        self.folder.write_text(staging_path, text)
        self.folder.rename(staging_path, name)

    def require_free(self, name: str) -> None:
        """Raise ``FileExistsError`` if the dataset already exists."""
        if self.folder.exists(name):
            raise FileExistsError(
                f"{self.folder.path(name)} exists and will not be overwritten"
            )

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a DataFrame as a new Parquet dataset. Fails if the dataset already exists."""

        def write_files(path: str) -> None:
            df.write.parquet(
                path, partitionBy=list(partition_by), compression=self.codec
            )
            if partition_by:
                Folder(self.spark, path).write_text(SCHEMA_FILE, df.schema.json())

        self.publish(name, write_files)
        return self.read([name], df.schema)

    def read(self, names: Sequence[str], schema: StructType | None = None) -> DataFrame:
        """Read one or more Parquet datasets. Passing ``schema`` skips schema inference."""
        paths = [self.folder.path(name) for name in names]
        if schema is None and self.folder.exists(
            schema_path := f"{names[0]}/{SCHEMA_FILE}"
        ):
            schema = StructType.fromJson(json.loads(self.folder.read_text(schema_path)))
        if schema is None:
            return self.spark.read.parquet(*paths)
        return self.spark.read.schema(schema).parquet(*paths).select(*schema.names)

    def next_version(self, name: str) -> str:
        """Return the name to use for the dataset's next version."""
        return self._next_child(name, "v")

    def next_part(self, name: str) -> str:
        """Return the name to use for the dataset's next appended part."""
        return self._next_child(name, "part")

    def versions(self, name: str) -> list[str]:
        """Return the names of the dataset's versions, oldest first."""
        return self._numbered_children(name, "v")

    def parts(self, name: str) -> list[str]:
        """Return the names of the dataset's appended parts, oldest first."""
        return self._numbered_children(name, "part")

    def latest_version(self, name: str) -> str:
        """Return the name of the dataset's latest version."""
        versions = self.versions(name)
        if not versions:
            raise FileNotFoundError(self.folder.path(name))
        return versions[-1]

    def save(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a DataFrame as the next version of a dataset."""
        return self.write(self.next_version(name), df, partition_by)

    def save_lines(self, name: str, lines_df: DataFrame) -> str:
        """Write a single text column as the next version. File names sort in row order."""
        return self.publish(self.next_version(name), lines_df.write.text)

    def latest(self, name: str) -> DataFrame:
        """Read the latest version of a dataset."""
        return self.read([self.latest_version(name)], SCHEMAS.get(name))

    def _numbered_children(self, name: str, prefix: str) -> list[str]:
        children = self.folder.children(name)
        return [
            f"{name}/{child}"
            for child in children
            if re.fullmatch(rf"{prefix}\d+", child)
        ]

    def _next_child(self, name: str, prefix: str) -> str:
        children = self.folder.children(name)
        if any(not child.startswith(prefix) for child in children):
            raise FileExistsError(
                f"{self.folder.path(name)} holds another kind of dataset"
            )
        next_number = int(children[-1].removeprefix(prefix)) + 1 if children else 1
        return f"{name}/{prefix}{next_number:06d}"


def _new_staging_path() -> str:
    return f"_unfinished/{uuid4().hex}"
