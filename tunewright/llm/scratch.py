"""Intermediate tables materialized in the shared checkpoint directory to survive executor loss."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tunewright.session import configure_session, get_checkpoint_dir

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_CLEANUP_STACK: ContextVar[ExitStack | None] = ContextVar("to_remove", default=None)


class Scratch:
    """A unique directory for intermediate tables, deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession):
        self._spark = configure_session(spark)
        self._root = f"{get_checkpoint_dir(spark)}/scratch-{uuid4().hex}"

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet, release its shuffle files and return the stored table."""
        path = f"{self._root}/{uuid4().hex}"
        conf = self._spark.conf
        previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
        conf.set(SHUFFLE_CLEANUP_CONF, "true")
        try:
            df.write.parquet(path, compression="zstd")
        finally:
            conf.set(SHUFFLE_CLEANUP_CONF, previous_value)
        return self._spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        root = self._spark._jvm.org.apache.hadoop.fs.Path(self._root)
        root.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(root, True)


def stored(df: DataFrame) -> DataFrame:
    """Materialize a table that an operator's result depends on. Only ``tidying`` deletes it."""
    scratch = Scratch(df.sparkSession)
    if (cleanup_stack := _CLEANUP_STACK.get()) is not None:
        cleanup_stack.enter_context(scratch)
    return scratch.store(df)


@contextmanager
def tidying() -> Iterator[None]:
    """On exit, delete the intermediate tables that operators materialized inside the block.

    Some of these tables are as large as the corpus. Operator results read from them lazily, so
    write those results before leaving the block.
    """
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_CLEANUP_STACK.reset, _CLEANUP_STACK.set(cleanup_stack))
        yield
