"""Apply Python functions to Arrow batches, sliced to bound worker memory usage."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache, lru_cache
from itertools import islice
from pathlib import Path
from typing import Any
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tunewright.session import get_checkpoint_dir
from tunewright.sources.files import Folder

MAX_SLICE_BYTES = 3 * 2**20

Columns = Mapping[str, Any]


@lru_cache(maxsize=1)
def resident(factory: Callable, *arguments: object) -> Any:
    """Build an object, such as a tokenizer or automaton, and cache it on the worker across tasks.

    Only one object is cached, so one operator's state does not hold memory needed by the next.
    """
    return factory(*arguments)


def slice_batch(
    batch: pa.RecordBatch, max_bytes: int = MAX_SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch into ordered slices, each at most ``max_bytes`` in size or a single row."""
    if batch.num_rows > 1 and batch.nbytes > max_bytes:
        mid = batch.num_rows // 2
        yield from slice_batch(batch.slice(0, mid), max_bytes)
        yield from slice_batch(batch.slice(mid), max_bytes)
    elif batch.num_rows:
        yield batch


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    slice_bytes: int = MAX_SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of slices, yielding batches of named columns."""
    arrow_schema = _prepare_arrow_job(df.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(_iter_slices(batches, slice_bytes)):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = MAX_SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each slice. It returns named columns with any number of rows."""
    return map_partitions(df, lambda slices: map(func, slices), schema, slice_bytes)


def with_computed_columns(
    df: DataFrame, func: Callable[..., tuple | None], schema: str, *inputs: Column | str
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to each row's ``inputs``.

    Only the input columns are serialized to Python, and structs are passed as tuples. Existing
    columns with the same names are replaced.
    """
    result_type = pa.struct(_prepare_arrow_job(df.sparkSession, schema))

    def compute(*arrays: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(arrays), names=[str(i) for i in range(len(arrays))]
        )
        return pa.concat_arrays(
            pa.array(
                list(map(func, *map(_to_python_values, batch_slice.columns))),
                result_type,
            )
            for batch_slice in _iter_slices([batch], MAX_SLICE_BYTES)
        )

    # Mark the UDF nondeterministic so Spark does not inline it into every filter and projection
    # that reads its result.
    compute_udf = arrow_udf(compute, schema).asNondeterministic()
    result_col = f"computed_{uuid4().hex}"
    return (
        df.withColumn(result_col, compute_udf(*inputs))
        .withColumns({field.name: col(result_col)[field.name] for field in result_type})
        .drop(result_col)
    )


def _iter_slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the slices of every batch, releasing unused allocator memory after each batch."""
    for batch in batches:
        yield from slice_batch(batch, max_bytes)
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()


def _to_python_values(array: pa.Array) -> list:
    """Like ``to_pylist``, but converts nested values column by column, which is much faster."""
    if pa.types.is_struct(array.type):
        values = list(zip(*map(_to_python_values, array.flatten())))
    elif pa.types.is_list(array.type):
        items = iter(_to_python_values(array.flatten()))
        values = [
            list(islice(items, length or 0))
            for length in array.value_lengths().to_pylist()
        ]
    else:
        return array.to_pylist() if array.null_count else array.to_numpy(False).tolist()
    if array.null_count:
        return [
            value if valid else None
            for value, valid in zip(values, array.is_valid().tolist())
        ]
    return values


def _prepare_arrow_job(spark: SparkSession, schema: str) -> pa.Schema:
    _ship_package(spark)
    return to_arrow_schema(StructType.fromDDL(schema))


@cache
def _ship_package(spark: SparkSession) -> None:
    """Zip this package and ship it to the workers, unless it was already loaded from an archive."""
    package = Path(__file__).parents[1]
    if not package.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package.rglob("*.py"):
            archive.writestr(
                source.relative_to(package.parent).as_posix(), source.read_bytes()
            )
    folder = Folder(spark, get_checkpoint_dir(spark))
    name = f"{package.name}-{uuid4().hex}.zip"
    folder.write_bytes(name, buffer.getvalue())
    spark.sparkContext.addPyFile(folder.uri(name))
