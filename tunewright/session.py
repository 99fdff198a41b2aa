"""Spark session configuration, checkpointing and execution helpers shared by the jobs."""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

DEFAULT_SETTINGS = {
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows with a hot key compress well, so partition size in bytes understates the skew.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # ICU case mappings take seconds to initialize per executor, and the JVM's are sufficient.
    "spark.sql.icu.caseMappings.enabled": "false",
}


def build_session(
    app_name: str = "tunewright",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a configured session. Under ``spark-submit``, leave ``master`` unset."""
    builder = SparkSession.builder.appName(app_name).config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.codegen.cache.maxEntries": "1000",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(settings or {}),
        }
    )
    if master:
        builder = builder.master(master)
    spark = configure_session(builder.getOrCreate())
    # Prefer shuffled hash join to sort-merge join when one side's partitions fit within this size.
    _apply_defaults(
        spark, {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"}
    )
    return spark


def configure_session(spark: SparkSession) -> SparkSession:
    """Configure an existing session. Called automatically when a catalog is opened."""
    # Catalog JSON may contain duplicate keys. The last value is used, matching the database.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    _apply_defaults(spark, DEFAULT_SETTINGS)
    return spark


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir``, falling back to the context's checkpoint directory.

    Only a local session may leave both unset. It gets a temporary directory, removed on exit.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tunewright-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def create_summary_df(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small job summary DataFrame, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    column_values = {
        name: [row[i] for row in rows] for i, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(column_values), schema)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions before raising the first failure, so no background writes are left.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _apply_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply each setting unless it is already set on the session."""
    for key, value in settings.items():
        spark.conf.set(key, spark.conf.get(key, value))
