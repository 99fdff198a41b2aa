"""Insert and update operations expressed as DataFrame transformations."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the columns in ``schema``, filling missing ones with null like an INSERT."""
    existing_columns = set(df.columns)
    columns = [
        (
            col(field.name)
            if field.name in existing_columns
            else lit(None).cast(field.dataType)
        )
        for field in schema
    ]
    return df.select(*columns).toDF(*schema.names)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return conform_to_schema(spark.range(0).select(), schema).limit(0)


def filter_new_rows(
    df: DataFrame, target: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose primary key is not already in ``target``."""
    return df.join(target.select(*key_cols), list(key_cols), "left_anti").select(
        *df.columns
    )


def updated(
    target: DataFrame, changes: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return ``target`` with matching rows updated from ``changes``, which must be unique per key.

    An update may set a column to null. Changes whose key is not in ``target`` are ignored.
    """
    update_cols = [name for name in changes.columns if name not in key_cols]
    change = col("_change")
    return (
        target.join(
            changes.select(*key_cols, struct(*update_cols).alias("_change")),
            list(key_cols),
            "left",
        )
        .withColumns(
            {
                name: when(change.isNotNull(), change[name]).otherwise(col(name))
                for name in update_cols
            }
        )
        .select(*target.columns)
    )
