"""Test that tables of hexadecimal IDs compress to well below their raw text size."""

from pathlib import Path

from pyspark.sql.functions import col, md5

from tunewright.sources.outputs import Output


def test_hexadecimal_ids_are_compressed(spark, out_dir):
    ids_df = spark.range(20_000).select(md5(col("id").cast("string")).alias("id"))
    Output(spark, out_dir).inside("run").write("ids", ids_df)
    assert (
        sum(file.stat().st_size for file in Path(out_dir).rglob("*.parquet"))
        < 20_000 * 22
    )
