"""Fast estimates for migration planning: data volume, hot URLs and source quantiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    to_date,
    trunc,
    when,
    xxhash64,
)

from tunewright.functions.values import is_flag_set
from tunewright.migration.entries import pending_entries, get_video_urls
from tunewright.rules import MigrationRules
from tunewright.sources.catalog import Catalog
from tunewright.sources.outputs import Output

# 2^14 registers per HyperLogLog sketch give a standard error of about 0.8%.
SKETCH_BITS = 14
SKETCH_COLUMNS = ("users", "urls", "links")
MEASURE_COLUMNS = ("duration_ms", "integrated_loudness")
# The relative rank error of each quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def monthly_summaries(catalog: Catalog, rules: MigrationRules) -> DataFrame:
    """Aggregate pending entries by month into a count and HLL sketches of users, URLs and links."""
    url = col("youtube_url")
    sketch_inputs = (
        col("user_id"),
        url,
        when(url.isNotNull(), xxhash64("collection_id", url)),
    )
    month = trunc(to_date("created_at"), "month")
    return (
        pending_entries(catalog, rules)
        .groupBy(month.alias("period"))
        .agg(
            count("*").alias("entries"),
            *[
                hll_sketch_agg(column, SKETCH_BITS).alias(name)
                for name, column in zip(SKETCH_COLUMNS, sketch_inputs)
            ],
        )
        .withColumn("period", date_format("period", "yyyy-MM"))
    )


def estimate_size(summaries_df: DataFrame) -> DataFrame:
    """Estimate distinct counts for each month in ``summaries_df`` and overall (period ``all``).

    Filter the saved summaries by ``period`` to estimate any range of months.
    """
    return (
        summaries_df.withColumn("period", explode(array("period", lit("all"))))
        .groupBy("period")
        .agg(
            F.sum("entries").alias("entries"),
            *[
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in SKETCH_COLUMNS
            ],
        )
    )


def approx_migration_sizing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: MigrationRules = MigrationRules(),
) -> DataFrame:
    """Estimate the distinct users, URLs and links in the pending entries, by month and overall.

    Saves ``monthly_summaries``, which ``estimate_size`` can reuse for other ranges of months.
    """
    summaries_df = monthly_summaries(Catalog(spark, data_dir), rules)
    return estimate_size(Output(spark, out_dir).save("monthly_summaries", summaries_df))


def approx_hot_urls(
    spark: SparkSession,
    data_dir: str,
    min_share: float = 0.0005,
    rules: MigrationRules = MigrationRules(),
) -> DataFrame:
    """Find URLs with at least ``min_share`` of all legacy entries, for manual source review.

    Map-side aggregation by video keeps the shuffle small enough that a sketch would not help,
    so the counts are exact.
    """
    catalog = Catalog(spark, data_dir)
    url_counts_df = (
        catalog["collection_video"]
        .groupBy("video_id")
        .count()
        .join(get_video_urls(catalog, rules).drop("valid").dropna(), "video_id")
        .groupBy("youtube_url")
        .agg(F.sum("count").alias("estimated_entries"))
    )
    total_entries = url_counts_df.agg(F.sum("estimated_entries")).scalar()
    return url_counts_df.withColumn("total_entries", total_entries).filter(
        col("estimated_entries") / col("total_entries") >= min_share
    )


def approx_source_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate duration and loudness quantiles of valid sources, to compare migration batches.

    Batch 0 contains the sources that were not created by a migration.
    """
    sources_df = Catalog(spark, data_dir)["datasources"].filter(is_flag_set("valid"))
    measures_df = sources_df.select(
        coalesce("is_migrate", lit(0)).alias("batch"),
        *[col(name).cast("double") for name in MEASURE_COLUMNS],
    ).unpivot("batch", list(MEASURE_COLUMNS), "measure", "value")
    quantiles = percentile_approx(
        "value", [pct / 100 for pct in percents], QUANTILE_ACCURACY
    )
    return (
        measures_df.filter(F.abs("value") < float("inf"))
        .groupBy("batch", "measure")
        .agg(count("*").alias("value_count"), quantiles.alias("estimate"))
        .withColumn("pct", lit(list(percents)))
        .select(
            "batch", "measure", "value_count", inline(arrays_zip("pct", "estimate"))
        )
        .select("batch", "measure", "pct", "value_count", "estimate")
    )
