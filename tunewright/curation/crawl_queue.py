"""Image crawl task monitoring: per-request outcomes, retries, and failure rates by host."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    lit,
    sequence,
    struct,
    to_date,
    trunc,
    try_divide,
    when,
)

from tunewright.curation.images import COMPLETE, FAILED, get_image_tasks, image_requests
from tunewright.functions.urls import url_host
from tunewright.functions.values import deterministic_id
from tunewright.operators.joins import lookup_join
from tunewright.rules import CrawlRules
from tunewright.session import run_concurrently
from tunewright.sources.catalog import Catalog
from tunewright.sources.outputs import Output


def outcome_aggregates() -> list[Column]:
    """Return aggregates for total, completed and failed tasks, and finished tasks' failure rate."""
    completed = count_if(col("status") == COMPLETE)
    failed = count_if(col("status") == FAILED)
    return [
        count("*").alias("tasks"),
        completed.alias("completed"),
        failed.alias("failed"),
        try_divide(failed, completed + failed).alias("failure_rate"),
    ]


def image_request_followup(
    spark: SparkSession, data_dir: str, days: int = 7, rules: CrawlRules = CrawlRules()
) -> DataFrame:
    """Report the crawl attempts and outcome of each worksheet image request.

    Attempts are tasks for the same artist and URL within ``days`` days from the sheet's date.
    The outcome is ``never_queued`` if there are none, ``complete`` if any attempt completed,
    ``failed`` if the latest one failed, and ``open`` otherwise.
    """
    catalog = Catalog(spark, data_dir)
    # Pre-aggregate tasks by day to bound the join fan-out, regardless of the number of retries.
    daily_stats = (
        get_image_tasks(catalog["crawl_tasks"], rules)
        .groupBy(
            col("object_id").alias("artist_uuid"),
            "image_url",
            to_date("created_at").alias("day"),
        )
        .agg(
            count("*").alias("attempts"),
            F.min(when(col("status") == COMPLETE, col("created_at"))).alias(
                "complete_at"
            ),
            F.max(struct("created_at", "id", "status")).alias("latest"),
        )
    )
    date_range = sequence("sheet_date", date_add("sheet_date", days - 1))
    request_days = image_requests(catalog["sheet_rows"]).withColumn(
        "day", explode(date_range)
    )
    return (
        lookup_join(
            request_days, daily_stats, ["artist_uuid", "image_url", "day"], "left"
        )
        .groupBy("sheet", "row_no", "artist_uuid")
        .agg(
            coalesce(F.sum("attempts"), lit(0)).alias("attempts"),
            F.min("complete_at").alias("first_complete_at"),
            when(count("attempts") == 0, "never_queued")
            .when(count("complete_at") > 0, "complete")
            .when(F.max("latest")["status"] == FAILED, "failed")
            .otherwise("open")
            .alias("outcome"),
        )
    )


def build_retry_decisions(
    catalog: Catalog, max_failures: int, rules: CrawlRules
) -> DataFrame:
    """Return a ``retry`` or ``give_up`` decision for each artist whose latest image task failed."""
    tasks = get_image_tasks(catalog["crawl_tasks"], rules).filter(
        col("created_at").isNotNull()
    )
    latest_tasks = (
        tasks.groupBy(col("object_id").alias("artist_uuid"), "image_url")
        .agg(
            F.max(struct("created_at", "id", "status", "task_detail")).alias("task"),
            count_if(col("status") == FAILED).alias("failures"),
        )
        .groupBy("artist_uuid")
        .agg(
            F.max(
                when(col("image_url") != "", struct("task", "image_url", "failures"))
            ).alias("latest")
        )
        .select("artist_uuid", "latest.*")
    )
    artists = catalog["artists"].select(col("uuid").alias("artist_uuid"))
    can_retry = col("failures") < max_failures
    return (
        latest_tasks.filter(col("task.status") == FAILED)
        .join(artists, "artist_uuid", "left_semi")
        .select(
            "artist_uuid",
            col("task.id").alias("failed_task_id"),
            "image_url",
            "failures",
            when(can_retry, "retry").otherwise("give_up").alias("action"),
            when(can_retry, deterministic_id("image-retry", col("task.id"))).alias(
                "new_task_id"
            ),
            "task.task_detail",
        )
    )


def image_retry_tasks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_failures: int = 3,
    rules: CrawlRules = CrawlRules(),
) -> DataFrame:
    """Enqueue a retry for each artist whose latest image fetch failed, up to a failure limit.

    Retries are appended to the working copy of ``crawl_tasks``. Artists whose URL has failed
    ``max_failures`` times are saved to ``abandoned_images`` so editors can find a new URL.
    """
    catalog = Catalog(spark, data_dir)
    out = Output(spark, out_dir)
    decisions = out.save(
        "image_retries", build_retry_decisions(catalog, max_failures, rules)
    )
    retries = decisions.filter(col("action") == "retry").select(
        col("new_task_id").alias("id"),
        lit(rules.action_id).alias("action_id"),
        col("artist_uuid").alias("object_id"),
        "task_detail",
        lit(rules.priority).alias("priority"),
    )
    artist_names = catalog["artists"].select(col("uuid").alias("artist_uuid"), "name")
    abandoned = (
        decisions.filter(col("action") == "give_up")
        .join(artist_names, "artist_uuid")
        .select("artist_uuid", "name", "image_url", "failures", "failed_task_id")
    )
    run_concurrently(
        spark,
        lambda: catalog.append(out, "crawl_tasks", retries),
        lambda: out.save("abandoned_images", abandoned),
    )
    return decisions.drop("task_detail")


def crawl_outcomes_by_host(
    spark: SparkSession, data_dir: str, rules: CrawlRules = CrawlRules()
) -> DataFrame:
    """Report image task failure rates by week and host, so editors can avoid unreliable hosts."""
    tasks = get_image_tasks(Catalog(spark, data_dir)["crawl_tasks"], rules)
    failed_object_id = when(col("status") == FAILED, col("object_id"))
    return (
        tasks.filter(col("created_at").isNotNull())
        .groupBy(
            trunc(to_date("created_at"), "week").alias("week"),
            url_host(col("image_url")).alias("host"),
        )
        .agg(
            *outcome_aggregates(),
            count_distinct(failed_object_id).alias("failed_objects")
        )
    )
