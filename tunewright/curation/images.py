"""Create crawl tasks for missing artist images from worksheet rows, and report failed fetches."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_date

from tunewright.curation.reports import ReportSpec
from tunewright.functions.json_docs import json_object, extract_text
from tunewright.functions.values import deterministic_id
from tunewright.operators.joins import semi_join, tiled_join
from tunewright.rules import CrawlRules
from tunewright.session import materialize, run_concurrently
from tunewright.sources.catalog import Catalog
from tunewright.sources.outputs import Output
from tunewright.sources.worksheets import (
    ALBUM_PAGE,
    COMMON_HEADERS,
    IMAGE_FIELDS,
    PAGE_KINDS,
    SINGLE_PAGE,
    SheetKind,
    data_rows,
    is_kind,
    skipped_sheets,
    get_usable_sheets,
)

# The image flag value that triggers a fetch, and the crawler's two terminal statuses.
MISSING = "missing"
COMPLETE, FAILED = "complete", "incomplete"

ALBUM_PAGE_FAILURES = ReportSpec("album_page_failed_images", ALBUM_PAGE, IMAGE_FIELDS)
SINGLE_PAGE_FAILURES = ReportSpec(
    "single_page_failed_images", SINGLE_PAGE, IMAGE_FIELDS
)
ARTIST_DAY_KEY = ["artist_uuid", "sheet_date"]


def image_requests(sheet_rows: DataFrame) -> DataFrame:
    """Return the page worksheet rows that flag an artist image as missing and provide a URL."""
    return data_rows(sheet_rows.filter(is_kind(*PAGE_KINDS)), IMAGE_FIELDS).filter(
        (col("image_flag") == MISSING)
        & (col("image_url") != "")
        & ~col("artist_uuid").isin("", COMMON_HEADERS["artist_uuid"])
    )


def build_task_columns(rules: CrawlRules) -> dict[str, Column]:
    """Build the crawl task columns, except ``id``, from a request's artist and URL."""
    return {
        "action_id": lit(rules.action_id),
        "object_id": col("artist_uuid"),
        "image_url": col("image_url"),
        "task_detail": json_object(
            url=col("image_url"),
            object_type=lit("artist"),
            when_exists=lit("replace"),
            PIC=lit(rules.requested_by),
        ),
        "priority": lit(rules.priority),
    }


def build_requested_tasks(
    sheet_rows: DataFrame, rules: CrawlRules = CrawlRules()
) -> DataFrame:
    """Build one crawl task per request, keeping duplicates. A corrected row gets a new task id."""
    key_cols = ["sheet", "row_no", "artist_uuid", "image_url"]
    task_cols = {
        "id": deterministic_id("image-request", *map(col, key_cols)),
        **build_task_columns(rules),
    }
    return (
        image_requests(sheet_rows)
        .withColumns(task_cols)
        .select("kind", "sheet_date", "sheet", "row_no", *task_cols)
    )


def get_image_tasks(
    crawl_tasks: DataFrame, rules: CrawlRules = CrawlRules()
) -> DataFrame:
    """Filter the crawl queue to image tasks and extract ``image_url`` from the task detail."""
    image_tasks = crawl_tasks.filter(col("action_id") == rules.action_id)
    return image_tasks.withColumn("image_url", extract_text(col("task_detail"), "url"))


def failed_fetches(catalog: Catalog, rules: CrawlRules = CrawlRules()) -> DataFrame:
    """Return failed image tasks for known artists, with their creation date as ``sheet_date``."""
    failed = get_image_tasks(catalog["crawl_tasks"], rules).filter(
        (col("status") == FAILED) & col("created_at").isNotNull()
    )
    tasks = failed.select(
        col("object_id").alias("artist_uuid"),
        to_date("created_at").alias("sheet_date"),
        col("id").alias("task_id"),
        col("image_url").alias("old_image_url"),
        col("status").alias("task_status"),
        col("created_at").alias("failed_at"),
    )
    artists = catalog["artists"].select(
        col("uuid").alias("artist_uuid"),
        col("name").alias("artist_name"),
        col("square_image_url").alias("artist_image_url"),
    )
    return tasks.join(artists, "artist_uuid")


def requested_artists(sheet_rows: DataFrame) -> DataFrame:
    """Return the distinct artists with an image request in each sheet."""
    return image_requests(sheet_rows).select("sheet", *ARTIST_DAY_KEY).distinct()


def with_success_rows(
    report: DataFrame, successful_sheets: DataFrame, message: str
) -> DataFrame:
    """Append one row per successful sheet, with ``message`` in the ``artist_name`` column."""
    rows = successful_sheets.select(
        "sheet_date", "sheet", lit(message).alias("artist_name")
    )
    return report.unionByName(rows, allowMissingColumns=True)


def failed_images(
    catalog: Catalog,
    kind: SheetKind,
    rules: CrawlRules = CrawlRules(),
    report_day: date | Column | None = None,
) -> DataFrame:
    """Return one day's failed image tasks for each usable sheet's artists, or a success row.

    ``report_day`` is a date or an expression over ``sheet_date``. It defaults to each sheet's date.
    """
    sheet_rows = catalog["sheet_rows"].filter(is_kind(kind))
    sheet_date = col("sheet_date")
    date_cols = {
        "own_day": sheet_date,
        "sheet_date": sheet_date if report_day is None else lit(report_day),
    }
    requested, failed = run_concurrently(
        catalog.spark,
        lambda: materialize(requested_artists(sheet_rows).withColumns(date_cols)),
        lambda: materialize(failed_fetches(catalog, rules)),
    )
    report = tiled_join(requested, failed, ARTIST_DAY_KEY).select(
        col("own_day").alias("sheet_date"),
        "sheet",
        "task_id",
        "artist_name",
        "artist_uuid",
        "old_image_url",
        "task_status",
        "artist_image_url",
    )
    failed_sheets = (
        semi_join(requested, failed.select(*ARTIST_DAY_KEY)).select("sheet").distinct()
    )
    successful_sheets = get_usable_sheets(sheet_rows, IMAGE_FIELDS).join(
        failed_sheets, "sheet", "left_anti"
    )
    return with_success_rows(report, successful_sheets, rules.success_message)


def album_page_image_tasks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: CrawlRules = CrawlRules(),
) -> DataFrame:
    """Enqueue a crawl task for each album-page row that supplies a missing artist image."""
    return _enqueue_requests(
        Catalog(spark, data_dir), ALBUM_PAGE, Output(spark, out_dir), rules
    )


def single_page_image_tasks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: CrawlRules = CrawlRules(),
) -> DataFrame:
    """Enqueue a crawl task for each single-page row that supplies a missing artist image."""
    return _enqueue_requests(
        Catalog(spark, data_dir), SINGLE_PAGE, Output(spark, out_dir), rules
    )


def album_page_failed_images(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: CrawlRules = CrawlRules(),
    report_day: date | None = None,
) -> DataFrame:
    """Publish a report of failed artist image fetches for each album-page worksheet.

    The report covers tasks created on ``report_day``, which defaults to each sheet's date.
    """
    catalog = Catalog(spark, data_dir)
    report = failed_images(catalog, ALBUM_PAGE, rules, report_day)
    return ALBUM_PAGE_FAILURES.publish(report, catalog, out_dir)


def single_page_failed_images(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: CrawlRules = CrawlRules(),
    report_day: date | None = None,
) -> DataFrame:
    """Publish a report of failed artist image fetches for each single-page worksheet.

    The report covers tasks created on ``report_day``, which defaults to each sheet's date.
    """
    catalog = Catalog(spark, data_dir)
    report = failed_images(catalog, SINGLE_PAGE, rules, report_day)
    return SINGLE_PAGE_FAILURES.publish(report, catalog, out_dir)


def _enqueue_requests(
    catalog: Catalog, kind: SheetKind, out: Output, rules: CrawlRules
) -> DataFrame:
    """Save the tasks as a change set, and append the new ones to the working copy of the queue."""
    name = f"{kind.name}_image_tasks"
    sheet_rows = catalog["sheet_rows"].filter(is_kind(kind))
    tasks, _ = run_concurrently(
        catalog.spark,
        lambda: out.save(
            name, build_requested_tasks(sheet_rows, rules).drop("kind", "sheet_date")
        ),
        lambda: out.save(
            f"{name}_skipped_sheets", skipped_sheets(sheet_rows, IMAGE_FIELDS)
        ),
    )
    catalog.append(out, "crawl_tasks", tasks)
    return tasks
