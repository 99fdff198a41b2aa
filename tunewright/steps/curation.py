"""Standalone filters, joins and expressions from the curation jobs."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date

from tunewright.curation import images, wiki
from tunewright.curation.reports import filter_rows_with_key
from tunewright.functions.sql_text import text_literal
from tunewright.functions.values import timestamp_ntz_literal
from tunewright.operators.changes import union_all
from tunewright.operators.joins import semi_join
from tunewright.sources.catalog import Catalog
from tunewright.sources.worksheets import (
    EDIT_FIELDS,
    PAGE_KINDS,
    SINGLE_PAGE,
    WIKI_KINDS,
    data_rows,
    is_kind,
)


def get_sheet_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page-sheet rows whose key is not null, blank or a repeated header."""
    sheet_rows_df = Catalog(spark, data_dir)["sheet_rows"]
    return union_all(filter_rows_with_key(sheet_rows_df, kind) for kind in PAGE_KINDS)


def get_listed_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct tracks listed on any ``single_page`` sheet."""
    catalog = Catalog(spark, data_dir)
    keys_df = filter_rows_with_key(catalog["sheet_rows"], SINGLE_PAGE).select(
        col("item_key").alias("id")
    )
    return semi_join(catalog["tracks"].select("id", "title", "artist"), keys_df)


def get_missing_image_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page-sheet rows that supply a URL for a missing artist image."""
    return images.image_requests(Catalog(spark, data_dir)["sheet_rows"])


def build_all_image_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the crawl tasks that album and single pages would enqueue together."""
    return images.build_requested_tasks(Catalog(spark, data_dir)["sheet_rows"])


def get_task_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crawl task's creation date, which is used to match it to that day's sheets."""
    tasks_df = Catalog(spark, data_dir)["crawl_tasks"]
    return tasks_df.select("id", to_date("created_at").alias("created_on"))


def get_tasks_for_day(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return the crawl tasks created on ``day``, which defaults to the latest day in the queue."""
    tasks_df = Catalog(spark, data_dir)["crawl_tasks"]
    created_at = col("created_at")
    day = day or tasks_df.agg(to_date(F.max(created_at))).first()[0]
    if day is None:
        return tasks_df.limit(0)
    # Literal bounds allow predicate pushdown; applying a function to the column would prevent it.
    day_start, day_end = (
        timestamp_ntz_literal(datetime.combine(day, bound))
        for bound in (time.min, time.max)
    )
    return tasks_df.filter(created_at.between(day_start, day_end))


def get_artist_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failed image tasks joined to their artists."""
    return images.failed_fetches(Catalog(spark, data_dir))


def get_all_failed_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the album-page and single-page failure reports."""
    catalog = Catalog(spark, data_dir)
    return union_all(images.failed_images(catalog, kind) for kind in PAGE_KINDS).drop(
        "sheet_date"
    )


def build_success_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the placeholder message for each report that has no failures."""
    messages_df = get_all_failed_images(spark, data_dir).filter(col("task_id").isNull())
    return messages_df.select("sheet", col("artist_name").alias("message"))


def get_reviewed_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wiki-sheet rows that request an edit."""
    return wiki.wiki_edits(Catalog(spark, data_dir)["sheet_rows"])


def build_row_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the outcome note for each wiki-sheet row from its memo."""
    rows_df = data_rows(
        Catalog(spark, data_dir)["sheet_rows"].filter(is_kind(*WIKI_KINDS)), EDIT_FIELDS
    )
    return rows_df.select(
        "sheet", "row_no", "memo", wiki.build_sheet_note().alias("note")
    )


def escape_edit_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Escape the summary of each wiki edit as a SQL string literal."""
    content_literal = text_literal(col("content_to_add")).alias("content_literal")
    return get_reviewed_edits(spark, data_dir).select(
        "sheet", "row_no", content_literal
    )


def get_edited_wikis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wiki data of each targeted track and album after applying the edits."""
    catalog = Catalog(spark, data_dir)
    aggregated_edits_df = wiki.aggregate_edits(wiki.wiki_edits(catalog["sheet_rows"]))
    items_df = wiki.wiki_items(catalog, *WIKI_KINDS).join(
        aggregated_edits_df, wiki.ITEM_KEY_COLUMNS
    )
    edited_df = items_df.withColumn("info", wiki.apply_edits_to_info())
    return wiki.with_wiki_columns(edited_df).select(
        *wiki.ITEM_KEY_COLUMNS, "edits", *wiki.WIKI_COLUMNS
    )
