"""Streaming curation jobs for submitted worksheets and finished crawl tasks.

Rows cannot be parsed without their sheet's header, so each sheet must arrive in a single
micro-batch. Sheets may arrive in any order.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, window

from tunewright.curation import images, wiki
from tunewright.curation.crawl_queue import outcome_aggregates
from tunewright.functions.values import deterministic_id
from tunewright.operators.changes import union_all
from tunewright.operators.joins import tiled_join
from tunewright.rules import CrawlRules
from tunewright.session import materialize, run_concurrently
from tunewright.sources.catalog import Catalog
from tunewright.sources.outputs import Output
from tunewright.sources.worksheets import WIKI_KINDS
from tunewright.streaming.buckets import LookupTable
from tunewright.streaming.tables import (
    AppendOnlyTable,
    StreamingJob,
    UpsertTable,
    create_stream_writer,
)

ALERT_COLUMNS = [
    "sheet",
    "task_id",
    "artist_uuid",
    "artist_name",
    "old_image_url",
    "failed_at",
]


def build_wiki_edit_stream(
    sheets: DataFrame, catalog: Catalog, output: Output
) -> StreamingJob:
    """Build a stream that upserts the ``info`` of edited tracks and albums into ``edited_items``.

    The table also stores a running aggregate of each item's edits. Late sheets are merged into that
    aggregate, so the result depends on sheet order rather than arrival order.
    """
    all_items = wiki.wiki_items(catalog, *WIKI_KINDS).drop("artist")
    item_lookup = LookupTable(output, "wiki_items", all_items, wiki.ITEM_KEY_COLUMNS)

    def apply_edits(edit_aggregates: DataFrame, original_items: DataFrame) -> DataFrame:
        edited_df = edit_aggregates.join(
            original_items, wiki.ITEM_KEY_COLUMNS
        ).withColumn("info", wiki.apply_edits_to_info())
        return wiki.with_wiki_columns(edited_df)

    def aggregate_sheet_edits(sheet_rows: DataFrame) -> DataFrame:
        return wiki.aggregate_edits(wiki.wiki_edits(sheet_rows))

    schema = apply_edits(aggregate_sheet_edits(sheets), all_items).schema
    table = UpsertTable(
        output,
        "edited_items",
        schema,
        wiki.ITEM_KEY_COLUMNS,
        divided_by=wiki.ITEM_KEY_COLUMNS,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_edits = materialize(aggregate_sheet_edits(batch_df))
        stored_edits = table.read(
            batch_id, new_edits.select(*wiki.ITEM_KEY_COLUMNS)
        ).select(*new_edits.columns)
        merged_edits = wiki.merge_edit_aggregates(new_edits.unionByName(stored_edits))
        table.commit(
            apply_edits(merged_edits, item_lookup.matching(new_edits)), batch_id
        )

    return StreamingJob(
        table, [create_stream_writer(table, sheets, process_batch)], edit_summary
    )


def edit_summary(edited_items: DataFrame) -> DataFrame:
    """Return the editor-facing view of ``edited_items``, with each last edit's sheet and row."""
    return edited_items.select(
        *wiki.ITEM_KEY_COLUMNS,
        "info",
        "edits",
        "wiki_url",
        "wiki_content",
        col("last.sheet").alias("last_sheet"),
        col("last.row_no").alias("last_row_no"),
    )


def build_image_request_stream(
    sheets: DataFrame,
    catalog: Catalog,
    output: Output,
    rules: CrawlRules = CrawlRules(),
) -> StreamingJob:
    """Build a stream that appends to ``image_tasks`` each artist/image pair never queued before."""
    dedup_key = ["object_id", "image_url"]
    existing_tasks = images.get_image_tasks(catalog["crawl_tasks"], rules)
    queued_lookup = LookupTable(
        output, "queued_images", existing_tasks.select(*dedup_key).distinct(), dedup_key
    )

    def build_tasks(sheet_rows: DataFrame) -> DataFrame:
        requests = (
            images.image_requests(sheet_rows)
            .select("artist_uuid", "image_url")
            .distinct()
        )
        task_id = deterministic_id("image-pair", col("artist_uuid"), col("image_url"))
        tasks = requests.withColumns(
            {"id": task_id, **images.build_task_columns(rules)}
        )
        return tasks.select(*dedup_key, "id", "action_id", "task_detail", "priority")

    table = AppendOnlyTable(
        output, "image_tasks", build_tasks(sheets).schema, divided_by=dedup_key
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        tasks = materialize(build_tasks(batch_df))
        table.commit_unseen(
            tasks.join(queued_lookup.matching(tasks), dedup_key, "left_anti"),
            batch_id,
            dedup_key,
        )

    return StreamingJob(table, [create_stream_writer(table, sheets, process_batch)])


def build_failed_image_stream(
    sheets: DataFrame,
    tasks: DataFrame,
    catalog: Catalog,
    output: Output,
    rules: CrawlRules = CrawlRules(),
) -> StreamingJob:
    """Build a stream that joins sheets to their artists' failed tasks, writing ``image_alerts``.

    Either side may arrive first, with unbounded delay. Each batch joins its new sheets to all
    failures so far, and its new failures to earlier sheets, so every pair is emitted exactly once.
    Both sides are bucketed by date, and a batch reads only the buckets for its own dates.
    """
    artist_lookup = LookupTable(output, "artists", catalog["artists"], ["uuid"])

    def get_failures(task_rows: DataFrame, artists: DataFrame) -> DataFrame:
        batch_catalog = catalog.replace(crawl_tasks=task_rows, artists=artists)
        return images.failed_fetches(batch_catalog, rules).distinct()

    join_key = images.ARTIST_DAY_KEY
    bucket_key = ["sheet_date"]
    request_rows = images.requested_artists(sheets)
    failure_rows = get_failures(tasks, catalog["artists"])
    alert_rows = request_rows.join(failure_rows, join_key).select(*ALERT_COLUMNS)
    requests_table = AppendOnlyTable(
        output, "requested_artists", request_rows.schema, divided_by=bucket_key
    )
    failures_table = AppendOnlyTable(
        output, "failed_fetches", failure_rows.schema, divided_by=bucket_key
    )
    alerts_table = AppendOnlyTable(output, "image_alerts", alert_rows.schema)

    def store_requests(batch_df: DataFrame, batch_id: int) -> DataFrame:
        requests = images.requested_artists(batch_df.select(*sheets.columns))
        return requests_table.commit_unseen(requests, batch_id, ["sheet", *join_key])

    def store_failures(batch_df: DataFrame, batch_id: int) -> DataFrame:
        artists = artist_lookup.matching(
            batch_df.select(col("object_id").alias("uuid"))
        )
        failures = get_failures(batch_df.select(*tasks.columns), artists)
        return failures_table.commit_unseen(
            failures, batch_id, ["task_id", *bucket_key]
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_requests, new_failures = run_concurrently(
            output.spark,
            lambda: store_requests(batch_df, batch_id),
            lambda: store_failures(batch_df, batch_id),
        )
        matched_df = union_all(
            run_concurrently(
                output.spark,
                lambda: tiled_join(
                    new_requests,
                    failures_table.read(batch_id + 1, new_requests.select(*join_key)),
                    join_key,
                ),
                lambda: tiled_join(
                    requests_table.read(batch_id, new_failures.select(*join_key)),
                    new_failures,
                    join_key,
                ),
            )
        )
        alerts_table.commit(matched_df.select(*ALERT_COLUMNS), batch_id)

    combined_stream = sheets.unionByName(tasks, allowMissingColumns=True)
    return StreamingJob(
        alerts_table,
        [create_stream_writer(alerts_table, combined_stream, process_batch)],
    )


def build_crawl_hour_stream(tasks: DataFrame, output: Output) -> StreamingJob:
    """Build a stream that upserts hourly task and failure counts per action into ``crawl_hours``.

    Tasks with a null timestamp have no window and are written to ``undated_tasks`` instead.
    """
    hourly_stats = (
        tasks.groupBy(window("created_at", "1 hour").alias("hour_start"), "action_id")
        .agg(*outcome_aggregates())
        .withColumn("hour_start", col("hour_start.start"))
    )
    table = UpsertTable(
        output, "crawl_hours", hourly_stats.schema, ["hour_start", "action_id"]
    )
    undated_table = AppendOnlyTable(output, "undated_tasks", tasks.schema)
    writers = [
        create_stream_writer(table, hourly_stats, mode="update"),
        create_stream_writer(undated_table, tasks.filter(col("created_at").isNull())),
    ]
    return StreamingJob(table, writers)
