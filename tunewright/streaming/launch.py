"""Entry point for starting a streaming job by name."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from tunewright.rules import CrawlRules, MigrationRules
from tunewright.sources.catalog import Catalog
from tunewright.sources.outputs import Output
from tunewright.streaming import curation, migration, sessions
from tunewright.streaming.tables import read_table_stream

StreamName = Literal[
    "playlist_links",
    "new_sources",
    "best_source",
    "wiki_edits",
    "image_requests",
    "failed_images",
    "crawl_hourly",
    "playlist_edit_sessions",
]


def stream(
    spark: SparkSession,
    name: StreamName,
    data_dir: str,
    arrivals_dir: str,
    out_dir: str,
    every: str | None = None,
    max_batch_bytes: int | None = None,
    save_as: str | None = None,
    migration_rules: MigrationRules = MigrationRules(),
    crawl_rules: CrawlRules = CrawlRules(),
) -> DataFrame:
    """Incrementally update a table from the files that land in ``<arrivals_dir>/<table>``.

    If ``every`` is set to a trigger interval, such as ``1 minute``, the stream runs until stopped.
    Otherwise it processes the available files and returns the result. ``save_as`` also saves that
    result as a plain dataset. In both modes, the next run resumes from the checkpoint.
    """
    catalog = Catalog(spark, data_dir)
    output = Output(spark, out_dir)

    def read_input(table: str) -> DataFrame:
        # A batch size limit could separate a worksheet's rows from its header.
        is_limited = max_batch_bytes and table != "sheet_rows"
        options = {"maxBytesPerTrigger": max_batch_bytes} if is_limited else {}
        return read_table_stream(spark, f"{arrivals_dir}/{table}", table, **options)

    migration_args = (catalog, output, migration_rules)
    crawl_args = (catalog, output, crawl_rules)
    match name:
        case "playlist_links":
            job = migration.build_playlist_link_stream(
                read_input("collection_video"), *migration_args
            )
        case "new_sources":
            job = migration.build_new_source_stream(
                read_input("collection_video"), *migration_args
            )
        case "best_source":
            job = migration.build_best_source_stream(
                read_input("datasources"), *migration_args
            )
        case "wiki_edits":
            job = curation.build_wiki_edit_stream(
                read_input("sheet_rows"), catalog, output
            )
        case "image_requests":
            job = curation.build_image_request_stream(
                read_input("sheet_rows"), *crawl_args
            )
        case "failed_images":
            sheets = read_input("sheet_rows")
            tasks = read_input("crawl_tasks")
            job = curation.build_failed_image_stream(sheets, tasks, *crawl_args)
        case "crawl_hourly":
            job = curation.build_crawl_hour_stream(read_input("crawl_tasks"), output)
        case "playlist_edit_sessions":
            job = sessions.build_edit_session_stream(
                read_input("collection_video"), output
            )
        case _:
            raise ValueError(f"There is no stream named {name!r}")
    result = job.run(processingTime=every) if every else job.catch_up()
    return job.save_current(save_as) if save_as else result
