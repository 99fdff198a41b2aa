"""Daily curation pipeline that runs every worksheet job over a date range."""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from datetime import date, timedelta
from functools import partial
from itertools import pairwise
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, size

from tunewright.curation import images, reports, wiki
from tunewright.operators.changes import filter_new_rows, conform_to_schema, union_all
from tunewright.plans.runs import Run
from tunewright.rules import CrawlRules
from tunewright.session import run_concurrently
from tunewright.sources.catalog import Catalog
from tunewright.sources.outputs import Output
from tunewright.sources.worksheets import (
    ALBUM_PAGE,
    ALBUM_WIKI,
    EDIT_FIELDS,
    IMAGE_FIELDS,
    KEY_FIELDS,
    SINGLE_PAGE,
    TRACK_WIKI,
    WIKI_KINDS,
    SheetKind,
    filter_sheets,
    is_kind,
    match_sheets_to_readers,
)


@dataclass(frozen=True)
class CurationOptions:
    """Options shared by a run's jobs. Setting ``edits`` enables point-in-time wiki reports."""

    rules: CrawlRules
    report_day: date | None
    edits: DataFrame | None


@dataclass(frozen=True)
class CurationJob:
    """A job that processes one kind of sheet and requires the headers for ``fields``.

    ``build`` receives a catalog filtered to those sheets and returns rows with a ``sheet_date``.
    """

    name: str
    kind: SheetKind
    fields: Sequence[str]
    build: Callable[[Catalog, SheetKind, CurationOptions], DataFrame]


def _build_wiki_report(
    catalog: Catalog, kind: SheetKind, options: CurationOptions
) -> DataFrame:
    if options.edits is not None:
        return reports.build_point_in_time_wiki_report(catalog, kind, options.edits)
    return (
        reports.album_wikis(catalog)
        if kind is ALBUM_PAGE
        else reports.track_wikis(catalog)
    )


def _build_lyrics_report(
    catalog: Catalog, kind: SheetKind, options: CurationOptions
) -> DataFrame:
    return reports.track_lyrics(catalog)


def _build_image_tasks(
    catalog: Catalog, kind: SheetKind, options: CurationOptions
) -> DataFrame:
    return images.build_requested_tasks(catalog["sheet_rows"], options.rules).drop(
        "kind"
    )


def _build_failure_report(
    catalog: Catalog, kind: SheetKind, options: CurationOptions
) -> DataFrame:
    return images.failed_images(catalog, kind, options.rules, options.report_day)


def _build_edit_outcomes(
    catalog: Catalog, kind: SheetKind, options: CurationOptions
) -> DataFrame:
    edits_df = wiki.wiki_edits(catalog["sheet_rows"])
    return wiki.classify_edit_outcomes(edits_df, wiki.wiki_items(catalog, kind))


CURATION_JOBS = (
    CurationJob("album_wiki_report", ALBUM_PAGE, KEY_FIELDS, _build_wiki_report),
    CurationJob("album_page_image_tasks", ALBUM_PAGE, IMAGE_FIELDS, _build_image_tasks),
    CurationJob(
        "album_page_failed_images", ALBUM_PAGE, IMAGE_FIELDS, _build_failure_report
    ),
    CurationJob("track_wiki_report", SINGLE_PAGE, KEY_FIELDS, _build_wiki_report),
    CurationJob("track_lyrics_report", SINGLE_PAGE, KEY_FIELDS, _build_lyrics_report),
    CurationJob(
        "single_page_image_tasks", SINGLE_PAGE, IMAGE_FIELDS, _build_image_tasks
    ),
    CurationJob(
        "single_page_failed_images", SINGLE_PAGE, IMAGE_FIELDS, _build_failure_report
    ),
    CurationJob("track_wiki_update", TRACK_WIKI, EDIT_FIELDS, _build_edit_outcomes),
    CurationJob("album_wiki_update", ALBUM_WIKI, EDIT_FIELDS, _build_edit_outcomes),
)


def daily_curation_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    jobs: Sequence[str] | None = None,
    first_date: date | None = None,
    last_date: date | None = None,
    rules: CrawlRules = CrawlRules(),
    sheets: Sequence[str] | None = None,
    report_day: date | None = None,
    wikis_as_of: Literal["start", "own_day"] = "start",
) -> DataFrame:
    """Run the curation jobs (all nine by default) on each day's sheets and record their results.

    Each job writes to a directory named after it, partitioned by ``sheet_date``. The run also
    writes the updated ``tracks``, ``albums`` and ``crawl_tasks``, followed by the annotated wiki
    sheets, so ``out_dir`` can be the next run's catalog. ``job_sheets`` lists the missing headers
    for each job. Rerun with the same ``out_dir`` to resume.

    ``sheets`` limits the run to the named worksheets, and ``report_day`` overrides the date of the
    failed-image reports. ``wikis_as_of`` makes wiki reports reflect the catalog at the ``start`` of
    the run, or on each sheet's ``own_day`` with the edits from all earlier days applied.

    Returns the persisted ``run_record``: sheet, skipped-sheet and row counts per date and job.
    """
    selected_jobs = _select_jobs(jobs)
    catalog = Catalog(spark, data_dir)
    run = Run.over(
        catalog,
        out_dir,
        job="daily curation",
        jobs=[job.name for job in selected_jobs],
        dates=[first_date, last_date],
        sheets=sheets and sorted(sheets),
        reports=[report_day, wikis_as_of],
        **asdict(rules),
    )
    history_df = filter_sheets(catalog["sheet_rows"], sheets)
    sheet_date = col("sheet_date")
    if last_date:
        history_df = history_df.filter(sheet_date <= last_date)
    is_past = sheet_date < first_date if first_date else lit(False)
    sheet_rows_df = history_df.filter(~is_past)
    edits_df = wiki.wiki_edits(history_df).withColumn("stored", is_past)
    options = CurationOptions(
        rules, report_day, edits_df if wikis_as_of == "own_day" else None
    )

    def run_job(job: CurationJob) -> DataFrame:
        job_catalog = catalog.replace(
            sheet_rows=sheet_rows_df.filter(is_kind(job.kind))
        )
        result_df = run.step(
            job.name,
            lambda: job.build(job_catalog, job.kind, options).hint(
                "rebalance", "sheet_date"
            ),
            partition_by=["sheet_date"],
        )
        if job.kind in WIKI_KINDS:
            _write_wiki_update(run, job_catalog, job.kind)
            return result_df.filter(col("outcome") != "unknown_key")
        return result_df

    job_sheets_df, *output_dfs = run_concurrently(
        spark,
        partial(
            run.step,
            "job_sheets",
            lambda: match_sheets_to_readers(sheet_rows_df, selected_jobs, "job"),
        ),
        *[partial(run_job, job) for job in selected_jobs],
    )
    if task_dfs := [
        df
        for job, df in zip(selected_jobs, output_dfs)
        if job.build is _build_image_tasks
    ]:
        queue_df = catalog["crawl_tasks"]
        new_tasks_df = filter_new_rows(
            conform_to_schema(union_all(task_dfs), queue_df.schema), queue_df, ["id"]
        )
        run.step("crawl_tasks", lambda: queue_df.union(new_tasks_df))
    return run.step(
        "run_record",
        lambda: _build_run_record(job_sheets_df, selected_jobs, output_dfs),
    )


def curation_day_by_day(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    new_runs_on: Sequence[date] = (date(2020, 7, 15),),
    rules: CrawlRules = CrawlRules(),
) -> DataFrame:
    """Run curation in date order so that each report reflects the edits from all earlier days.

    A new run starts on each date in ``new_runs_on``, using the previous run's output as its
    catalog. Returns the union of all runs' persisted wiki reports, with ``edits_seen`` per row.
    """
    output = Output(spark, out_dir)
    catalog_dir = data_dir
    report_dfs = []
    for start, next_start in pairwise([None, *sorted(set(new_runs_on)), None]):
        run_output, end = output.inside(
            f"from_{start or 'start'}"
        ), next_start and next_start - timedelta(1)
        daily_curation_run(
            spark,
            catalog_dir,
            run_output.folder.root,
            None,
            start,
            end,
            rules,
            wikis_as_of="own_day",
        )
        catalog_dir = run_output.folder.root
        report_dfs += [
            run_output.read([job.name]).select(
                "sheet",
                col(reports.KEY_COLUMN_BY_KIND[job.kind]).alias("item_key"),
                "sheet_date",
                lit(job.kind.table).alias("target"),
                *wiki.WIKI_COLUMNS,
                "edits_seen",
            )
            for job in CURATION_JOBS
            if job.build is _build_wiki_report
        ]
    Catalog(spark, catalog_dir).output(output.folder.root)
    return union_all(report_dfs)


def _select_jobs(names: Sequence[str] | None) -> list[CurationJob]:
    valid_names = [job.name for job in CURATION_JOBS]
    names = valid_names if names is None else names
    if not names or not set(names) <= set(valid_names):
        raise ValueError(
            f"Choose one or more jobs from {valid_names}, not {list(names)}"
        )
    return [job for job in CURATION_JOBS if job.name in names]


def _write_wiki_update(run: Run, catalog: Catalog, kind: SheetKind) -> None:
    sheet_rows_df = catalog["sheet_rows"]
    changes_df = run.step(
        f"{kind.name}_changes",
        lambda: wiki.build_info_changes(catalog, kind, wiki.wiki_edits(sheet_rows_df)),
    )
    run.step(kind.table, lambda: wiki.apply_info_changes(catalog, kind, changes_df))
    run.step(f"{kind.name}_sheets", lambda: wiki.annotate_sheets(sheet_rows_df))


def _build_run_record(
    job_sheets_df: DataFrame,
    jobs: Sequence[CurationJob],
    output_dfs: Sequence[DataFrame],
) -> DataFrame:
    keys = ["sheet_date", "job"]
    sheet_counts_df = job_sheets_df.groupBy(*keys).agg(
        count("*").alias("sheets"),
        count_if(size("missing_headers") > 0).alias("skipped_sheets"),
    )
    output_rows_df = union_all(
        df.select("sheet_date", lit(job.name).alias("job"))
        for job, df in zip(jobs, output_dfs)
    )
    row_counts_df = output_rows_df.groupBy(*keys).agg(count("*").alias("rows_out"))
    return sheet_counts_df.join(row_counts_df, keys, "left").fillna({"rows_out": 0})
