"""Pipeline runs are idempotent and can resume after an interruption at any step."""

from datetime import date
from pathlib import Path

import pytest

from tests.compare import (
    assert_matches_sql,
    to_multiset,
    normalize_json,
    fetch_sql_rows,
)
from tests.stops import list_datasets, get_file_mtimes, stopped_at
from tests.tables import read_table
from tunewright.curation.sql import UPDATED_TRACKS, POINT_IN_TIME_WIKIS
from tunewright.plans import sql
from tunewright.plans.daily_curation import curation_day_by_day, daily_curation_run
from tunewright.plans.staged_migration import staged_playlist_migration
from tunewright.sources.catalog import Catalog
from tunewright.steps.sql import QUEUE_WITH_REQUESTS


def normalize_links(catalog):
    """Return the links with new source IDs replaced by video IDs, for comparison across batches."""
    new_sources_df = catalog["datasources"].filter("is_migrate >= 200805")
    video_id_by_source = dict(new_sources_df.select("id", "old_video_id").collect())
    assert len(set(video_id_by_source.values())) == len(video_id_by_source) > 0
    links = catalog["collection_datasource"].collect()
    return to_multiset(
        (playlist_id, video_id_by_source.get(source_id, source_id), *rest)
        for playlist_id, source_id, *rest in links
    )


def test_day_by_day_curation_is_independent_of_run_boundaries(spark, awkward, out_dir):
    reports_df = curation_day_by_day(
        spark, awkward, out_dir, new_runs_on=[date(2020, 6, 2)]
    )
    assert_matches_sql(reports_df, awkward, POINT_IN_TIME_WIKIS)
    assert not reports_df.filter("edits_seen > 0").isEmpty()
    final_catalog = Catalog(spark, out_dir)
    assert_matches_sql(final_catalog["crawl_tasks"], awkward, QUEUE_WITH_REQUESTS)
    assert {
        row.id: normalize_json(row.info) for row in final_catalog["tracks"].collect()
    } == {
        row[0]: normalize_json(row[1])
        for row in fetch_sql_rows(awkward, UPDATED_TRACKS)
    }


def test_daily_run_resumes_without_duplicates_and_writes_notes_last(
    spark, awkward, out_dir
):
    jobs = ["album_page_image_tasks", "single_page_image_tasks", "track_wiki_update"]
    with stopped_at("tracks"):
        daily_curation_run(spark, awkward, out_dir, jobs)
    assert not list_datasets(out_dir) & {"track_wiki_sheets", "run_record"}
    mtimes_before = get_file_mtimes(out_dir)

    run_record_df = daily_curation_run(spark, awkward, out_dir, jobs)
    assert mtimes_before.items() <= get_file_mtimes(out_dir).items()
    assert list_datasets(out_dir) >= {
        *jobs,
        "tracks",
        "track_wiki_sheets",
        "crawl_tasks",
        "run_record",
    }
    expected = [
        row
        for row in fetch_sql_rows(awkward, sql.CURATION_RUN_RECORD)
        if row[1] in jobs
    ]
    assert to_multiset(run_record_df) == to_multiset(expected)
    assert_matches_sql(
        spark.read.parquet(f"{out_dir}/crawl_tasks"), awkward, QUEUE_WITH_REQUESTS
    )


def test_daily_run_respects_date_range_and_partitions_by_date(spark, awkward, out_dir):
    job, day = "track_lyrics_report", date(2020, 6, 2)
    run_record_df = daily_curation_run(
        spark, awkward, out_dir, [job], first_date=day, last_date=day
    )
    expected = [
        row
        for row in fetch_sql_rows(awkward, sql.CURATION_RUN_RECORD)
        if row[:2] == (day, job)
    ]
    assert expected and to_multiset(run_record_df) == to_multiset(expected)
    assert [path.name for path in Path(out_dir, job).glob("sheet_date=*")] == [
        f"sheet_date={day}"
    ]


def test_daily_run_rejects_unknown_jobs(spark, awkward):
    with pytest.raises(ValueError, match="lyrics"):
        daily_curation_run(spark, awkward, jobs=["lyrics"])
