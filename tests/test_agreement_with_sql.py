"""Check that every job and step expressible in plain SQL exactly matches its reference query."""

from importlib import import_module
from inspect import getmembers, isfunction

import pytest

from tests.ahead import started_ahead
from tests.compare import assert_matches_sql, open_duckdb
from tunewright.audits import sql as audits
from tunewright.curation import sql as curation
from tunewright.jobs import JOBS
from tunewright.maintenance import sql as maintenance
from tunewright.matching import sql as matching
from tunewright.migration import sql as migration
from tunewright.plans import sql as plans
from tunewright.sources import sql as sources
from tunewright.steps import sql as steps

JOB_SQL = {
    "worksheet_import": sources.WORKSHEET_TABLE,
    "worksheet_validation": curation.SHEET_PROBLEMS,
    "note_column_clashes": curation.NOTE_COLUMN_CONFLICTS,
    "album_wiki_report": curation.ALBUM_WIKIS,
    "track_wiki_report": curation.TRACK_WIKIS,
    "track_lyrics_report": curation.TRACK_LYRICS,
    "album_page_image_tasks": curation.ALBUM_PAGE_TASKS,
    "single_page_image_tasks": curation.SINGLE_PAGE_TASKS,
    "album_page_failed_images": curation.ALBUM_PAGE_FAILURES,
    "single_page_failed_images": curation.SINGLE_PAGE_FAILURES,
    "image_request_followup": curation.REQUEST_OUTCOMES,
    "image_retry_tasks": curation.RETRY_DECISIONS,
    "crawl_outcomes_by_host": curation.HOST_OUTCOMES,
    "track_wiki_update": curation.UPDATED_TRACKS,
    "album_wiki_update": curation.UPDATED_ALBUMS,
    "wiki_sheet_notes": curation.SHEET_NOTES,
    "wiki_edit_history": curation.EDIT_HISTORY,
    "wiki_coverage_by_artist": curation.WIKI_COVERAGE,
    "wiki_edit_conflicts": curation.EDIT_CONFLICTS,
    "wiki_update_script": curation.WIKI_STATEMENTS,
    "image_task_script": curation.TASK_STATEMENTS,
    "curation_backlog": curation.BACKLOG,
    "daily_curation_run": plans.CURATION_RUN_RECORD,
    "pending_playlist_entries": migration.PENDING_ENTRIES,
    "best_source_per_url": migration.BEST_SOURCES,
    "unmatched_urls": migration.UNMATCHED_URLS,
    "unmatched_url_reasons": migration.UNMATCHED_REASONS,
    "ranked_source_candidates": migration.RANKED_CANDIDATES,
    "best_source_folded": migration.NORMALIZED_BEST_SOURCES,
    "new_sources_from_videos": migration.NEW_SOURCES,
    "links_via_migrated_source": migration.LINKS_TO_MIGRATED,
    "links_via_best_source": migration.LINKS_TO_BEST,
    "playlist_links": migration.PLAYLIST_LINKS,
    "link_insert_script": migration.LINK_SCRIPT,
    "playlist_export": migration.PLAYLIST_DOCUMENTS,
    "playlist_export_pages": migration.PLAYLIST_PAGES,
    "link_upsert": maintenance.MERGED_LINKS,
    "relink_to_best_source": maintenance.LINK_REDIRECTS,
    "dangling_link_repair": maintenance.DANGLING_LINK_REDIRECTS,
    "playlist_track_dedup": maintenance.DUPLICATE_TRACK_LINKS,
    "playlist_renumbering": maintenance.RENUMBERED_LINKS,
    "track_count_refresh": maintenance.REFRESHED_COUNTS,
    "duplicate_source_merge": maintenance.MERGED_SOURCES,
    "migration_batch_rollback": maintenance.ROLLED_BACK_SOURCES,
    "link_url_repair": maintenance.REPAIRED_LINK_URLS,
    "variant_url_sources": maintenance.VARIANT_SOURCES,
    "video_url_audit": audits.AUDITED_VIDEOS,
    "entry_ext_validation": audits.ENTRY_SETTINGS,
    "json_key_profile": audits.KEY_PROFILE,
    "reference_integrity_audit": audits.BROKEN_REFERENCES,
    "migration_funnel": audits.ENTRY_FUNNEL,
    "migration_progress_by_user": audits.USER_PROGRESS,
    "playlist_reconciliation": audits.PLAYLIST_DIFFERENCES,
    "playlist_order_drift": audits.ORDER_DRIFT,
    "approx_hot_urls": audits.HOT_URLS,
    "track_release_match": matching.RELEASE_MATCHES,
    "duplicate_track_clusters": matching.TRACK_CLUSTERS,
    "artist_image_update": curation.ARTIST_IMAGES,
    "curation_day_by_day": curation.POINT_IN_TIME_WIKIS,
    "editor_workbook_export": curation.WORKBOOK_CELLS,
    "old_model_retirement": migration.VIDEO_OUTCOMES,
}

# JSON columns whose key order and whitespace may differ from the reference SQL output.
JSON_COLUMNS_BY_JOB = {
    "track_wiki_update": ["info"],
    "album_wiki_update": ["info"],
    "new_sources_from_videos": ["ext"],
    "entry_ext_validation": ["normalized"],
    "source_exts": ["ext"],
    "without_summaries": ["info"],
    "with_links_rejected": ["info"],
    "with_all_rejected": ["info"],
}

STEPS = {
    name: step
    for module in ("curation", "documents", "migration", "storage", "videos")
    for name, step in getmembers(
        import_module(f"tunewright.steps.{module}"), isfunction
    )
    if step.__module__.startswith("tunewright.steps") and not name.startswith("_")
}

CASES = [f"{name}-{dataset}" for name in JOB_SQL for dataset in ("awkward", "sample")]
CASES += [f"{name}-awkward" for name in STEPS]


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward, small_sample):
    def compare(case):
        name, dataset = case.split("-")
        data_dir = {"awkward": awkward, "sample": small_sample}[dataset]
        sql = JOB_SQL.get(name) or getattr(steps, name.upper())
        result = (JOBS | STEPS)[name](spark, data_dir)
        assert_matches_sql(result, data_dir, sql, JSON_COLUMNS_BY_JOB.get(name, ()))

    with started_ahead(request, compare) as futures:
        yield futures


@pytest.mark.parametrize("case", CASES)
def test_matches_reference_sql(comparisons, case):
    comparisons[case].result()


def test_every_job_query_returns_rows_on_edge_case_catalog(awkward):
    with open_duckdb(awkward) as conn:
        assert [
            name for name, sql in JOB_SQL.items() if not conn.execute(sql).fetchall()
        ] == []
