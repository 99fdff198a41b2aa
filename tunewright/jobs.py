"""Registry of batch jobs by name. Each job takes a SparkSession and the catalog data directory."""

from tunewright.audits import data_quality, progress, sizing
from tunewright.curation import (
    artist_images,
    backlog,
    crawl_queue,
    images,
    reports,
    validation,
    wiki,
    wiki_reports,
    workbook,
)
from tunewright.curation import scripts as curation_scripts
from tunewright.learning import image_failures, suggestions, video_tracks, wiki_review
from tunewright.maintenance import links as link_repairs
from tunewright.maintenance import sources as source_repairs
from tunewright.maintenance import url_variants
from tunewright.matching import artists, duplicates, releases
from tunewright.migration import (
    entries,
    export,
    links,
    new_sources,
    retirement,
    sources,
)
from tunewright.migration import scripts as migration_scripts
from tunewright.plans import (
    change_sets,
    daily_curation,
    playlist_migration,
    staged_migration,
)
from tunewright.sources import worksheets

JOBS = {
    job.__name__: job
    for job in (
        worksheets.worksheet_import,
        validation.worksheet_validation,
        validation.note_column_clashes,
        reports.album_wiki_report,
        reports.track_wiki_report,
        reports.track_lyrics_report,
        images.album_page_image_tasks,
        images.single_page_image_tasks,
        images.album_page_failed_images,
        images.single_page_failed_images,
        crawl_queue.image_request_followup,
        crawl_queue.image_retry_tasks,
        crawl_queue.crawl_outcomes_by_host,
        artist_images.artist_image_update,
        wiki.track_wiki_update,
        wiki.album_wiki_update,
        wiki.wiki_sheet_notes,
        wiki_reports.wiki_edit_history,
        wiki_reports.wiki_coverage_by_artist,
        wiki_reports.wiki_edit_conflicts,
        curation_scripts.wiki_update_script,
        curation_scripts.image_task_script,
        backlog.curation_backlog,
        backlog.curation_cover_plan,
        daily_curation.daily_curation_run,
        daily_curation.curation_day_by_day,
        workbook.editor_workbook_export,
        entries.pending_playlist_entries,
        sources.best_source_per_url,
        sources.unmatched_urls,
        sources.unmatched_url_reasons,
        sources.ranked_source_candidates,
        sources.best_source_folded,
        new_sources.new_sources_from_videos,
        links.links_via_migrated_source,
        links.links_via_best_source,
        links.playlist_links,
        migration_scripts.source_insert_script,
        migration_scripts.link_insert_script,
        export.playlist_export,
        export.playlist_export_pages,
        playlist_migration.full_playlist_migration,
        playlist_migration.one_user_migration,
        playlist_migration.migration_wave_plan,
        staged_migration.staged_playlist_migration,
        retirement.old_model_retirement,
        change_sets.prepare_change_sets,
        link_repairs.link_upsert,
        link_repairs.relink_to_best_source,
        link_repairs.dangling_link_repair,
        link_repairs.playlist_track_dedup,
        link_repairs.playlist_renumbering,
        source_repairs.source_json_patch,
        source_repairs.track_count_refresh,
        source_repairs.duplicate_source_merge,
        source_repairs.migration_batch_rollback,
        url_variants.link_url_repair,
        url_variants.variant_url_sources,
        data_quality.video_url_audit,
        data_quality.entry_ext_validation,
        data_quality.json_key_profile,
        data_quality.reference_integrity_audit,
        progress.migration_funnel,
        progress.migration_progress_by_user,
        progress.playlist_reconciliation,
        progress.playlist_order_drift,
        sizing.approx_migration_sizing,
        sizing.approx_hot_urls,
        sizing.approx_source_quantiles,
        releases.track_release_match,
        releases.fuzzy_release_match,
        duplicates.duplicate_track_clusters,
        duplicates.similar_playlists,
        artists.artist_identity_resolution,
        image_failures.image_failure_model,
        wiki_review.wiki_review_model,
        video_tracks.video_track_matcher,
        suggestions.playlist_video_suggestions,
    )
}
