"""Tests for migration job outputs and edge cases."""

import json
import math
from datetime import timedelta

from tests.compare import assert_matches_sql, to_multiset
from tests.scripts import parse_insert, read_script_lines
from tests.settings import MANY_TASKS_CONF, configured
from tests.tables import RECENT_TIMESTAMP, URL_PREFIX, make_rows
from tunewright.migration import sql
from tunewright.migration.entries import pending_playlist_entries
from tunewright.migration.export import playlist_export, playlist_export_pages
from tunewright.migration.links import playlist_links
from tunewright.migration.new_sources import (
    build_missing_sources,
    new_sources_from_videos,
)
from tunewright.migration.scripts import link_insert_script, source_insert_script
from tunewright.migration.sources import ranked_source_candidates
from tunewright.rules import MigrationRules
from tunewright.sources.catalog import Catalog
from tunewright.sources.outputs import Output

PLAYLIST = [{"id": 1, "uuid": "c1", "user_id": 7, "valid": 1, "user_valid": 1}]


def videos(*keys):
    return [
        {"id": video_id, "filename": key and f"uploads/{key}___word", "valid": 1}
        for video_id, key in enumerate(keys, 1)
    ]


def entries(*video_ids):
    return [
        {
            "collection_id": 1,
            "video_id": video_id,
            "rank": rank,
            "created_at": RECENT_TIMESTAMP,
        }
        for rank, video_id in enumerate(video_ids, 1)
    ]


def test_pending_entries_use_configured_exclusive_cutoff_and_url_prefix(
    spark, catalog_of
):
    rows = entries(1, 1)
    rows[1]["created_at"] += timedelta(microseconds=1)
    data_dir = catalog_of(
        collections=PLAYLIST, videos=videos("k"), collection_video=rows
    )
    pending_df = pending_playlist_entries(
        spark, data_dir, MigrationRules(RECENT_TIMESTAMP, url_prefix="v/")
    )
    assert to_multiset(pending_df) == to_multiset([("c1", "v/k", 1, 2, None)])


def test_candidates_rank_by_count_then_format_then_id(spark, catalog_of):
    ranking = [
        ("z", "10", ""),
        ("y", '"9"', "FMT_A"),
        ("b", "5", "FMT_B"),
        ("c", "5", "FMT_B"),
    ]
    ranking += [
        ("a", "5", "FMT_C"),
        ("x", "0", None),
        ("d", "null", "FMT_A"),
        ("e", "7.0", "other"),
    ]
    data_dir = catalog_of(
        datasources=[
            {
                "id": key,
                "source_uri": "u",
                "track_id": key,
                "format_id": format_id,
                "valid": 1,
            }
            for key, _, format_id in ranking
        ],
        tracks=[
            {"id": key, "title": "T", "artist": "A", "valid": 1}
            for key, _, _ in ranking
        ],
        releases=[{"track_name": "T", "track_artist": "A", "valid": 1}] * 2,
        track_counts=[
            {"track_id": key, "datasource_count": f'{{"all": {count}}}'}
            for key, count, _ in ranking
        ],
    )
    ranked_rows = (
        ranked_source_candidates(spark, data_dir).orderBy("position").collect()
    )
    assert [row.datasource_id for row in ranked_rows] == [key for key, _, _ in ranking]


def test_new_sources_are_appended_once_per_unmigrated_video(spark, catalog_of, out_dir):
    data_dir = catalog_of(
        collections=PLAYLIST,
        videos=videos("shared", "shared", "migrated", None),
        collection_video=entries(1, 2, 2, 3, 4),
        datasources=make_rows("id old_video_id valid", ("retired", 3, 0)),
    )
    for batch in (200805, 200805, 200806):
        new_sources_from_videos(spark, data_dir, out_dir, MigrationRules(batch=batch))
    stored_df = Catalog(spark, out_dir)["datasources"].select(
        "old_video_id", "source_uri"
    )
    assert to_multiset(stored_df) == to_multiset(
        [(1, URL_PREFIX + "shared"), (2, URL_PREFIX + "shared"), (3, None)]
    )


def test_links_are_written_sorted_with_unresolved_links_separate(
    spark, awkward, out_dir
):
    with configured(spark, MANY_TASKS_CONF):
        links_df = playlist_links(spark, awkward, out_dir)
    out = Output(spark, out_dir)
    assert to_multiset(out.latest("new_links")) == to_multiset(
        links_df.filter("resolved").drop("resolved")
    )
    assert to_multiset(out.latest("unresolved_links")) == to_multiset(
        links_df.filter("NOT resolved").drop("resolved")
    )
    file_order_df = out.latest("new_links").orderBy(
        "_metadata.file_name", "_metadata.row_index"
    )
    sort_keys = [
        (row.collection_id, row.priority or -math.inf)
        for row in file_order_df.collect()
    ]
    assert sort_keys == sorted(sort_keys)
    invalid_exts = {row.invalid_ext for row in out.latest("invalid_link_ext").collect()}
    assert invalid_exts == {"", "None", '{"cut": "of'}


def test_link_script_preserves_line_order_across_files(spark, awkward, out_dir):
    with configured(spark, MANY_TASKS_CONF):
        script_rows = sorted(link_insert_script(spark, awkward, out_dir).collect())
    assert read_script_lines(out_dir, "link_script") == [
        row.statement for row in script_rows
    ]


def as_text(value):
    return (
        None
        if value is None or isinstance(value, float) and math.isnan(value)
        else str(value)
    )


def test_source_script_inserts_exactly_the_new_sources(spark, awkward, out_dir):
    script_df = source_insert_script(spark, awkward, out_dir)
    assert_matches_sql(script_df.drop("statement"), awkward, sql.SOURCE_SCRIPT_LITERALS)
    rows = sorted(script_df.collect())
    assert read_script_lines(out_dir, "source_script") == [
        row.statement for row in rows
    ]

    inserts = []
    for row in rows:
        if row.already_migrated:
            assert row.statement.startswith(f"-- videoId = {row.video_id} ")
        else:
            assert row.uri_literal in row.statement and row.key_literal in row.statement
            inserts.append(parse_insert(row.statement))
    sources_df = build_missing_sources(
        Catalog(spark, awkward), MigrationRules()
    ).orderBy("old_video_id")
    assert inserts and inserts == [
        {name: as_text(value) for name, value in source.asDict().items()}
        for source in sources_df.collect()
    ]


def test_exported_documents_and_pages_contain_complete_playlists(
    spark, awkward, out_dir
):
    playlists = [
        row.asDict()
        for row in sorted(playlist_export(spark, awkward, out_dir).collect())
    ]
    documents = [json.loads(line) for line in read_script_lines(out_dir, "playlists")]
    assert (
        sorted(documents, key=lambda document: document["collection_uuid"]) == playlists
    )

    paged_source_ids = {playlist["collection_uuid"]: [] for playlist in playlists}
    with configured(spark, MANY_TASKS_CONF):
        pages = (
            playlist_export_pages(spark, awkward, page_size=3).orderBy("page").collect()
        )
    for page in pages:
        assert 1 <= len(page.source_ids) <= 3
        paged_source_ids[page.collection_uuid] += page.source_ids
    assert paged_source_ids == {
        playlist["collection_uuid"]: playlist["source_ids"] for playlist in playlists
    }
