"""Tests that check job results and saved snapshots against small, hand-computed examples."""

import json
from datetime import date, datetime

import pytest

from tests.compare import to_multiset
from tests.settings import MANY_TASKS_CONF, configured
from tests.stops import list_datasets, stopped_at
from tests.tables import HEADERS, RECENT_TIMESTAMP, URL_PREFIX, make_rows, sheet
from tunewright.curation.artist_images import artist_image_update
from tunewright.curation.validation import note_column_clashes
from tunewright.curation.wiki_reports import wiki_edit_conflicts
from tunewright.maintenance.links import dangling_link_repair, playlist_renumbering
from tunewright.maintenance.url_variants import link_url_repair, variant_url_sources
from tunewright.migration.retirement import old_model_retirement
from tunewright.sources.catalog import Catalog
from tunewright.steps.migration import sorted_entries

LINK_COLUMNS = "collection_id datasource_id priority source_uri"
VIDEO_KEYS = [f"video{i:06d}" for i in range(4)]
VIDEOS = [
    {"id": i, "filename": f"uploads/{key}", "valid": 1}
    for i, key in enumerate(VIDEO_KEYS)
]
PLAYLISTS = [
    {"id": i, "uuid": f"c{i}", "user_id": i, "valid": 1, "user_valid": 1}
    for i in range(6)
]


def entries(*pairs):
    return make_rows(
        "collection_id video_id created_at",
        *[(*pair, RECENT_TIMESTAMP) for pair in pairs],
    )


@pytest.fixture
def stored_links(spark, out_dir):
    return lambda: to_multiset(
        Catalog(spark, out_dir)["collection_datasource"].select(*LINK_COLUMNS.split())
    )


def test_dangling_link_repair_prefers_source_with_track(
    spark, catalog_of, out_dir, stored_links
):
    sources = [("a", "u", "", 1), ("b", "u", "t", 0), ("c", "u", "t", 1)]
    links = [("c1", "nan", 1, "u"), ("c2", "nan", 1, "u")]
    links += [("c2", "c", 2, "u"), ("c3", "nan", 1, "v")]
    data_dir = catalog_of(
        datasources=make_rows("id source_uri track_id valid", *sources),
        collection_datasource=make_rows(LINK_COLUMNS, *links),
    )
    assert to_multiset(dangling_link_repair(spark, data_dir, out_dir)) == to_multiset(
        [("c1", "nan", "c", 1, "repoint"), ("c2", "nan", "c", 1, "drop")]
    )
    assert stored_links() == to_multiset([("c1", "c", 1, "u"), *links[2:]])


def test_renumbering_removes_gaps_and_breaks_ties(
    spark, catalog_of, out_dir, stored_links
):
    priorities = [
        ("c1", "z", None, 1),
        ("c1", "a", 2, 2),
        ("c1", "b", 2, 3),
        ("c2", "a", 9, 1),
    ]
    data_dir = catalog_of(
        collection_datasource=make_rows(
            LINK_COLUMNS, *[(*p[:3], "u") for p in priorities]
        )
    )
    assert to_multiset(playlist_renumbering(spark, data_dir, out_dir)) == to_multiset(
        [priorities[0], *priorities[2:]]
    )
    assert stored_links() == to_multiset(
        (*key, new_priority, "u") for *key, _, new_priority in priorities
    )


def test_link_url_repair_canonicalizes_urls(spark, catalog_of, out_dir, stored_links):
    canonical_url = URL_PREFIX + VIDEO_KEYS[0]
    short_url = f"https://v.example/{VIDEO_KEYS[0]}"
    to_repair = [
        ("c1", "s", short_url),
        ("c2", "s", f"{canonical_url}&t=3"),
        ("c3", "s", None),
    ]
    unchanged = [
        ("c4", "s", 1, canonical_url),
        ("c5", "s", 1, "elsewhere"),
        ("c6", "unknown", 1, None),
    ]
    data_dir = catalog_of(
        datasources=make_rows("id source_uri", ("s", short_url)),
        collection_datasource=make_rows(
            LINK_COLUMNS, *[(*link[:2], 1, link[2]) for link in to_repair], *unchanged
        ),
    )
    assert to_multiset(link_url_repair(spark, data_dir, out_dir)) == to_multiset(
        (*link, canonical_url) for link in to_repair
    )
    assert stored_links() == to_multiset(
        [*[(*link[:2], 1, canonical_url) for link in to_repair], *unchanged]
    )


def test_variant_source_is_suggested_only_when_canonical_url_has_no_source(
    spark, catalog_of
):
    uris = [f"{URL_PREFIX}{VIDEO_KEYS[0]}&t=3", f"https://v.example/{VIDEO_KEYS[0]}"]
    uris += [f"{URL_PREFIX}{VIDEO_KEYS[1]}#x", URL_PREFIX + VIDEO_KEYS[1]]
    formats = ["FMT_C", "FMT_A", "FMT_A", "FMT_C"]
    sources = [(f"s{i}", uris[i], formats[i], "t", 1) for i in range(4)]
    data_dir = catalog_of(
        collections=PLAYLISTS,
        videos=VIDEOS,
        collection_video=entries((1, 0), (2, 0), (1, 1)),
        datasources=make_rows("id source_uri format_id track_id valid", *sources),
        tracks=make_rows("id title artist valid", ("t", "Dawn", "Ana", 1)),
        releases=make_rows("track_name track_artist valid", ("Dawn", "Ana", 1)),
    )
    assert to_multiset(variant_url_sources(spark, data_dir)) == to_multiset(
        [(URL_PREFIX + VIDEO_KEYS[0], "s1", uris[1], 2)]
    )


def test_wiki_edits_conflict_only_when_urls_differ_on_same_day(spark, catalog_of):
    edits = [("t1", "added", "u"), ("t1", "added", "u"), ("t1", "not ok", "u")]
    edits += [
        ("t2", "added", "u"),
        ("t2", "added", "u"),
        ("t3", "added", "u"),
        ("t3", "ok", "v"),
    ]
    rows = sheet("track_wiki", *[[*edit, ""] for edit in edits])
    rows += sheet("track_wiki", ["t2", "added", "v", ""], day=2)
    assert to_multiset(
        wiki_edit_conflicts(spark, catalog_of(sheet_rows=rows))
    ) == to_multiset(
        [("tracks", "t1", date(2020, 6, 1), 3, 2, "2020-06-01_track_wiki", 4, "not ok")]
    )


def test_note_column_conflicts_with_data_under_other_blank_or_missing_header(
    spark, catalog_of
):
    required_headers = HEADERS["track_wiki"]
    filled_row = ["t1", "not ok", "", "", "", "", "", "mine"]
    short_row = ["t1", "not ok"]
    sheets = [
        ([*required_headers, "", "", "", "year"], filled_row),
        ([*required_headers, "", "", "", "", "desk"], filled_row),
        (required_headers, filled_row),
        (required_headers, short_row),
        ([*required_headers, "", "", "", "note"], filled_row),
    ]
    rows = [
        row
        for day, (header, data) in enumerate(sheets, 1)
        for row in sheet("track_wiki", data, day=day, header=header)
    ]
    conflicts = sorted(
        note_column_clashes(spark, catalog_of(sheet_rows=rows)).collect()
    )
    assert [row[1:] for row in conflicts] == [("year", 1), (None, 1), (None, 1)]


def test_entries_are_sorted_by_playlist_then_numeric_rank(spark, awkward):
    with configured(spark, MANY_TASKS_CONF):
        rows = sorted_entries(spark, awkward).collect()
    sort_keys = [
        (row.collection_uuid, row.rank is not None, row.rank, row.video_id)
        for row in rows
    ]
    assert len(set(sort_keys)) > 20 and sort_keys == sorted(sort_keys)


def test_image_update_fills_missing_images_and_replaces_only_when_requested(
    spark, catalog_of, out_dir
):
    fetches = [
        ("blank", 2, "skip"),
        ("blank", None, "skip"),
        ("kept", 1, "skip"),
        ("swapped", 1, "replace"),
        ("swapped", 1, "replace"),
        ("swapped", 3, "skip"),
    ]
    tasks = [
        {
            "id": f"task{i}",
            "action_id": "FETCH_IMAGE",
            "status": "complete",
            "object_id": artist_uuid,
            "created_at": day and datetime(2020, 6, day),
            "task_detail": json.dumps(
                dict(url=f"u{i}", object_type="artist", when_exists=mode)
            ),
        }
        for i, (artist_uuid, day, mode) in enumerate(fetches)
    ]
    images = [("blank", ""), ("kept", "old"), ("swapped", "old"), ("none", None)]
    data_dir = catalog_of(
        crawl_tasks=tasks, artists=make_rows("uuid square_image_url", *images)
    )
    assert to_multiset(artist_image_update(spark, data_dir, out_dir)) == to_multiset(
        [
            ("blank", "", "u1", "task1", False),
            ("kept", "old", "old", None, False),
            ("swapped", "old", "u4", "task4", False),
            ("none", None, None, None, True),
        ]
    )
    rerun_df = artist_image_update(spark, out_dir).select("old_image_url", "image_url")
    assert to_multiset(rerun_df) == to_multiset(
        (url, url) for url in ("u1", "old", "u4", None)
    )


def test_replaced_entries_are_archived_before_deletion(spark, catalog_of, out_dir):
    links = [
        ("c1", "good", 1, URL_PREFIX + VIDEO_KEYS[0]),
        ("c1", "dead", 2, URL_PREFIX + VIDEO_KEYS[1]),
    ]
    links += [("c1", "made", 3, URL_PREFIX + VIDEO_KEYS[2])]
    replaced = [(1, 0), (1, 0), (1, 2)]
    retained = [(2, 0), (1, 1), (1, None), (None, 9)]
    data_dir = catalog_of(
        collections=PLAYLISTS,
        videos=VIDEOS,
        collection_video=entries(*replaced, *retained),
        datasources=make_rows(
            "id valid old_video_id", ("good", 1, None), ("dead", 0, 1), ("made", 1, 2)
        ),
        collection_datasource=make_rows(LINK_COLUMNS, *links),
    )
    with stopped_at("entry_archive"):
        old_model_retirement(spark, data_dir, out_dir)
    assert "collection_video" not in list_datasets(out_dir)
    assert to_multiset(old_model_retirement(spark, data_dir, out_dir)) == to_multiset(
        [
            (0, 2, 1, "keep"),
            (1, 0, 1, "keep"),
            (2, 1, 0, "keep_file"),
            (3, 0, 0, "retire"),
        ]
    )
    archive_df = spark.read.parquet(f"{out_dir}/entry_archive")
    output_catalog = Catalog(spark, out_dir)
    assert to_multiset(archive_df.select("collection_id", "video_id")) == to_multiset(
        replaced
    )
    assert to_multiset(
        output_catalog["collection_video"].select("collection_id", "video_id")
    ) == to_multiset(retained)
    assert old_model_retirement(spark, out_dir).filter("entries_archived > 0").isEmpty()
