"""Tests for fuzzy matching, playlist similarity and artist resolution. All names are fictional."""

import pytest

from tests.brute_force import edit_distance, fold_case_and_accents
from tests.compare import to_multiset, fetch_sql_rows
from tests.tables import read_table, make_rows, sheet
from tunewright.matching import sql
from tunewright.matching.artists import artist_identity_resolution
from tunewright.matching.duplicates import similar_playlists
from tunewright.matching.releases import fuzzy_release_match


@pytest.mark.parametrize("tables", ["awkward", "medium_sample"])
def test_fuzzy_match_returns_nearest_release_per_track(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    releases_by_artist = {}
    for name, artist, valid in map(dict.values, read_table(data_dir, "releases")):
        if valid == 1 and None not in (name, artist):
            releases_by_artist.setdefault(fold_case_and_accents(artist), set()).add(
                (name, artist)
            )
    nearest_by_track = {}
    for track in read_table(data_dir, "tracks"):
        title = fold_case_and_accents(track["title"] or "")
        if track["valid"] == 1 and track["artist"] is not None and len(title) >= 5:
            releases = releases_by_artist.get(
                fold_case_and_accents(track["artist"]), ()
            )
            scored = {
                (*release, edit_distance(title, fold_case_and_accents(release[0])))
                for release in releases
            }
            if (
                min_distance := min((distance for *_, distance in scored), default=0)
            ) in (1, 2):
                nearest_by_track[track["id"]] = {
                    release for release in scored if release[2] == min_distance
                }

    matches = fuzzy_release_match(spark, data_dir).collect()
    assert nearest_by_track and sorted(row.track_id for row in matches) == sorted(
        nearest_by_track
    )
    assert all(row[1:] in nearest_by_track[row.track_id] for row in matches)


def test_similar_playlists_approximates_brute_force(spark, medium_sample):
    expected = to_multiset(fetch_sql_rows(medium_sample, sql.ALL_SIMILAR_PLAYLISTS))
    actual = to_multiset(similar_playlists(spark, medium_sample))
    assert actual and not actual - expected
    assert len(expected - actual) <= 1 and all(
        similarity < 1 for *_, similarity in expected - actual
    )


def test_artist_resolution_disambiguates_namesakes_and_channels(spark, catalog_of):
    data_dir = catalog_of(
        artists=make_rows(
            "uuid name", ("ana1", "Ana"), ("ana2", "Ana"), ("bo", "Bö Li"), ("x", None)
        ),
        tracks=make_rows(
            "id title artist",
            ("t1", "Dawn", "Ana"),
            ("t2", "Dusk", "Ana"),
            ("t3", "Noon", "bo-li "),
            ("t4", "Night", "The Nameless"),
            ("t5", "Day", None),
        ),
        albums=make_rows(
            "uuid title artist", ("b1", "Hours", "the nameless"), ("b2", "Years", "Cy")
        ),
        videos=make_rows(
            "id title artist",
            (1, "Noon | Bo Li HD", "fan channel"),
            (2, "Noon", "fan channel"),
            (3, None, "Ana"),
            (4, "Holiday film", "fan channel"),
            (5, "Noon", "Cover Band"),
        ),
        releases=make_rows("track_name track_artist", ("DAWN", "Aná"), ("DAWN", "Aná")),
        sheet_rows=sheet(
            "single_page",
            ["t1", "ana2"],
            ["t1", "ana1"],
            ["t1", "ana2"],
            ["t4", "x"],
            ["t2", "gone"],
        ),
    )
    resolved_df = artist_identity_resolution(spark, data_dir)
    assert to_multiset(
        resolved_df.select("item_key", "artist_uuid", "resolution", "namesakes")
    ) == to_multiset(
        [
            ("t1", "ana2", "editor", 2),
            ("t2", None, "ambiguous", 2),
            ("t3", "bo", "name", 1),
            ("t4", "x", "editor", 1),
            ("t5", None, "no_name", 0),
            ("b1", "x", "name", 1),
            ("b2", None, "unknown", 0),
            ("1", "bo", "video_title", 0),
            ("2", "bo", "track_title", 0),
            ("3", None, "ambiguous", 2),
            ("4", None, "channel", 0),
            ("5", None, "unknown", 0),
            ('["DAWN","Aná"]', "ana2", "same_title", 2),
        ]
    )


def test_artist_resolution_prefers_canonical_names_strips_channel_suffixes_and_has_unique_keys(
    spark, catalog_of
):
    data_dir = catalog_of(
        artists=make_rows(
            "uuid name", ("ana", "Ana"), ("bo", "Bo"), ("band", "Ana Official")
        ),
        tracks=make_rows(
            "id title artist", ("t1", "Dawn", "Ana"), ("t2", "Dusk", "Ana")
        ),
        videos=make_rows(
            "id artist", (1, "BoVEVO"), (2, "Bo - Topic"), (3, "Ana Official")
        ),
        releases=make_rows(
            "track_name track_artist",
            *[("Noon", artist) for artist in ("Ana", "Bo", None)],
        ),
        sheet_rows=sheet("single_page", ["t1", "bo"]),
    )
    resolved_df = artist_identity_resolution(spark, data_dir)
    assert to_multiset(
        resolved_df.select("item_key", "artist_uuid", "resolution")
    ) == to_multiset(
        [
            ("t1", "bo", "editor"),
            ("t2", "ana", "name"),
            ("1", "bo", "name"),
            ("2", "bo", "name"),
            ("3", "band", "name"),
            ('["Noon","Ana"]', "ana", "name"),
            ('["Noon","Bo"]', "bo", "name"),
            ('["Noon",null]', None, "no_name"),
        ]
    )
