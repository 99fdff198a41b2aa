"""Test that micro-batches of entries read links embedded in the playlist lookup table."""

from unittest.mock import patch

import pytest

from tests.compare import assert_matches_sql
from tests.tables import (
    RECENT_TIMESTAMP,
    URL_PREFIX,
    read_table,
    make_rows,
    write_table,
)
from tunewright.migration.sql import NEW_SOURCES, PLAYLIST_LINKS
from tunewright.operators import membership
from tunewright.sources.outputs import Output
from tunewright.streaming.buckets import LookupTable
from tunewright.streaming.launch import stream


@pytest.mark.parametrize(
    ("name", "limit"), [("playlist_links", 3), ("new_sources", 1000)]
)
def test_link_lookup_table_is_used_only_for_skewed_playlists(
    spark, awkward, tmp_path, out_dir, name, limit
):
    table = "collection_video"
    write_table(
        tmp_path / "in" / table / "all.parquet", table, read_table(awkward, table)
    )
    with patch.object(membership, "LIST_ROWS", limit):
        result_df = stream(spark, name, awkward, str(tmp_path / "in"), out_dir)
    sql = PLAYLIST_LINKS if name == "playlist_links" else NEW_SOURCES
    assert_matches_sql(result_df, awkward, sql, ["ext"])
    assert Output(spark, out_dir).folder.exists("lookups/linked_items") == (limit == 3)


def test_batches_fetch_only_new_sources_and_relevant_links(
    spark, catalog_of, tmp_path, out_dir
):
    data_dir = catalog_of(
        collections=make_rows("id uuid valid user_valid", (1, "p", 1, 1)),
        videos=make_rows(
            "id filename valid", *[(i, f"uploads/{i}___x", 1) for i in (1, 2, 3)]
        ),
        collection_datasource=make_rows(
            "collection_id datasource_id source_uri",
            ("p", "s", URL_PREFIX + "3"),
            ("p", "t", URL_PREFIX + "4"),
        ),
    )
    table = "collection_video"
    fetched_ids = []
    original_matching = LookupTable.matching

    def spy_matching(lookup_table, df):
        matched_df = original_matching(lookup_table, df)
        if "file_name" in matched_df.columns:
            fetched_ids.append(sorted(row.old_video_id for row in matched_df.collect()))
        return matched_df

    for batch_id, video_ids in enumerate([(1, 1, 3), (1, 2, 3)]):
        entries = make_rows(
            "collection_id video_id created_at",
            *[(1, v, RECENT_TIMESTAMP) for v in video_ids],
        )
        write_table(tmp_path / "in" / table / f"{batch_id}.parquet", table, entries)
        with patch.object(LookupTable, "matching", spy_matching):
            sources_df = stream(
                spark, "new_sources", data_dir, str(tmp_path / "in"), out_dir
            )
    assert sorted(row.old_video_id for row in sources_df.collect()) == [1, 2]
    assert fetched_ids == [[1], [2]]
    assert Output(spark, out_dir).latest("lookups/playlists").first()["_members"] == [
        URL_PREFIX + "3"
    ]
