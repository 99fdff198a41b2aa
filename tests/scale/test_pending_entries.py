"""Test that entries are checked against their playlist's links without an extra shuffle."""

from unittest.mock import patch

import pytest

from tests.compare import assert_matches_sql, to_multiset
from tests.shuffles import count_shuffles_with_columns, get_job_shuffle_columns
from tests.tables import make_df
from tunewright.jobs import JOBS
from tunewright.migration.entries import pending_playlist_entries
from tunewright.migration.sql import PENDING_ENTRIES
from tunewright.operators import membership
from tunewright.operators.changes import union_all
from tunewright.steps.migration import sorted_entries


@pytest.mark.parametrize("limit", [0, 2, 100])
def test_membership_handles_duplicates_nulls_and_skewed_owners(spark, limit):
    pairs = [("a", 1), ("a", 1), ("b", 1), ("b", 2), ("b", 3), ("b", None), (None, 1)]
    probe_pairs = [
        (owner, member)
        for owner in ("a", "b", "c", None)
        for member in (1, 1, 3, 4, None)
    ]
    with patch.object(membership, "LIST_ROWS", limit):
        index = membership.Membership(make_df(spark, "owner member", pairs))
    assert all(len(row["_members"] or ()) <= limit for row in index.lists().collect())
    joined_df = make_df(spark, "owner member", probe_pairs).join(
        index.lists(), "owner", "left"
    )
    expected = [(*pair, pair in pairs and None not in pair) for pair in probe_pairs]
    assert to_multiset(union_all(index.flag(joined_df, "found"))) == to_multiset(
        expected
    )


def test_pending_entries_match_sql_for_skewed_playlists(spark, awkward):
    with patch.object(membership, "LIST_ROWS", 3):
        assert_matches_sql(
            pending_playlist_entries(spark, awkward), awkward, PENDING_ENTRIES
        )


@pytest.mark.parametrize(
    ("job", "times"), [(pending_playlist_entries, 2), (sorted_entries, 3)]
)
def test_entry_shuffle_count(spark, awkward, job, times):
    assert (
        count_shuffles_with_columns(
            get_job_shuffle_columns(spark, job, awkward), "rank"
        )
        == times
    )


@pytest.mark.parametrize(
    "name",
    [
        "approx_migration_sizing",
        "best_source_per_url",
        "variant_url_sources",
        "best_source_folded",
        "unmatched_urls",
    ],
)
def test_pending_url_jobs_never_shuffle_entries_with_collection_uuid(
    spark, awkward, name
):
    shuffles = get_job_shuffle_columns(spark, JOBS[name], awkward)
    assert count_shuffles_with_columns(shuffles, "collection_uuid", "video_id") == 0
    assert count_shuffles_with_columns(shuffles, "collection_uuid", "youtube_url") == 0


@pytest.mark.parametrize("named", [0, 1000])
def test_isolates_few_skewed_playlists_without_shuffling_all_links(
    spark, awkward, named
):
    with patch.multiple(membership, LIST_ROWS=3, NAMED_OWNERS=named, create=True):
        shuffles = get_job_shuffle_columns(spark, sorted_entries, awkward)
        assert_matches_sql(sorted_entries(spark, awkward), awkward, PENDING_ENTRIES)
    hash_shuffles = [columns for columns in shuffles if "_hash" in columns]
    assert (hash_shuffles == [{"_hash", "count"}]) == bool(named)


def test_aggregated_links_are_shuffled_only_for_entry_join(spark, awkward):
    assert (
        count_shuffles_with_columns(
            get_job_shuffle_columns(spark, JOBS["best_source_per_url"], awkward),
            "_members",
        )
        == 1
    )
