"""Test that pending URL reports shuffle only the rows that can affect their result."""

import re
from unittest.mock import patch

import pytest

from tests.settings import NO_BROADCAST_CONF, configured
from tests.tables import RECENT_TIMESTAMP, URL_PREFIX, make_rows
from tunewright.jobs import JOBS
from tunewright.migration import entries

MATCHED, VARIANT, UNKNOWN = KEYS = [letter * 11 for letter in "abc"]


@pytest.fixture
def three_videos(catalog_of) -> str:
    return catalog_of(
        collections=make_rows("id uuid valid user_valid", (1, "p", 1, 1)),
        videos=make_rows(
            "id filename valid", *[(i, "uploads/" + KEYS[i], 1) for i in range(3)]
        ),
        collection_video=make_rows(
            "collection_id video_id created_at",
            *[(1, i, RECENT_TIMESTAMP) for i in range(3)]
        ),
        datasources=make_rows(
            "id source_uri track_id valid",
            ("s", URL_PREFIX + MATCHED, "t", 1),
            ("v", "https://v.example/" + VARIANT, "t", 1),
        ),
        tracks=make_rows("id title artist valid", ("t", "Intro", "Ana", 1)),
        releases=make_rows("track_name track_artist valid", ("Intro", "Ana", 1)),
    )


def get_checked_and_reported_keys(
    spark, job_name: str, data_dir: str
) -> list[set[str]]:
    """Return the video keys a job checks against playlist links, and those in its result."""
    with patch.object(entries, "unlinked", wraps=entries.unlinked) as unlinked_spy:
        result_df = JOBS[job_name](spark, data_dir)
    return [
        {row.youtube_url.removeprefix(URL_PREFIX) for row in df.collect()}
        for df in (unlinked_spy.call_args.args[0], result_df)
    ]


def test_variant_sources_check_only_entries_with_variant_match(spark, three_videos):
    assert (
        get_checked_and_reported_keys(spark, "variant_url_sources", three_videos)
        == [{VARIANT}] * 2
    )


def test_exact_and_folded_matches_share_one_releases_scan(spark, three_videos):
    with configured(spark, NO_BROADCAST_CONF):
        best_sources_df = JOBS["best_source_folded"](spark, three_videos)
        assert best_sources_df.collect() == [(URL_PREFIX + MATCHED, "s", "s", "same")]
    plan = (
        best_sources_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert len(re.findall(r"FileScan parquet \[track_name", plan)) == 1


def test_unmatched_urls_skip_entries_with_source(spark, three_videos):
    assert (
        get_checked_and_reported_keys(spark, "unmatched_urls", three_videos)
        == [{VARIANT, UNKNOWN}] * 2
    )
