"""Test that a single join splits entries into archived and retained rows."""

from unittest.mock import patch

from tests.compare import assert_matches_sql
from tests.shuffles import count_shuffles_with_columns, get_job_shuffle_columns
from tunewright.migration.retirement import old_model_retirement
from tunewright.migration.sql import VIDEO_OUTCOMES
from tunewright.operators import membership


def test_full_entry_rows_are_shuffled_once(spark, awkward):
    assert (
        count_shuffles_with_columns(
            get_job_shuffle_columns(spark, old_model_retirement, awkward), "rank", "ext"
        )
        == 1
    )


def test_retirement_matches_sql_for_skewed_playlists(spark, awkward):
    with patch.object(membership, "LIST_ROWS", 3):
        assert_matches_sql(
            old_model_retirement(spark, awkward), awkward, VIDEO_OUTCOMES
        )
