"""Test that single-pass sessionization and the slot-based path for skewed playlists agree."""

import random
from datetime import timedelta
from unittest.mock import patch

import pytest

from tests.compare import to_multiset
from tests.shuffles import count_shuffles_with_columns, noted_shuffles
from tests.tables import RECENT_TIMESTAMP, make_df, make_rows, write_table
from tunewright.sources.outputs import Output
from tunewright.streaming import sessions
from tunewright.streaming.tables import read_table_stream

COLUMNS = "collection_id video_id created_at"
GAP = timedelta(minutes=30)


@pytest.mark.parametrize("pass_rows", [20, 1000])
def test_only_skewed_playlists_use_slot_join(spark, tmp_path, out_dir, pass_rows):
    rng, step = random.Random(4), GAP / 3
    entries = [
        (
            rng.choice([1, 1, 1, 2, 3]),
            rng.choice([1, 2, None]),
            RECENT_TIMESTAMP + rng.randrange(300) * step,
        )
        for _ in range(90)
    ]
    for batch_id in range(2):
        rows = make_rows(COLUMNS, *entries[batch_id::2])
        write_table(tmp_path / "in" / f"{batch_id}.parquet", "collection_video", rows)
    stream_df = read_table_stream(
        spark, str(tmp_path / "in"), "collection_video", maxFilesPerTrigger=1
    )
    with patch.object(sessions, "PASS_ROWS", pass_rows), noted_shuffles(
        spark
    ) as shuffles:
        sessions_df = sessions.build_edit_session_stream(
            stream_df, Output(spark, out_dir), GAP
        ).catch_up()
    activity_df = sessions.aggregate_slot_activity(
        make_df(spark, COLUMNS, entries), GAP
    )
    assert to_multiset(sessions_df) == to_multiset(
        sessions.sessionize(activity_df, GAP)
    )
    assert (count_shuffles_with_columns(shuffles, "slot", "session_start") > 0) == (
        pass_rows == 20
    )
