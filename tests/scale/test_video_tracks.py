"""Test that the candidate lookup does not duplicate a video's names for every join key."""

from tests.shuffles import count_shuffles_with_columns, noted_shuffles
from tunewright.learning.video_tracks import generate_track_candidates
from tunewright.sources.catalog import Catalog


def test_names_are_not_shuffled_with_join_keys(spark, awkward):
    catalog = Catalog(spark, awkward)
    with noted_shuffles(spark) as shuffles:
        candidates_df = generate_track_candidates(
            catalog, catalog["videos"].withColumnRenamed("id", "video_id")
        )
    assert (
        candidates_df.take(1)
        and count_shuffles_with_columns(shuffles, "video_id", "key", "names") == 0
    )
