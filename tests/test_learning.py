"""Tests for model quality on held-out data and for rescoring with a saved model."""

import random
from collections import defaultdict
from datetime import datetime
from unittest.mock import patch

import numpy as np
import pytest

from tests.compare import to_multiset
from tests.tables import read_table, make_rows
from tunewright.learning import classifier
from tunewright.learning.image_failures import image_failure_model
from tunewright.learning.video_tracks import (
    generate_track_candidates,
    video_track_matcher,
)
from tunewright.learning.wiki_review import wiki_review_model
from tunewright.sources.catalog import Catalog
from tunewright.sources.outputs import Output


def roc_area(labelled_scores):
    positives, negatives = (
        np.array([p for p, label in labelled_scores if label == target])
        for target in (True, False)
    )
    return (
        (positives[:, None] > negatives) + (positives[:, None] == negatives) / 2
    ).mean()


@pytest.mark.parametrize(
    ("job", "least_area"), [(image_failure_model, 0.75), (wiki_review_model, 0.7)]
)
def test_classifiers_meet_minimum_auc_on_held_out_rows(
    spark, samples, out_dir, job, least_area
):
    data_dir = str(samples / "sf0.1")
    scores = job(spark, data_dir, out_dir).collect()
    labelled_scores = [row[-2:] for row in scores if row[-1] is not None]
    assert len(labelled_scores) >= 200 and roc_area(labelled_scores) >= least_area

    metrics = Output(spark, out_dir).latest("quality").first()
    assert metrics.roc_area == pytest.approx(roc_area(labelled_scores), abs=0.002)
    assert metrics.mean_probability == pytest.approx(metrics.positive_share, abs=0.05)
    with patch.object(classifier, "train", side_effect=AssertionError):
        assert to_multiset(
            job(spark, data_dir, model_dir=f"{out_dir}/model/v000001")
        ) == to_multiset(scores)


def test_scores_tasks_of_any_status_without_training_data(spark, catalog_of):
    task = {
        "action_id": "FETCH_IMAGE",
        "created_at": datetime(2020, 7, 20),
        "task_detail": "{",
    }
    tasks = [
        {**task, "id": str(status), "status": status}
        for status in ("complete", "incomplete", None)
    ]
    scores_df = image_failure_model(spark, catalog_of(crawl_tasks=tasks))
    assert to_multiset(scores_df) == to_multiset(
        [("complete", 0.5, False), ("incomplete", 0.5, True), ("None", 0.5, None)]
    )


def test_matcher_meets_minimum_accuracy_on_held_out_videos(spark, samples, out_dir):
    data_dir = str(samples / "sf0.1")
    tracks = [track for track in read_table(data_dir, "tracks") if track["valid"] == 1]
    track_names = {track["id"]: (track["title"], track["artist"]) for track in tracks}
    sources = read_table(data_dir, "datasources")
    labels_by_video = defaultdict(set)
    for source in sources:
        if source["track_id"] in track_names:
            labels_by_video[source["old_video_id"]].add(track_names[source["track_id"]])

    scores = video_track_matcher(spark, data_dir, out_dir).collect()
    assert sorted(row.video_id for row in scores) == sorted(
        video["id"]
        for video in read_table(data_dir, "videos")
        if video["created_at"] is None or video["created_at"] >= datetime(2018, 5, 1)
    )
    for row in scores:
        assert row.labelled == (row.video_id in labels_by_video)
        assert (
            row.confidence is None if row.track_id is None else 0 <= row.confidence <= 1
        )
    is_correct = [
        track_names.get(row.track_id) in labels_by_video[row.video_id]
        for row in scores
        if row.labelled
    ]
    assert len(is_correct) >= 100 and np.mean(is_correct) >= 0.85

    out = Output(spark, out_dir)
    assert out.latest("quality").first().accuracy == pytest.approx(np.mean(is_correct))
    predictions = {
        row.video_id: row.track_id for row in scores if row.track_id is not None
    }
    assert to_multiset(
        out.latest("track_assignments").select("id", "track_id")
    ) == to_multiset(
        (source["id"], predictions[source["old_video_id"]])
        for source in sources
        if not source["track_id"] and source["old_video_id"] in predictions
    )


def test_matcher_handles_edge_case_titles(spark, awkward):
    scores = video_track_matcher(spark, awkward).collect()
    assert len(scores) == len({row.video_id for row in scores}) > 0


def test_candidates_cover_all_tracks_with_same_title(spark, catalog_of):
    artists = {"t1": "Ana", "t2": "Bo Li", "t3": "Cy"}
    titles = ["Ana Hello World", "Bo Li Hello World", "Cy Hello World", "Hello World"]
    tracks = [(track, "Hello World", artist, 1) for track, artist in artists.items()]
    tables = {
        "tracks": make_rows("id title artist valid", *tracks),
        "videos": make_rows("id title", *enumerate(titles)),
    }
    catalog = Catalog(spark, catalog_of(**tables))
    candidates_df = generate_track_candidates(
        catalog, catalog["videos"].withColumnRenamed("id", "video_id")
    )
    expected = [*enumerate(artists), *[(3, track) for track in artists]]
    assert to_multiset(candidates_df.select("video_id", "track_id")) == to_multiset(
        expected
    )


def make_playlist_tables(april_videos, may_videos=()):
    """Build playlist tables from per-playlist lists of video IDs added in April and May 2020."""
    entries = [
        (playlist, video, datetime(2020, month, 1))
        for month, videos_by_playlist in ((4, april_videos), (5, may_videos))
        for playlist, videos in enumerate(videos_by_playlist)
        for video in videos
    ]
    return {
        "collection_video": make_rows("collection_id video_id created_at", *entries),
        "collections": [
            {"id": i, "uuid": str(i), "valid": 1, "user_valid": 1}
            for i in range(len(april_videos))
        ],
        "videos": [
            {"id": video, "valid": 1} for video in {entry[1] for entry in entries}
        ],
    }
