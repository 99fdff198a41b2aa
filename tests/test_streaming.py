"""Each stream matches its batch equivalent despite out-of-order input and a restart."""

import random
import time
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import pytest

from tests.compare import assert_matches_sql, to_multiset, fetch_sql_rows
from tests.settings import NO_BROADCAST_CONF, configured
from tests.tables import make_df, read_table, make_rows, sheet, write_table
from tunewright.curation import sql as curation
from tunewright.migration import sql as migration
from tunewright.sources.outputs import Output
from tunewright.steps.sql import URL_WINNERS
from tunewright.streaming.launch import stream
from tunewright.streaming.sessions import build_edit_session_stream
from tunewright.streaming.tables import AppendOnlyTable, UpsertTable, read_table_stream


@pytest.fixture
def streamed(spark, awkward, tmp_path, out_dir):
    """Return a function that streams ``awkward`` tables, randomly split into two micro-batches.

    The second micro-batch fails after writing ``dataset`` but before Spark commits it to the
    checkpoint, so it is replayed on restart.
    """

    def run_stream(stream_name, dataset, *tables):
        def write_input_split(split):
            for table in tables:
                indexed_rows = list(enumerate(read_table(awkward, table)))
                split_rows = [
                    row
                    for i, row in indexed_rows
                    if random.Random(row.get("sheet", i)).randrange(2) == split
                ]
                write_table(
                    tmp_path / "in" / table / f"{split}.parquet", table, split_rows
                )

        original_write = Output.write

        def write_then_fail(out, name, df, partition_by=()):
            stored_df = original_write(out, name, df, partition_by)
            if name.startswith(f"{dataset}/"):
                raise InterruptedError("staged stop")
            return stored_df

        write_input_split(0)
        stream(spark, stream_name, awkward, str(tmp_path / "in"), out_dir)
        write_input_split(1)
        with patch.object(Output, "write", write_then_fail):
            with pytest.raises(Exception, match="staged stop"):
                stream(spark, stream_name, awkward, str(tmp_path / "in"), out_dir)
        return stream(spark, stream_name, awkward, str(tmp_path / "in"), out_dir)

    return run_stream


def test_playlist_links(streamed, awkward):
    links_df = streamed("playlist_links", "playlist_links", "collection_video")
    assert_matches_sql(links_df, awkward, migration.PLAYLIST_LINKS)


def test_new_sources(streamed, awkward):
    sources_df = streamed("new_sources", "new_sources", "collection_video")
    assert_matches_sql(sources_df, awkward, migration.NEW_SOURCES, ["ext"])


def test_best_sources(streamed, awkward):
    assert_matches_sql(
        streamed("best_source", "best_sources", "datasources"), awkward, URL_WINNERS
    )


def test_wiki_edits(streamed, awkward):
    items_df = streamed("wiki_edits", "edited_items", "sheet_rows")
    assert_matches_sql(items_df, awkward, curation.EDITED_ITEMS, ["info"])


def test_image_requests(streamed, awkward):
    tasks = streamed("image_requests", "image_tasks", "sheet_rows").collect()
    unqueued_sql = curation.select(
        "SELECT artist_uuid, image_url FROM requests EXCEPT SELECT object_id, url FROM fetches"
    )
    assert to_multiset(task[:2] for task in tasks) == to_multiset(
        fetch_sql_rows(awkward, unqueued_sql)
    )
    assert len({task.id for task in tasks}) == len(tasks) > 0


def test_failed_images(streamed, awkward):
    alerts_df = streamed("failed_images", "image_alerts", "sheet_rows", "crawl_tasks")
    failures_sql = curation.select(
        f"SELECT {', '.join(alerts_df.columns)} FROM failures"
    )
    assert_matches_sql(alerts_df, awkward, failures_sql)


def test_crawl_hours(spark, streamed, awkward, out_dir):
    hourly_df = streamed("crawl_hourly", "crawl_hours", "crawl_tasks")
    status_counts = defaultdict(Counter)
    undated_tasks = []
    for task in read_table(awkward, "crawl_tasks"):
        if task["created_at"] is None:
            undated_tasks.append(task.values())
        else:
            status_counts[task["created_at"].replace(minute=0), task["action_id"]][
                task["status"]
            ] += 1
    expected = []
    for group_key, counts in status_counts.items():
        completed = counts["complete"]
        failed = counts["incomplete"]
        failure_rate = failed / (completed + failed) if completed + failed else None
        expected.append((*group_key, counts.total(), completed, failed, failure_rate))
    assert to_multiset(hourly_df) == to_multiset(expected)
    assert to_multiset(spark.read.parquet(f"{out_dir}/undated_tasks/*")) == to_multiset(
        undated_tasks
    )


def test_edit_sessions(streamed, awkward):
    sessions_df = streamed(
        "playlist_edit_sessions", "edit_sessions", "collection_video"
    )
    entries = [
        (entry["collection_id"], entry["created_at"], entry["video_id"])
        for entry in read_table(awkward, "collection_video")
    ]
    expected_sessions = []
    for entry in sorted((e for e in entries if None not in e[:2]), key=lambda e: e[:2]):
        prev_playlist_id, prev_created_at, _ = (
            expected_sessions[-1][-1] if expected_sessions else (None, None, None)
        )
        if entry[0] != prev_playlist_id or entry[1] - prev_created_at > timedelta(
            minutes=30
        ):
            expected_sessions.append([])
        expected_sessions[-1].append(entry)
    assert to_multiset(sessions_df) == to_multiset(
        (
            *session[0][:2],
            session[-1][1],
            len(session),
            len({video_id for *_, video_id in session} - {None}),
        )
        for session in expected_sessions
    )


def test_late_entry_merges_two_sessions_in_running_stream(spark, tmp_path, out_dir):
    def write_entries(*minute_offsets):
        start = datetime(2020, 1, 1, 0, 29)
        rows = [
            {"collection_id": 1, "created_at": start + timedelta(minutes=m)}
            for m in minute_offsets
        ]
        write_table(
            tmp_path / "in" / f"{time.time_ns()}.parquet", "collection_video", rows
        )

    write_entries(0, 60)
    entries_df = read_table_stream(spark, str(tmp_path / "in"), "collection_video")
    session_stream = build_edit_session_stream(entries_df, Output(spark, out_dir))
    assert [row.entries for row in session_stream.catch_up().collect()] == [1, 1]
    write_entries(30)
    (query,) = session_stream.start(processingTime="1 second")
    query.processAllAvailable()
    query.stop()
    assert [row.entries for row in session_stream.current().collect()] == [3]


def test_upsert_table_skips_batches_before_latest_snapshot(spark, out_dir):
    batches = [[("a", 0), ("a", 1), (None, 0)], [("b", 1)], [("a", 2)], [(None, 3)]]
    batch_dfs = [make_df(spark, "key value", [*rows, ("z", 9)]) for rows in batches]
    table = UpsertTable(
        Output(spark, out_dir), "t", batch_dfs[0].schema, ["key"], rewrite_every=3
    )
    assert table.read().isEmpty()
    for batch_id in (0, 1, 2, 2, 3):
        table.commit(batch_dfs[batch_id], batch_id)
    assert to_multiset(table.read()) == to_multiset(
        [("a", 2), ("b", 1), (None, 3), ("z", 9)]
    )
    assert to_multiset(table.read(before=1)) == to_multiset([*batches[0], ("z", 9)])
    assert not any("batch0000000001" in file for file in table.read().inputFiles())


def test_key_lookup_prunes_buckets_and_avoids_shuffle(spark, out_dir):
    batch_dfs = [spark.range(start, 300, 3) for start in range(3)]
    with configured(spark, {"spark.sql.shuffle.partitions": "10", **NO_BROADCAST_CONF}):
        table = AppendOnlyTable(
            Output(spark, out_dir), "t", batch_dfs[0].schema, divided_by=["id"]
        )
        for batch_id, batch_df in enumerate(batch_dfs):
            table.commit(batch_df, batch_id)
        result_df = table.read(keys=spark.range(7, 8))
        assert to_multiset(result_df) == to_multiset([(7,)])
        assert (
            "ShuffleQueryStage"
            not in result_df._jdf.queryExecution().executedPlan().toString()
        )
    assert len(result_df.inputFiles()) == 3 and len(table.read().inputFiles()) == 30

    reopened_table = AppendOnlyTable(
        table.out, "t", table.schema, rewrite_every=4, divided_by=["id"]
    )
    assert reopened_table.commit_unseen(spark.range(299, 301), 3, ["id"]).count() == 1
    assert len(reopened_table.read(keys=spark.range(7, 8)).inputFiles()) == 1
    assert (
        reopened_table.read().count() == 301
        and reopened_table.read(keys=spark.range(0)).isEmpty()
    )


def test_incremental_batch_reads_only_state_for_its_date(
    spark, catalog_of, tmp_path, out_dir
):
    def write_input(table, rows):
        write_table(tmp_path / "in" / table / f"{time.time_ns()}.parquet", table, rows)

    def make_failed_task_rows(task_id, day):
        task = (task_id, "FETCH_IMAGE", "a1", "incomplete", datetime(2020, 6, day))
        return make_rows("id action_id object_id status created_at", task)

    def read_and_record_files(out, *args):
        df = original_read(out, *args)
        input_files.update(df.inputFiles())
        return df

    data_dir = catalog_of(artists=[{"uuid": "a1"}])
    days = range(1, 21)
    input_files, original_read = set(), Output.read
    image_request = ["b1", "a1", "missing", "url"]
    write_input(
        "sheet_rows",
        [row for day in days for row in sheet("album_page", image_request, day=day)],
    )
    write_input(
        "crawl_tasks",
        [row for day in days for row in make_failed_task_rows(f"old{day}", day)],
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "40"}):
        stream(spark, "failed_images", data_dir, str(tmp_path / "in"), out_dir)
    write_input("crawl_tasks", make_failed_task_rows("new", 5))
    with patch.object(Output, "read", read_and_record_files):
        alerts_df = stream(
            spark, "failed_images", data_dir, str(tmp_path / "in"), out_dir
        )
    assert alerts_df.count() == 21
    for state_dir in (
        "requested_artists/batch0000000000",
        "failed_fetches/batch0000000000",
    ):
        assert sum(state_dir in file for file in input_files) == 1
        assert len(list(Path(out_dir, state_dir).rglob("*.parquet"))) > 10


def test_resuming_table_without_checkpoint_raises(spark, tmp_path, out_dir):
    (tmp_path / "in" / "crawl_tasks").mkdir(parents=True)
    Path(out_dir, "crawl_hours", "batch0000000000").mkdir(parents=True)
    with pytest.raises(FileNotFoundError, match="_progress"):
        stream(spark, "crawl_hourly", "unused", str(tmp_path / "in"), out_dir)
