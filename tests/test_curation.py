"""Tests for the stored outputs and edge cases of the curation jobs."""

import json
from datetime import date, datetime
from itertools import product

import pytest

from tests import brute_force
from tests.compare import to_multiset, normalize_json, fetch_sql_rows
from tests.scripts import read_script_lines
from tests.settings import MANY_TASKS_CONF, configured
from tests.stops import list_datasets, stopped_at
from tests.tables import SQL_INJECTION_TEXT, make_rows, sheet
from tunewright.curation import sql
from tunewright.curation.backlog import curation_backlog, curation_cover_plan
from tunewright.curation.crawl_queue import image_retry_tasks
from tunewright.curation.images import album_page_failed_images, album_page_image_tasks
from tunewright.curation.reports import track_lyrics, track_lyrics_report
from tunewright.curation.scripts import image_task_script, wiki_update_script
from tunewright.curation.validation import worksheet_validation
from tunewright.curation.wiki import track_wiki_update, wiki_sheet_notes
from tunewright.curation.wiki_reports import wiki_edit_history
from tunewright.rules import CrawlRules
from tunewright.sources.catalog import Catalog
from tunewright.sources.outputs import Output
from tunewright.sources.worksheets import worksheet_import


def test_report_preserves_values_lists_skipped_sheets_and_rejects_overwrite(
    spark, catalog_of, out_dir
):
    lyrics = {"t1": SQL_INJECTION_TEXT, "t2": "", "t3": None}
    data_dir = catalog_of(
        tracks=make_rows("id lyrics", *lyrics.items()),
        sheet_rows=sheet("single_page", ["t1"], ["t1"], ["t2"], ["t3"], ["T1"], [])
        + sheet("single_page", ["t1"], day=2, header=["trackid"])
        + sheet("single_page", ["t1"], day=3)[1:],
    )
    track_lyrics_report(spark, data_dir, out_dir)
    out = Output(spark, out_dir)
    assert to_multiset(
        out.read(["track_lyrics_report"]).select("track_id", "lyrics")
    ) == to_multiset(lyrics.items())
    skipped_df = out.latest("track_lyrics_report_skipped_sheets").select(
        "sheet", "missing_headers"
    )
    assert to_multiset(skipped_df) == to_multiset(
        (f"2020-06-0{day}_single_page", ["TrackId"]) for day in (2, 3)
    )
    with pytest.raises(FileExistsError):
        track_lyrics_report(spark, data_dir, out_dir)


def test_duplicate_requests_create_separate_tasks_and_rerun_is_idempotent(
    spark, catalog_of, out_dir
):
    request = ["b1", "a1", "missing", SQL_INJECTION_TEXT]
    data_dir = catalog_of(
        sheet_rows=sheet("album_page", request, request), crawl_tasks=[{"id": "stored"}]
    )
    rules = CrawlRules(action_id="GET", priority=5, requested_by="desk")
    first_df, second_df = (
        album_page_image_tasks(spark, data_dir, out_dir, rules) for _ in range(2)
    )
    assert to_multiset(first_df) == to_multiset(second_df)
    queue = Catalog(spark, out_dir)["crawl_tasks"].collect()
    assert len(queue) == len({task.id for task in queue}) == 3
    task = first_df.first()
    assert (task.action_id, task.priority) == ("GET", 5)
    assert json.loads(task.task_detail) == {
        "url": SQL_INJECTION_TEXT,
        "object_type": "artist",
        "when_exists": "replace",
        "PIC": "desk",
    }


def test_sheet_without_same_day_failures_gets_success_message(spark, catalog_of):
    request = ["b1", "a1", "missing", "url"]
    data_dir = catalog_of(
        artists=make_rows("uuid name", ("a1", "Ana")),
        crawl_tasks=make_rows(
            "id action_id object_id status created_at",
            (
                "late",
                "FETCH_IMAGE",
                "a1",
                "incomplete",
                datetime(2020, 6, 1, 23, 59, 59),
            ),
        ),
        sheet_rows=sheet("album_page", request, request)
        + sheet("album_page", request, day=2)
        + sheet("album_page", day=3)
        + sheet("album_page", request, day=4, header=["albumuuid"]),
    )
    report_df = album_page_failed_images(
        spark, data_dir, rules=CrawlRules(success_message="fine")
    )
    assert [(row.task_id, row.artist_name) for row in sorted(report_df.collect())] == [
        ("late", "Ana"),
        (None, "fine"),
        (None, "fine"),
    ]


def test_retries_are_queued_once_and_abandoned_images_are_reported(
    spark, catalog_of, out_dir
):
    failed_task = {
        "action_id": "FETCH_IMAGE",
        "status": "incomplete",
        "task_detail": '{"url": "u"}',
    }
    tasks = [
        {
            **failed_task,
            "id": f"task{i}",
            "object_id": artist,
            "created_at": datetime(2020, 6, 1),
        }
        for i, artist in enumerate(["a1", "a1", "a2", "a2", "a2"])
    ]
    data_dir = catalog_of(crawl_tasks=tasks, artists=make_rows("uuid", ["a1"], ["a2"]))
    for _ in range(2):
        image_retry_tasks(spark, data_dir, out_dir)
    out = Output(spark, out_dir)
    retries_df = (
        Catalog(spark, out_dir)["crawl_tasks"].filter("status IS NULL").drop("id")
    )
    assert to_multiset(retries_df) == to_multiset(
        [("FETCH_IMAGE", "a1", '{"url": "u"}', 99, None, None)]
    )
    assert to_multiset(out.latest("abandoned_images")) == to_multiset(
        [("a2", None, "u", 3, "task4")]
    )


def replay_edit(info, memo, url, content):
    """Apply one wiki edit to ``info`` with the same semantics as its two SQL statements."""
    if info is not None and not info.endswith("}"):
        return info
    document = json.loads(info or "null")
    if document is not None:
        document.pop("wiki", None)
        if "wiki_url" in document:
            document["wiki_url"] = "not ok"
    if memo == "added":
        document = {**(document or {}), "wiki": {"brief": content}, "wiki_url": url}
    return None if document is None else json.dumps(document)


def test_aggregated_edits_match_sequential_replay(spark, catalog_of):
    initial_infos = [
        None,
        "{}",
        '{"wiki_url": null}',
        '{"n": 1.0, "wiki": 1, "wiki_url": "v"}',
        "[]",
        '{"cut',
    ]
    sequences = [
        memos
        for size in range(4)
        for memos in product(["added", "not ok"], repeat=size)
    ]
    cases = dict(zip(map(str, range(999)), product(initial_infos, sequences)))
    edits = [
        [key, memos[step], f"url{step}", SQL_INJECTION_TEXT * step]
        for step in range(3)
        for key, (_, memos) in cases.items()
        if step < len(memos)
    ]
    data_dir = catalog_of(
        tracks=[{"id": key, "info": info} for key, (info, _) in cases.items()],
        sheet_rows=sheet("track_wiki", *edits[100:], day=2)
        + sheet("track_wiki", *edits[:100]),
    )

    def get_wiki_url(info):
        return json.loads(info).get("wiki_url") if info and info.endswith("}") else None

    infos = {key: info for key, (info, _) in cases.items()}
    expected_history = []
    for key, *edit in edits:
        before, infos[key] = infos[key], replay_edit(infos[key], *edit)
        expected_history.append((key, get_wiki_url(before), get_wiki_url(infos[key])))

    result = track_wiki_update(spark, data_dir).collect()
    assert {row.id: normalize_json(row.info) for row in result} == {
        key: normalize_json(info) for key, info in infos.items()
    }
    with configured(spark, MANY_TASKS_CONF):
        history = sorted(wiki_edit_history(spark, data_dir).collect())
    assert [
        (row.item_key, row.url_before, row.url_after) for row in history
    ] == expected_history


def test_notes_are_written_only_after_snapshot_is_stored(spark, catalog_of, out_dir):
    tracks = [
        ("t1", "la", None),
        ("t2", "li", "[]"),
        ("t3", "lo", '{ "untouched": 1 }'),
    ]
    data_dir = catalog_of(
        tracks=make_rows("id lyrics info", *tracks),
        sheet_rows=sheet(
            "track_wiki", *[[key, "added", "u", "c"] for key in ("t1", "t2", "gone")]
        ),
    )
    with stopped_at("tracks"):
        track_wiki_update(spark, data_dir, out_dir)
    assert not list_datasets(out_dir) & {"tracks", "track_wiki_sheets"}

    track_wiki_update(spark, data_dir, out_dir)
    out = Output(spark, out_dir)
    edited_track = ("t1", "la", '{"wiki":{"brief":"c"},"wiki_url":"u"}')
    assert to_multiset(
        out.latest("tracks").select("id", "lyrics", "info")
    ) == to_multiset([edited_track, *tracks[1:]])
    failed_df = out.latest("track_wiki_failed_edits").select("item_key", "outcome")
    assert to_multiset(failed_df) == to_multiset(
        [("t2", "unusable_info"), ("gone", "unknown_key")]
    )
    assert out.latest("track_wiki_sheets").count() == 4


def test_note_overwrites_only_the_note_cell(spark, catalog_of):
    row_with_note = ["t3", "ok", "", "", "", "", "", "old note"]
    rows = [
        ["t1", "not ok"],
        ["t2", "added", "", "", "e", "f", "g", "old", "i"],
        row_with_note,
    ]
    notes = sorted(
        wiki_sheet_notes(
            spark, catalog_of(sheet_rows=sheet("track_wiki", *rows))
        ).collect()
    )
    assert [(row.applied, row.cells) for row in notes[1:]] == [
        (False, ["t1", "not ok", "", "", "", "", "", "remove wiki"]),
        (True, ["t2", "added", "", "", "e", "f", "g", "wiki added", "i"]),
        (False, row_with_note),
    ]
    assert notes[0].cells[7] == "note"


def test_scripts_have_one_statement_per_line_in_sheet_order(spark, awkward, out_dir):
    with configured(spark, MANY_TASKS_CONF):
        updates = sorted(wiki_update_script(spark, awkward, out_dir).collect())
        inserts = sorted(image_task_script(spark, awkward, out_dir).collect())
    for table in ("tracks", "albums"):
        expected = [row.statement for row in updates if row.target == table]
        assert (
            expected and read_script_lines(out_dir, f"{table}_wiki_script") == expected
        )
    for kind in ("album_page", "single_page"):
        expected = [row.statement for row in inserts if kind in row.sheet]
        assert (
            expected and read_script_lines(out_dir, f"{kind}_task_script") == expected
        )


def test_import_and_validation_quarantine_invalid_rows(spark, catalog_of, out_dir):
    clean_row = ["t1", "ok"]
    overlong_row = ["t1", "ok", "", "", "spare"]
    data_dir = catalog_of(
        tracks=[{"id": "t1"}],
        sheet_rows=sheet("track_wiki", clean_row, overlong_row, []),
    )
    worksheet_import(spark, data_dir, out_dir)
    worksheet_validation(spark, data_dir, out_dir)
    out = Output(spark, out_dir)
    assert out.folder.exists("worksheet_rows/v000001/kind=track_wiki")
    assert to_multiset(
        out.latest("overlong_rows").select("cells", "extra_cells")
    ) == to_multiset([(overlong_row, 1)])
    problems_df = out.latest("problem_rows").select("cells", "problems")
    assert to_multiset(problems_df) == to_multiset([(overlong_row, ["too_long"])])
    assert to_multiset(out.latest("clean_rows").select("cells")) == to_multiset(
        [[clean_row]]
    )


def test_track_reports_can_read_backlog_sheets(spark, small_sample, out_dir):
    backlog_df = curation_backlog(
        spark, small_sample, out_dir, size=5, sheet_date=date(2020, 8, 6)
    )
    sheets_df = Output(spark, out_dir).latest("backlog_sheets")
    report_df = track_lyrics(Catalog(spark, small_sample).replace(sheet_rows=sheets_df))
    expected = [
        (f"2020-08-06_backlog_{row.gap}", row.track_id) for row in backlog_df.collect()
    ]
    assert len(expected) == 10 and to_multiset(
        report_df.select("sheet", "track_id")
    ) == to_multiset(expected)


@pytest.mark.parametrize("tables", ["awkward", "medium_sample"])
def test_cover_plan_matches_greedy_max_coverage(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = brute_force.greedy_max_coverage(
        fetch_sql_rows(data_dir, sql.UNCURATED_REACH), 20
    )
    plan = curation_cover_plan(spark, data_dir).collect()
    assert expected and to_multiset(plan) == to_multiset(
        (rank, track, gain, sum(gain for _, gain in expected[:rank]))
        for rank, (track, gain) in enumerate(expected, 1)
    )
