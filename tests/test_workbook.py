"""Tests for on-demand worksheet reports and their export as cell ranges."""

import json
from datetime import date, datetime
from pathlib import Path

import pytest

from tests.compare import to_multiset
from tests.tables import SQL_INJECTION_TEXT, make_rows, sheet
from tunewright.curation.workbook import export_workbook
from tunewright.plans.daily_curation import daily_curation_run
from tunewright.rules import CrawlRules
from tunewright.sources.outputs import Output
from tunewright.sources.sheet_exports import load_sheet_exports

FIRST, SECOND, BROKEN = (f"2020-06-0{day}_single_page" for day in (1, 2, 3))
TRACKS = [
    (f"t{i:03d}", "=1+1", "", SQL_INJECTION_TEXT if i % 2 else None) for i in range(250)
]


@pytest.fixture
def data_dir(catalog_of):
    retry_task = ("retry", "FETCH_IMAGE", "a1", "incomplete", datetime(2020, 6, 9))
    return catalog_of(
        tracks=make_rows("id title artist lyrics", *TRACKS),
        artists=make_rows("uuid name", ("a1", "Ana")),
        crawl_tasks=make_rows("id action_id object_id status created_at", retry_task),
        sheet_rows=[
            *sheet("single_page", *[[track[0]] for track in reversed(TRACKS)]),
            *sheet("single_page", ["t001", "a1", "missing", "url"], day=2),
            *sheet("single_page", ["t001"], day=3, header=["trackid"]),
            *sheet("album_wiki", ["b1", "ok"], ["b1", "not ok"]),
        ],
    )


def test_export_and_load_round_trip_preserves_cells(spark, data_dir, out_dir):
    cells_df = export_workbook(spark, data_dir, out_dir, [FIRST], ["lyrics"])
    expected = list(
        enumerate([["trackid", "title", "artist", "lyrics"], *map(list, TRACKS)], 1)
    )
    assert to_multiset(cells_df) == to_multiset(
        (FIRST, "lyrics", row_no, "A1", row) for row_no, row in expected
    )
    loaded_df = load_sheet_exports(spark, f"{out_dir}/ranges/part000001")
    assert to_multiset(loaded_df.drop("kind", "sheet_date")) == to_multiset(
        (f"{FIRST} lyrics", *r) for r in expected
    )


def test_export_rejects_existing_report_but_allows_other_requests(
    spark, data_dir, out_dir
):
    export_workbook(spark, data_dir, out_dir, [SECOND, BROKEN, "absent"], ["wiki"])
    assert to_multiset(Output(spark, out_dir).latest("unserved_sheets")) == to_multiset(
        [
            (BROKEN, "wiki", "missing_header", ["TrackId"]),
            ("absent", None, "unknown", None),
        ]
    )
    with pytest.raises(FileExistsError, match=SECOND):
        export_workbook(spark, data_dir, out_dir)

    export_workbook(spark, data_dir, out_dir, tabs=["notes"])
    exported_json = "".join(
        path.read_text() for path in Path(out_dir).glob("ranges/part000002/part*")
    )
    notes = json.loads(exported_json)
    assert notes["range"] == "'2020-06-01_album_wiki'!J1"
    assert notes["values"] == [["note"], [None], ["remove wiki"]]


def test_failed_images_use_sheet_date_unless_report_day_is_set(
    spark, data_dir, out_dir
):
    def export_second_row(**kwargs):
        cells_df = export_workbook(
            spark, data_dir, None, [SECOND], ["failed_images"], **kwargs
        )
        return cells_df.filter("row_no = 2").first().cells

    report_day = date(2020, 6, 9)
    job_name = "single_page_failed_images"
    assert export_second_row() == [CrawlRules.success_message]
    assert export_second_row(report_day=report_day) == [
        "Ana",
        "a1",
        None,
        "incomplete",
        None,
    ]
    daily_curation_run(
        spark, data_dir, out_dir, [job_name], sheets=[SECOND], report_day=report_day
    )
    report_df = (
        Output(spark, out_dir).read([job_name]).select("sheet", "sheet_date", "task_id")
    )
    assert to_multiset(report_df) == to_multiset([(SECOND, date(2020, 6, 2), "retry")])
