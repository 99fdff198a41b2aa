"""Tests for loading exported worksheet ranges. The malformed lines are synthetic."""

import json
import os
from datetime import date

from tests.compare import to_multiset
from tests.tables import SQL_INJECTION_TEXT
from tunewright.sources.outputs import Output
from tunewright.sources.sheet_exports import load_sheet_exports


def write_export(path, *lines, age=0):
    path.parent.mkdir(exist_ok=True)
    path.write_text("\n".join(lines))
    os.utime(path, (1000 - age, 1000 - age))


def make_range_json(range_name, *values):
    return json.dumps({"range": range_name, "majorDimension": "ROWS", "values": values})


def test_ranges_expand_to_numbered_rows_keeping_latest_export(spark, tmp_path):
    quoted_sheet_name = "'2020-08-03 Bo''s track_wiki'"
    write_export(
        tmp_path / "in" / "old.json",
        make_range_json(f"{quoted_sheet_name}!A1:Z3", ["id", "memo"], [], ["stale"]),
        make_range_json("2020-08-04_notes!A7", ["", "x"]),
        age=60,
    )
    write_export(
        tmp_path / "in" / "new.json",
        make_range_json(f"{quoted_sheet_name}!A3:Z", [SQL_INJECTION_TEXT, "", 12]),
        "",
    )
    sheet_fields = ("2020-08-03 Bo's track_wiki", "track_wiki", date(2020, 8, 3))
    assert to_multiset(load_sheet_exports(spark, str(tmp_path / "in"))) == to_multiset(
        [
            (*sheet_fields, 1, ["id", "memo"]),
            (*sheet_fields, 2, []),
            (*sheet_fields, 3, [SQL_INJECTION_TEXT, "", "12"]),
            ("2020-08-04_notes", "other", date(2020, 8, 4), 7, ["", "x"]),
        ]
    )


def test_invalid_lines_are_quarantined(spark, tmp_path, out_dir):
    reason_by_line = {
        '{"range": "2020-08-03_a!A1", "values": [["cut': "not a JSON range",
        make_range_json("2020-08-03_a!A1", "flat"): "not a JSON range",
        make_range_json(
            "2020-08-03_a!H1", ["note"]
        ): "the range does not start in column A",
        make_range_json(
            "2020-13-45_a!A1", ["id"]
        ): "the sheet's name does not start with a date",
    }
    write_export(tmp_path / "in" / "bad.json", *reason_by_line)
    assert load_sheet_exports(spark, str(tmp_path / "in"), out_dir).isEmpty()
    assert (
        dict(Output(spark, out_dir).latest("unplaced_ranges").collect())
        == reason_by_line
    )
