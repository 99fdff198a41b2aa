import json
from datetime import date

import pytest

from tests.tables import RECENT_TIMESTAMP
from tunewright.cli import COMMANDS, build_parser, main
from tunewright.sources.outputs import Output


def test_applies_rule_options_and_writes_result(spark, catalog_of, out_dir, capsys):
    data_dir = catalog_of(
        collections=[{"id": 1, "uuid": "c1", "valid": 1, "user_valid": 1}],
        videos=[{"id": 1, "filename": "uploads/key", "valid": 1}],
        collection_video=[
            {"collection_id": 1, "video_id": 1, "created_at": RECENT_TIMESTAMP}
        ],
    )
    options = ["--cutoff", "2019-12-31", "--url-prefix", "v/", "--show", "1"]
    main(
        [
            "pending_playlist_entries",
            "--data-dir",
            data_dir,
            "--out-dir",
            out_dir,
            *options,
        ]
    )
    assert (
        Output(spark, out_dir).latest("pending_playlist_entries").first().youtube_url
        == "v/key"
    )
    assert "v/key" in capsys.readouterr().out


def test_accepts_json_edits_as_arguments(spark, catalog_of, out_dir):
    data_dir = catalog_of(
        datasources=[{"id": "s", "cdn": "c1", "ext": '{"a": 1, "b": 1}'}]
    )
    edits = ["remove:a", "replace:b=@cdn", "set:c=2.5"]
    main(
        [
            "source_json_patch",
            "--data-dir",
            data_dir,
            "--out-dir",
            out_dir,
            "--edits",
            *edits,
        ]
    )
    ext = Output(spark, out_dir).latest("datasources").first().ext
    assert json.loads(ext) == {"b": "c1", "c": 2.5}


def test_parses_list_date_and_database_options(tmp_path):
    def parse_command(command):
        return build_parser().parse_args([*command.split(), "--out-dir", "out"])

    assert parse_command(
        "one_user_migration --data-dir in --user-ids 4 5"
    ).user_ids == [4, 5]
    daily_args = parse_command(
        "daily_curation_run --data-dir in --first-date 2020-06-01"
    )
    assert daily_args.first_date == date(2020, 6, 1)
    # Dummy credentials for this test.
    config_path = tmp_path / "database.json"
    config_path.write_text(
        '{"url": "jdbc:mysql://db.example/catalog", "password": "made-up"}'
    )
    database = parse_command(f"snapshot_database --database {config_path}").database
    assert database.properties == {"password": "made-up"} and "made-up" not in repr(
        database
    )


def test_every_command_has_help(capsys):
    parser = build_parser()
    for name in COMMANDS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "--out-dir" in capsys.readouterr().out
