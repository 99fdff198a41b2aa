"""Tests that dumps round-trip losslessly. The malformed records are synthetic."""

import random

import pytest

from tests.compare import to_multiset
from tests.settings import configured
from tests.tables import SQL_INJECTION_TEXT, make_rows
from tunewright.sources.catalog import Catalog
from tunewright.sources.dumps import load_dump, read_dump, write_dump
from tunewright.sources.outputs import Output


def test_arbitrary_text_round_trips_across_file_splits(spark, catalog_of, tmp_path):
    rng = random.Random(5)
    texts = [
        None,
        "",
        " ",
        "\\N",
        "\\",
        "\\n",
        '"',
        '""',
        "#",
        "uuid",
        "x" * 300_000,
        SQL_INJECTION_TEXT,
    ]
    texts += [
        "".join(rng.choices('\\\\\\Nnt0"\t\r\n\0\x1a\x85\ufeff é', k=6))
        for _ in range(300)
    ]
    rows = [(text, other, text) for text, other in zip(texts, reversed(texts))]
    rows += [("", "", ""), (" ", " ", " "), ("uuid", "name", "square_image_url")]
    data_dir = catalog_of(artists=make_rows("uuid name square_image_url", *rows))
    artists_df = Catalog(spark, data_dir)["artists"]
    write_dump(artists_df.repartition(2), str(tmp_path / "dump"))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "50k"}):
        loaded_df = load_dump(spark, str(tmp_path / "dump"), table="artists")
    assert to_multiset(loaded_df) == to_multiset((*row, "loaded") for row in rows)


def test_numbers_and_timestamps_round_trip(spark, awkward, tmp_path):
    videos_df = Catalog(spark, awkward)["videos"]
    write_dump(videos_df, str(tmp_path / "dump"))
    records_df = read_dump(spark, str(tmp_path / "dump"), videos_df.schema)
    assert to_multiset(records_df) == to_multiset(
        (*row, None, None) for row in videos_df.collect()
    )


def test_malformed_records_are_quarantined_with_reason(spark, tmp_path, out_dir):
    dump_path = tmp_path / "releases.tsv"
    lines = [
        "track_name\ttrack_artist\tvalid",
        "a\t\\N\t1",
        "b\tB\tunknown",
        "c\tC",
        "d\tD\t1\t2",
    ]
    dump_path.write_text("\n".join(lines))
    load_dump(spark, str(dump_path), out_dir, "releases")
    out = Output(spark, out_dir)
    assert to_multiset(out.latest("releases")) == to_multiset([("a", None, 1)])
    assert to_multiset(
        out.latest("releases_quarantine").select("record", "reason")
    ) == to_multiset(
        zip(lines[2:], ["valid is not of type int", "not 3 fields", "not 3 fields"])
    )


def test_rejects_dump_with_mismatched_header(spark, tmp_path, out_dir):
    (tmp_path / "dump").mkdir()
    (tmp_path / "dump" / "right.tsv").write_text(
        "track_name\ttrack_artist\tvalid\na\tA\t1\n"
    )
    (tmp_path / "dump" / "wrong.tsv").write_text(
        "track_artist\ttrack_name\tvalid\nA\ta\t1\n"
    )
    with pytest.raises(ValueError, match="wrong.tsv"):
        load_dump(spark, str(tmp_path / "dump"), out_dir, "releases")
    assert not Output(spark, out_dir).folder.exists("releases")
