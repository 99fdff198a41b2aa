import time
from pathlib import Path

import pytest

from tests.compare import to_multiset
from tests.tables import make_df, make_rows
from tunewright.plans.runs import Run
from tunewright.session import get_checkpoint_dir, run_concurrently
from tunewright.sources.catalog import Catalog
from tunewright.sources.outputs import Output


def test_existing_report_is_never_overwritten(spark, out_dir):
    out = Output(spark, out_dir)
    out.write("report", spark.range(2))
    with pytest.raises(FileExistsError):
        out.write("report", spark.range(5))
    with pytest.raises(FileExistsError):
        out.save("report", spark.range(5))
    assert out.read(["report"]).count() == 2


def test_interrupted_write_keeps_previous_version_current(spark, out_dir):
    out = Output(spark, out_dir)
    out.save("numbers", spark.range(2))

    def write_then_fail(path):
        spark.range(1).write.parquet(path)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        out.publish(out.next_version("numbers"), write_then_fail)
    assert out.latest("numbers").count() == 2
    out.save("numbers", spark.range(3))
    assert out.latest("numbers").count() == 3
    assert out.folder.children("numbers") == ["v000001", "v000002"]


def test_append_skips_existing_keys_and_fills_missing_columns(
    spark, catalog_of, out_dir
):
    catalog = Catalog(spark, catalog_of(artists=make_rows("uuid name", ("a", "old"))))
    out = Output(spark, out_dir)
    catalog.append(
        out, "artists", make_df(spark, "uuid name", [("a", "new"), ("b", "new")])
    )
    artists_df = catalog.append(
        out, "artists", make_df(spark, "uuid extra", [("b", 1), ("c", 1)])
    )
    assert to_multiset(artists_df) == to_multiset(
        [("a", "old", None), ("b", "new", None), ("c", None, None)]
    )
    assert [out.read([part]).count() for part in out.parts("artists")] == [1, 1]


def test_output_dirs_overlay_their_input_catalog(spark, catalog_of, tmp_path):
    def read_artist_uuids(data_dir):
        return sorted(row.uuid for row in Catalog(spark, data_dir)["artists"].collect())

    def append_artist(data_dir, out_dir, artist_uuid):
        artist_df = make_df(spark, "uuid", [artist_uuid])
        Catalog(spark, data_dir).append(Output(spark, out_dir), "artists", artist_df)

    base_dir = catalog_of(
        artists=make_rows("uuid", "a", "x"), albums=make_rows("uuid", "b")
    )
    first_dir, second_dir, third_dir, branch_dir = (
        str(tmp_path / name) for name in "1234"
    )
    append_artist(base_dir, first_dir, "b")
    without_x_df = Catalog(spark, first_dir)["artists"].filter("uuid <> 'x'")
    Catalog(spark, first_dir).output(second_dir).save("artists", without_x_df)
    append_artist(second_dir, third_dir, "c")
    append_artist(third_dir, third_dir, "d")
    append_artist(base_dir, branch_dir, "e")
    assert [
        read_artist_uuids(data_dir) for data_dir in (base_dir, first_dir, third_dir)
    ] == [[*"ax"], [*"abx"], [*"abcd"]]
    assert (
        read_artist_uuids(f"{first_dir},{branch_dir}") == [*"abex"]
        and Catalog(spark, third_dir)["albums"].count() == 1
    )
    with pytest.raises(FileNotFoundError, match="artists"):
        read_artist_uuids(str(tmp_path / "nothing"))


def test_output_defaults_to_unique_dir_under_checkpoint_dir(spark):
    first_root = Output(spark).folder.root
    second_root = Output(spark).folder.root
    assert first_root != second_root and first_root.startswith(
        get_checkpoint_dir(spark)
    )


def test_run_skips_finished_steps_and_rejects_changed_parameters(spark, out_dir):
    Run(Output(spark, out_dir), batch=1).step("numbers", lambda: spark.range(2))
    resumed_run = Run(Output(spark, out_dir), batch=1)
    assert resumed_run.finished_steps() == ["numbers"]
    assert resumed_run.step("numbers", lambda: spark.range(9)).count() == 2
    with pytest.raises(ValueError, match="other parameters"):
        Run(Output(spark, out_dir), batch=2)


def test_run_rejects_output_dir_of_another_job(spark, out_dir):
    Path(out_dir, "numbers").mkdir(parents=True)
    with pytest.raises(FileExistsError):
        Run(Output(spark, out_dir), batch=1)


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(time.sleep(0.2))
        )
    assert completed


def test_catalog_rejects_unknown_tables(spark, awkward):
    with pytest.raises(KeyError):
        Catalog(spark, awkward).replace(trakcs=spark.range(1))
