"""Every job handles empty tables and avoids physical plan operators that do not scale."""

import re
from collections import defaultdict
from unittest.mock import patch

import pytest

from tests.ahead import started_ahead
from tests.settings import NO_BROADCAST_CONF, configured
from tests.tables import write_tables
from tunewright.jobs import JOBS
from tunewright.steps.curation import get_tasks_for_day

UNSCALABLE_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|Coalesce 1"
)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def run_with_plans(spark):
    """Yield a function that runs a job in an isolated session with auto-broadcast disabled.

    The function returns the result rows and the physical plans of the result and of every
    DataFrame the job wrote or checkpointed.
    """
    plans_by_session = defaultdict(list)
    df_class = type(spark.range(0))
    original_write = df_class.write.fget
    original_checkpoint = df_class.checkpoint

    def record_plan(df):
        plans_by_session[df.sparkSession].append(get_executed_plan(df))
        return df

    def run_job(job_name, data_dir):
        session = spark.newSession()
        with configured(session, NO_BROADCAST_CONF):
            rows = record_plan(JOBS[job_name](session, data_dir)).collect()
        return rows, "\n".join(plans_by_session.pop(session))

    with (
        patch.object(
            df_class, "write", property(lambda df: original_write(record_plan(df)))
        ),
        patch.object(
            df_class, "checkpoint", lambda df: original_checkpoint(record_plan(df))
        ),
    ):
        yield run_job


@pytest.fixture(scope="module")
def runs(request, run_with_plans, tmp_path_factory, awkward):
    data_dirs = {
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
        "awkward": awkward,
    }

    def run_case(case_id):
        job_name, dataset = case_id.split("-")
        return run_with_plans(job_name, data_dirs[dataset])

    with started_ahead(request, run_case) as futures:
        yield futures


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_sample):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_executed_plan(JOBS["best_source_per_url"](spark, small_sample))
    scans = {
        re.search(r"(\w+)\.parquet", scan)[1]: scan
        for scan in re.findall("FileScan.*", plan)
    }
    assert len(scans) == plan.count("FileScan") == 8
    assert "GreaterThan(created_at,2019-06-28T00:00)" in scans["collection_video"]
    assert "ext:string" not in scans["collection_video"]
    assert (
        "EqualNullSafe(valid,1)" in scans["tracks"] and "lyrics" not in scans["tracks"]
    )


def test_get_tasks_for_day_pushes_down_range_filter(spark, awkward):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_executed_plan(get_tasks_for_day(spark, awkward))
    assert (
        plan.count("FileScan") == 1
        and "GreaterThanOrEqual(created_at,2020-06-09T00:00)" in plan
    )
