"""Helpers for inspecting which columns a job shuffles with automatic broadcast joins disabled."""

from contextlib import contextmanager
from unittest.mock import patch

from tests.settings import NO_BROADCAST_CONF, configured


def get_shuffle_columns(df) -> list[set[str]]:
    """Return the column names of each shuffle in the physical plan of ``df``."""

    def walk_plan(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.initialPlan()
        if node.nodeName() == "Exchange":
            yield set(node.schema().fieldNames())
        children = node.children()
        for i in range(children.size()):
            yield from walk_plan(children.apply(i))

    return list(walk_plan(df._jdf.queryExecution().executedPlan()))


@contextmanager
def noted_shuffles(spark):
    """Yield a list that records the shuffle columns of every DataFrame written or checkpointed."""
    shuffles, df_class = [], type(spark.range(0))
    original_write = df_class.write.fget
    original_checkpoint = df_class.checkpoint

    def record_shuffles(df):
        shuffles.extend(get_shuffle_columns(df))
        return df

    with (
        configured(spark, NO_BROADCAST_CONF),
        patch.object(
            df_class, "write", property(lambda df: original_write(record_shuffles(df)))
        ),
        patch.object(
            df_class, "checkpoint", lambda df: original_checkpoint(record_shuffles(df))
        ),
    ):
        yield shuffles


def get_job_shuffle_columns(spark, job, data_dir: str) -> list[set[str]]:
    """Return the columns of every shuffle in a job, including those in its result's plan."""
    with noted_shuffles(spark) as shuffles:
        result_shuffles = get_shuffle_columns(job(spark, data_dir))
    return shuffles + result_shuffles


def count_shuffles_with_columns(shuffles, *columns: str) -> int:
    """Count the shuffles that include all of the given columns."""
    return sum(shuffle_columns.issuperset(columns) for shuffle_columns in shuffles)
