"""Predict image crawl failures from URL features."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lower, regexp_extract, regexp_replace, trim, when

from tunewright.curation.images import COMPLETE, FAILED, get_image_tasks
from tunewright.functions.values import timestamp_ntz_literal
from tunewright.learning.classifier import (
    quality,
    load_or_train_model,
    tokens,
    with_probability,
)
from tunewright.rules import CrawlRules
from tunewright.sources.catalog import Catalog
from tunewright.sources.outputs import Output

URL_PARTS_PATTERN = r"^(?:([a-z]+)://)?([^/?#:]*)([^?#]*)(?:\?([^#]*))?"


def extract_url_tokens(url: Column) -> Column:
    """Extract URL features: scheme, host, file type, query parameter names and whitespace flags."""
    scheme, host, path, query = (
        regexp_extract(lower(trim(url)), URL_PARTS_PATTERN, group)
        for group in (1, 2, 3, 4)
    )
    return tokens(
        scheme=scheme,
        host=host,
        file_type=regexp_extract(path, r"\.(\w+)$", 1),
        parameters=regexp_replace(query, "=[^&]*", ""),
        padded=url != trim(url),
        spaced=path.contains(" "),
    )


def image_failure_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    score_from: datetime = datetime(2020, 7, 20),
    model_dir: str | None = None,
    rules: CrawlRules = CrawlRules(),
) -> DataFrame:
    """Predict each image task's failure probability so editors can replace risky URLs early.

    ``failed`` is the actual outcome, or null if the task has not finished.
    """
    out = Output(spark, out_dir)
    status = col("status")
    tasks = get_image_tasks(Catalog(spark, data_dir)["crawl_tasks"], rules).select(
        col("id").alias("task_id"),
        "created_at",
        extract_url_tokens(col("image_url")).alias("tokens"),
        when(status.isin(COMPLETE, FAILED), status == FAILED).alias("failed"),
    )
    is_train = col("created_at") < timestamp_ntz_literal(score_from)
    model = load_or_train_model(out, tasks.filter(is_train), "failed", model_dir)
    scored = with_probability(model, tasks.filter(~is_train), "failure_probability")
    scores = out.save(
        "scores", scored.select("task_id", "failure_probability", "failed")
    )
    out.save("quality", quality(scores, "failure_probability", "failed"))
    return scores
