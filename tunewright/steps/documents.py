"""Preview the effect of each wiki edit operation on the ``info`` JSON of every track and album."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tunewright.curation.wiki import (
    ITEM_KEY_COLUMNS,
    REJECTED,
    WIKI_COLUMNS,
    wiki_items,
    with_wiki_columns,
)
from tunewright.functions.json_docs import Edit, apply_edits
from tunewright.sources.catalog import Catalog
from tunewright.sources.worksheets import WIKI_KINDS


def get_stored_wikis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the currently stored wiki URL and summary of each item."""
    return with_wiki_columns(wiki_items(Catalog(spark, data_dir), *WIKI_KINDS)).select(
        *ITEM_KEY_COLUMNS, *WIKI_COLUMNS
    )


def get_initial_infos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the base document for an add edit: ``info``, or an empty object if it is null."""
    return _preview_info(spark, data_dir, coalesce("info", lit("{}")))


def without_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``info`` with the wiki summary removed."""
    return _preview_info(
        spark, data_dir, apply_edits(col("info"), [Edit("remove", "wiki")])
    )


def with_links_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``info`` with the wiki URL marked as rejected, only where a URL exists."""
    return _preview_info(
        spark,
        data_dir,
        apply_edits(col("info"), [Edit("replace", "wiki_url", REJECTED)]),
    )


def with_all_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``info`` with the wiki URL set to rejected, as after a reverted add edit."""
    return _preview_info(
        spark, data_dir, apply_edits(col("info"), [Edit("set", "wiki_url", REJECTED)])
    )


def _preview_info(spark: SparkSession, data_dir: str, info_expr: Column) -> DataFrame:
    return wiki_items(Catalog(spark, data_dir), *WIKI_KINDS).select(
        *ITEM_KEY_COLUMNS, info_expr.alias("info")
    )
