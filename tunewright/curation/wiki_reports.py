"""Audit trail, conflict and coverage reports for wiki edits."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    grouping,
    lit,
    map_contains_key,
    max_by,
    struct,
    when,
)

from tunewright.curation.wiki import (
    ADDED,
    ITEM_KEY_COLUMNS,
    REJECTED,
    aggregate_edits,
    is_editable,
    wiki_edits,
    wiki_items,
    wiki_url,
)
from tunewright.functions.json_docs import members
from tunewright.operators.joins import lookup_join
from tunewright.operators.ranking import with_row_number
from tunewright.sources.catalog import Catalog
from tunewright.sources.outputs import Output
from tunewright.sources.worksheets import WIKI_KINDS


def build_edit_history(catalog: Catalog) -> DataFrame:
    """Return one row per edit of an existing item, with its version, URLs and validity period.

    Edits get a global row number and are self-joined on it to find the previous and next edit.
    This avoids sorting a skewed item with millions of edits in a single task.
    """
    projected_edits = wiki_edits(catalog["sheet_rows"]).select(
        *ITEM_KEY_COLUMNS,
        "sheet",
        "row_no",
        "sheet_date",
        struct("memo", "url_to_add").alias("edit"),
    )
    edits = with_row_number(
        projected_edits, [*ITEM_KEY_COLUMNS, "sheet", "row_no"], "no"
    )
    edit_no = col("no")
    item_bounds = edits.groupBy(*ITEM_KEY_COLUMNS).agg(
        F.min(edit_no).alias("first_no"),
        F.max(edit_no).alias("last_no"),
        F.min(when(col("edit.memo") == ADDED, edit_no)).alias("first_added_no"),
    )
    previous_edits = edits.select(
        (edit_no + 1).alias("no"), col("edit").alias("earlier_edit")
    )
    next_edits = edits.select(
        (edit_no - 1).alias("no"), col("sheet_date").alias("later_date")
    )
    joined = edits.join(previous_edits, "no", "left").join(next_edits, "no", "left")
    url_before = when(edit_no == col("first_no"), col("stored_url")).otherwise(
        _wiki_url_after_edit(col("earlier_edit"), col("first_added_no") < edit_no)
    )
    return lookup_join(
        joined,
        item_bounds.join(_get_stored_wiki_links(catalog), ITEM_KEY_COLUMNS),
        ITEM_KEY_COLUMNS,
    ).select(
        "sheet",
        "row_no",
        *ITEM_KEY_COLUMNS,
        (edit_no - col("first_no") + 1).alias("version"),
        "edit.memo",
        url_before.alias("url_before"),
        _wiki_url_after_edit(col("edit"), col("first_added_no") <= edit_no).alias(
            "url_after"
        ),
        col("sheet_date").alias("valid_from"),
        when(edit_no < col("last_no"), col("later_date")).alias("valid_to"),
    )


def wiki_edit_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save an audit trail of wiki edits, with each item's URL before and after each edit."""
    return Output(spark, out_dir).save(
        "wiki_edit_history", build_edit_history(Catalog(spark, data_dir))
    )


def wiki_coverage_by_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each artist's tracks and albums with a wiki link, before and after the edits."""
    catalog = Catalog(spark, data_dir)
    # The long summaries are not needed here, so blank them to reduce shuffle size.
    edits = wiki_edits(catalog["sheet_rows"]).withColumn("content_to_add", lit(""))
    url_before = col("stored_url")
    url_after = when(col("edits").isNull(), url_before).otherwise(
        _wiki_url_after_edit(col("last"), col("any_added"))
    )
    return (
        _get_stored_wiki_links(catalog)
        .join(aggregate_edits(edits), ITEM_KEY_COLUMNS, "left")
        .select(
            "target",
            "artist",
            (~url_before.isin("", REJECTED)).alias("was_covered"),
            (~url_after.isin("", REJECTED)).alias("is_covered"),
            (url_after == REJECTED).alias("is_rejected"),
        )
        .groupingSets([["target", "artist"], ["target"]], "target", "artist")
        .agg(
            when(grouping("artist") == 1, "total").otherwise("artist").alias("level"),
            struct(
                count("*").alias("item_count"),
                count_if("was_covered").alias("covered_before"),
                count_if("is_covered").alias("covered_after"),
                count_if("is_rejected").alias("rejected_after"),
                (count_if("is_covered") / count("*")).alias("coverage"),
            ).alias("counts"),
        )
        .select("target", "level", "artist", "counts.*")
    )


def wiki_edit_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items given conflicting wiki URLs on the same day, where row order breaks the tie.

    A rejection counts as the URL ``not ok``. The result includes that day's winning edit.
    """
    edits = wiki_edits(Catalog(spark, data_dir)["sheet_rows"]).filter(
        col("item_key") != ""
    )
    url = when(col("memo") == ADDED, col("url_to_add")).otherwise(REJECTED)
    edits_by_url = edits.groupBy(*ITEM_KEY_COLUMNS, "sheet_date", url.alias("url")).agg(
        count("*").alias("edits"), F.max(struct("sheet", "row_no")).alias("place")
    )
    return (
        edits_by_url.groupBy(*ITEM_KEY_COLUMNS, "sheet_date")
        .agg(
            F.sum("edits").alias("edits"),
            count("*").alias("urls"),
            F.max("place")["sheet"].alias("winning_sheet"),
            F.max("place")["row_no"].alias("winning_row_no"),
            max_by("url", "place").alias("winning_url"),
        )
        .filter(col("urls") > 1)
    )


def _get_stored_wiki_links(catalog: Catalog) -> DataFrame:
    """Return all tracks and albums with only the parts of ``info`` that determine the wiki URL."""
    info = col("info")
    return wiki_items(catalog, *WIKI_KINDS).select(
        *ITEM_KEY_COLUMNS,
        "artist",
        wiki_url(info).alias("stored_url"),
        is_editable(info).alias("editable"),
        map_contains_key(members(info), "wiki_url").alias("has_url_key"),
    )


def _wiki_url_after_edit(edit: Column, any_added: Column) -> Column:
    """Return an item's wiki URL after an edit, given whether any edit so far was ``added``."""
    url = when(edit["memo"] == ADDED, edit["url_to_add"]).when(
        any_added | col("has_url_key"), REJECTED
    )
    return when(col("editable"), url)
