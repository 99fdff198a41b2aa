"""Validate worksheet rows to find those the curation jobs would skip or misread."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_max,
    coalesce,
    col,
    count_if,
    explode,
    get,
    lit,
    lower,
    size,
    trim,
    when,
)

from tunewright.curation.images import MISSING
from tunewright.curation.wiki import (
    ADDED,
    ITEM_KEY_COLUMNS,
    NOTE_HEADER,
    REJECTED,
    is_reviewed_edit,
    build_sheet_note,
    wiki_items,
)
from tunewright.functions.text import is_blank
from tunewright.session import materialize, run_concurrently
from tunewright.sources.catalog import Catalog
from tunewright.sources.outputs import Output
from tunewright.sources.worksheets import (
    ALBUM_PAGE,
    ALL_FIELDS,
    EDIT_FIELDS,
    HEADER_ROW,
    KINDS,
    PAGE_KINDS,
    WIKI_KINDS,
    header_for_field,
    is_kind,
    value_by_kind,
    required_headers,
    with_fields,
)


def validate_rows(catalog: Catalog) -> DataFrame:
    """Return worksheet rows with a ``problems`` array, which is empty for valid rows.

    A sheet missing a required header yields only row 1, which is synthesized if absent. Blank data
    rows are dropped.
    """
    sheet_rows = catalog["sheet_rows"].filter(is_kind(*KINDS))
    headers = sheet_rows.filter(col("row_no") == HEADER_ROW).select("sheet", "cells")
    sheets = (
        sheet_rows.select("sheet", "kind", "sheet_date")
        .distinct()
        .join(headers, "sheet", "left")
    )
    validated_headers = sheets.withColumns(
        {"row_no": lit(HEADER_ROW), "cells": coalesce("cells", array())}
    ).select(*sheet_rows.columns, _check_header().alias("problems"))

    rows = with_fields(sheet_rows, ALL_FIELDS).filter(
        (col("row_no") > HEADER_ROW) & col("usable") & (array_max("cells") != "")
    )
    items = wiki_items(catalog, *WIKI_KINDS).select(
        *ITEM_KEY_COLUMNS, lit(True).alias("item_exists")
    )
    artists = catalog["artists"].select(
        col("uuid").alias("artist_uuid"), lit(True).alias("artist_exists")
    )
    return (
        rows.withColumn("target", value_by_kind({kind: kind.table for kind in KINDS}))
        .join(items, ITEM_KEY_COLUMNS, "left")
        .join(artists, "artist_uuid", "left")
        .select(*sheet_rows.columns, _check_data_row().alias("problems"))
        .unionByName(validated_headers)
    )


def worksheet_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the worksheets before the jobs run and return one row per problem for editors.

    Saves ``problem_rows``, including their cells, and ``clean_rows``, the valid data rows of sheets
    that have all required headers.
    """
    validated = materialize(validate_rows(Catalog(spark, data_dir)))
    output = Output(spark, out_dir)
    is_clean = size("problems") == 0
    clean_rows = validated.filter(is_clean & (col("row_no") > HEADER_ROW)).drop(
        "problems"
    )
    problem_rows, _ = run_concurrently(
        spark,
        lambda: output.save("problem_rows", validated.filter(~is_clean)),
        lambda: output.save("clean_rows", clean_rows),
    )
    return problem_rows.select("sheet", "row_no", explode("problems").alias("problem"))


def note_column_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find wiki sheets where writing notes to the fixed note column would overwrite other data.

    Returns the conflicting column's header (null if missing or blank) and the number of non-empty
    data cells that would be overwritten.
    """
    sheet_rows = Catalog(spark, data_dir)["sheet_rows"].filter(is_kind(*WIKI_KINDS))
    note_cell = get(
        "cells", value_by_kind({kind: kind.note_position for kind in WIKI_KINDS}) - 1
    )
    is_header = col("row_no") == HEADER_ROW
    return (
        with_fields(sheet_rows, EDIT_FIELDS)
        .filter(col("usable") & build_sheet_note().isNotNull() & (note_cell != ""))
        .groupBy("sheet")
        .agg(
            F.max(when(is_header, note_cell)).alias("header"),
            count_if(~is_header).alias("cells_lost"),
        )
        .filter(~col("header").eqNullSafe(NOTE_HEADER))
    )


def _check_header() -> Column:
    required = required_headers()
    occurrences = size(F.filter("cells", lambda cell: array_contains(required, cell)))
    return (
        when(size(array_except(required, "cells")) > 0, lit(["missing_header"]))
        .when(occurrences > size(required), lit(["duplicate_header"]))
        .otherwise(array())
    )


def _check_data_row() -> Column:
    key = col("item_key")
    is_page_sheet = is_kind(*PAGE_KINDS)
    is_wiki_sheet = is_kind(*WIKI_KINDS)
    is_image_request = is_page_sheet & (col("image_flag") == MISSING)
    checks = {
        "too_long": size("cells") > col("header_length"),
        "blank_key": is_blank(key),
        "unknown_key": ~is_blank(key) & col("item_exists").isNull(),
        "odd_flag": is_page_sheet
        & _matches_only_after_normalizing(col("image_flag"), MISSING),
        "no_image_url": is_image_request & is_blank(col("image_url")),
        "unknown_artist": is_image_request & col("artist_exists").isNull(),
        "odd_memo": is_wiki_sheet
        & _matches_only_after_normalizing(col("memo"), ADDED, REJECTED),
        "incomplete_edit": is_wiki_sheet
        & col("memo").isin(ADDED, REJECTED)
        & ~is_reviewed_edit(),
    }
    problems = array_compact(
        array(*[when(condition, name) for name, condition in checks.items()])
    )
    is_repeated_header = (key == header_for_field("item_key")) | (
        key == ALBUM_PAGE.pasted_key
    )
    return when(is_repeated_header, lit(["repeated_header"])).otherwise(problems)


def _matches_only_after_normalizing(cell: Column, *expected_values: str) -> Column:
    """Return whether the cell matches an expected value only after trimming and lowercasing."""
    return ~cell.isin(*expected_values) & lower(trim(cell)).isin(*expected_values)
