"""Export reports and notes as JSON cell ranges that a spreadsheet service accepts directly.

Each line of a workbook is one range, such as ``{"range": "'2020-08-03_album_page_1 wiki'!A1",
"values": [["uuid", "title"], ...], ...}``. A report is written to a new tab named after its
worksheet, and notes to a column of the worksheet itself. Values are strings or null, never formulas
or numbers.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from string import ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    concat_ws,
    date_add,
    floor,
    format_string,
    lit,
    posexplode,
    replace,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from tunewright.curation import images, reports
from tunewright.curation.wiki import annotate_sheets
from tunewright.functions.json_docs import json_object
from tunewright.operators.changes import union_all
from tunewright.operators.joins import anti_join, semi_join
from tunewright.operators.ranking import with_row_number_per_key
from tunewright.rules import CrawlRules
from tunewright.session import materialize, create_summary_df
from tunewright.sources.catalog import Catalog
from tunewright.sources.outputs import Output
from tunewright.sources.worksheets import (
    ALBUM_PAGE,
    EDIT_FIELDS,
    HEADER_ROW,
    IMAGE_FIELDS,
    KEY_FIELDS,
    PAGE_KINDS,
    SINGLE_PAGE,
    WIKI_KINDS,
    SheetKind,
    filter_sheets,
    value_by_kind,
    match_sheets_to_readers,
)

RANGES_DATASET = "ranges"
RANGE_SCHEMA = (
    "sheet string, tab string, start_cell string, row long, values array<array<string>>"
)
ROWS_PER_RANGE = 100
NOTES_TAB = "notes"
TAB_KEY = ["sheet", "tab"]


@dataclass(frozen=True)
class TabSpec:
    """Definition of a tab for one sheet kind. The sheet must have the headers for ``fields``.

    For report tabs, ``rows`` builds the data from the catalog, sheet kind, crawl rules and report
    day. Rows are sorted by ``key``, and ``columns`` maps report headers to column names.
    """

    name: str
    kind: SheetKind
    fields: Sequence[str]
    rows: Callable[[Catalog, SheetKind, CrawlRules, Column], DataFrame] | None = None
    key: str | None = None
    columns: Mapping[str, str] | None = None


def _make_lookup_tab(
    name: str, kind: SheetKind, build_report: Callable, *headers: str
) -> TabSpec:
    key_column = reports.KEY_COLUMN_BY_KIND[kind]
    columns = dict(zip(headers, (key_column, *headers[1:])))
    return TabSpec(
        name,
        kind,
        KEY_FIELDS,
        lambda catalog, *_: build_report(catalog),
        key_column,
        columns,
    )


# Report headers, using the names editors are familiar with.
WIKI_HEADERS = ("title", "artist", "wiki_url", "wiki_content")
LYRICS_HEADERS = ("title", "artist", "lyrics")
FAILURE_COLUMNS = {
    "Artistname": "artist_name",
    "ArtistUUID": "artist_uuid",
    "Old_imageurl": "old_image_url",
    "Crawlingtask_status": "task_status",
    "artists.Imageurl": "artist_image_url",
}
TABS = (
    _make_lookup_tab("wiki", ALBUM_PAGE, reports.album_wikis, "uuid", *WIKI_HEADERS),
    _make_lookup_tab(
        "wiki", SINGLE_PAGE, reports.track_wikis, "trackid", *WIKI_HEADERS
    ),
    _make_lookup_tab(
        "lyrics", SINGLE_PAGE, reports.track_lyrics, "trackid", *LYRICS_HEADERS
    ),
    *[
        TabSpec(
            "failed_images",
            kind,
            IMAGE_FIELDS,
            images.failed_images,
            "task_id",
            FAILURE_COLUMNS,
        )
        for kind in PAGE_KINDS
    ],
    *[TabSpec(NOTES_TAB, kind, EDIT_FIELDS) for kind in WIKI_KINDS],
)


def export_workbook(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sheets: Sequence[str] | None = None,
    tabs: Sequence[str] | None = None,
    report_day: date | None = None,
    days_later: int = 0,
    rules: CrawlRules = CrawlRules(),
) -> DataFrame:
    """Export the given tabs of the given worksheets (all by default) and return their cells.

    Failed images are reported for ``report_day``, which defaults to each sheet's date plus
    ``days_later`` days. Each call appends a part to ``ranges`` and fails if an earlier call already
    wrote any of its report tabs. Sheets that are unknown or missing a header required by a tab are
    saved to ``unserved_sheets``.
    """
    selected_tabs = _select_tabs(tabs)
    output = Output(spark, out_dir)
    catalog = Catalog(spark, data_dir)
    sheet_rows = filter_sheets(catalog["sheet_rows"], sheets)
    candidate_tabs = materialize(
        match_sheets_to_readers(sheet_rows, selected_tabs, "tab")
    )
    exportable_tabs = candidate_tabs.filter(size("missing_headers") == 0)
    _check_reports_not_written(output, exportable_tabs)
    output.save(
        "unserved_sheets", _find_skipped_tabs(candidate_tabs, sheet_rows, sheets or [])
    )

    report_date = (
        date_add("sheet_date", days_later) if report_day is None else lit(report_day)
    )
    cell_dfs = (
        [_build_note_cells(sheet_rows)]
        if any(tab.name == NOTES_TAB for tab in selected_tabs)
        else []
    )
    if report_tabs := [tab for tab in selected_tabs if tab.rows]:
        cell_dfs += _build_report_cells(
            catalog.replace(sheet_rows=sheet_rows),
            report_tabs,
            exportable_tabs,
            rules,
            report_date,
        )
    path = output.publish(
        output.next_part(RANGES_DATASET), to_json_ranges(union_all(cell_dfs)).write.text
    )
    return read_cells(spark, [path])


def editor_workbook_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: CrawlRules = CrawlRules(),
) -> DataFrame:
    """Export all tabs of every worksheet, reporting failed images for the day after its date."""
    return export_workbook(spark, data_dir, out_dir, days_later=1, rules=rules)


def to_json_ranges(cells: DataFrame) -> DataFrame:
    """Serialize each run of up to ``ROWS_PER_RANGE`` consecutive rows as one JSON line."""
    block = floor((col("row_no") - 1) / ROWS_PER_RANGE)
    sheet = col("sheet")
    position_in_block = row_number().over(
        Window.partitionBy(*TAB_KEY, "block").orderBy("row_no")
    )
    title = when(col("tab") == NOTES_TAB, sheet).otherwise(concat_ws(" ", *TAB_KEY))
    escaped_title = replace(title, lit("'"), lit("''"))
    first_row = F.min("row_no")
    range_json = json_object(
        range=format_string("'%s'!%s%d", escaped_title, "column", first_row),
        values=sort_array(collect_list(struct("row_no", "cells")))["cells"],
        valueInputOption=lit("RAW"),
        sheet=sheet,
        tab=col("tab"),
        start_cell=concat("column", lit(str(HEADER_ROW))),
        row=first_row,
    )
    runs = cells.withColumn("block", block).withColumn(
        "run", col("row_no") - position_in_block
    )
    return (
        runs.groupBy(*TAB_KEY, "block", "run", "column")
        .agg(range_json.alias("line"))
        .select("line")
    )


def read_cells(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read exported ranges and explode them into rows, each with its tab's ``start_cell``."""
    ranges = spark.read.schema(RANGE_SCHEMA).json(list(paths), mode="FAILFAST")
    return ranges.select("*", posexplode("values").alias("offset", "cells")).select(
        *TAB_KEY, (col("row") + col("offset")).alias("row_no"), "start_cell", "cells"
    )


def _select_tabs(names: Sequence[str] | None) -> list[TabSpec]:
    valid_names = list(dict.fromkeys(tab.name for tab in TABS))
    names = valid_names if names is None else names
    if not names or not set(names) <= set(valid_names):
        raise ValueError(
            f"Choose one or more tabs from {valid_names}, not {list(names)}"
        )
    return [tab for tab in TABS if tab.name in names]


def _check_reports_not_written(output: Output, exportable_tabs: DataFrame) -> None:
    if existing_paths := [
        output.folder.path(part) for part in output.parts(RANGES_DATASET)
    ]:
        existing_tabs = (
            read_cells(output.spark, existing_paths)
            .filter(col("tab") != NOTES_TAB)
            .select(*TAB_KEY)
        )
        if conflict := semi_join(exportable_tabs, existing_tabs).first():
            raise FileExistsError(
                f"The tab {conflict.tab} of {conflict.sheet} will not be overwritten"
            )


def _find_skipped_tabs(
    candidate_tabs: DataFrame, sheet_rows: DataFrame, sheet_names: Sequence[str]
) -> DataFrame:
    requested_sheets = create_summary_df(
        sheet_rows.sparkSession, [(name,) for name in set(sheet_names)], "sheet string"
    )
    unknown_sheets = anti_join(requested_sheets, sheet_rows.select("sheet")).withColumn(
        "problem", lit("unknown")
    )
    tabs_missing_headers = candidate_tabs.filter(size("missing_headers") > 0).select(
        *TAB_KEY, lit("missing_header").alias("problem"), "missing_headers"
    )
    return tabs_missing_headers.unionByName(unknown_sheets, allowMissingColumns=True)


def _build_note_cells(sheet_rows: DataFrame) -> DataFrame:
    column_letter = value_by_kind(
        {kind: ascii_uppercase[kind.note_position - 1] for kind in WIKI_KINDS}
    )
    note_columns = {
        "tab": lit(NOTES_TAB),
        "column": column_letter,
        "cells": array("note"),
    }
    annotated_rows = annotate_sheets(sheet_rows).filter("usable")
    return annotated_rows.withColumns(note_columns).select(
        "sheet", "row_no", *note_columns
    )


def _build_report_cells(
    catalog: Catalog,
    tabs: Sequence[TabSpec],
    exportable_tabs: DataFrame,
    rules: CrawlRules,
    report_date: Column,
) -> list[DataFrame]:
    """Build report header rows and numbered data rows. A null key marks a single-cell message."""

    def build_header_rows(tab: TabSpec) -> DataFrame:
        matching_tabs = exportable_tabs.filter(
            (col("tab") == tab.name) & (col("kind") == tab.kind.name)
        )
        return matching_tabs.select(*TAB_KEY, lit(list(tab.columns)).alias("cells"))

    def build_data_rows(tab: TabSpec) -> DataFrame:
        column_names = list(tab.columns.values())
        key = col(tab.key)
        cells = when(key.isNull(), array(column_names[0])).otherwise(
            array(*column_names)
        )
        rows = tab.rows(catalog, tab.kind, rules, report_date).select(
            "sheet", lit(tab.name), cells, key
        )
        return rows.toDF(*TAB_KEY, "cells", "key")

    numbered_rows = with_row_number_per_key(
        materialize(union_all(map(build_data_rows, tabs))), TAB_KEY, ["key"], "row_no"
    )
    cell_dfs = [
        union_all(map(build_header_rows, tabs)).withColumn("row_no", lit(HEADER_ROW)),
        numbered_rows.withColumn("row_no", col("row_no") + HEADER_ROW).drop("key"),
    ]
    return [df.withColumn("column", lit("A")) for df in cell_dfs]
