"""Catalog lookup reports for the albums and tracks listed on each page worksheet."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, last, when, zeroifnull

from tunewright.curation.wiki import (
    WIKI_COLUMNS,
    aggregate_edits,
    apply_edits_to_info,
    with_wiki_columns,
)
from tunewright.operators.joins import lookup_join
from tunewright.session import materialize, run_concurrently
from tunewright.sources.catalog import Catalog
from tunewright.sources.outputs import Output
from tunewright.sources.worksheets import (
    ALBUM_PAGE,
    KEY_FIELDS,
    SINGLE_PAGE,
    SheetKind,
    data_rows,
    is_kind,
    skipped_sheets,
)


@dataclass(frozen=True)
class ReportSpec:
    """A report's name, the sheet kind it covers, and the fields whose headers it requires."""

    name: str
    kind: SheetKind
    fields: Sequence[str]

    def publish(
        self, df: DataFrame, catalog: Catalog, out_dir: str | None
    ) -> DataFrame:
        """Write the report and its list of skipped sheets. Fail if the report already exists."""
        out = Output(catalog.spark, out_dir)
        out.require_free(self.name)
        skipped = skipped_sheets(
            catalog["sheet_rows"].filter(is_kind(self.kind)), self.fields
        )
        saved_report, _ = run_concurrently(
            catalog.spark,
            lambda: out.write(self.name, df.drop("sheet_date")),
            lambda: out.save(f"{self.name}_skipped_sheets", skipped),
        )
        return saved_report


ALBUM_WIKI_REPORT = ReportSpec("album_wiki_report", ALBUM_PAGE, KEY_FIELDS)
TRACK_WIKI_REPORT = ReportSpec("track_wiki_report", SINGLE_PAGE, KEY_FIELDS)
TRACK_LYRICS_REPORT = ReportSpec("track_lyrics_report", SINGLE_PAGE, KEY_FIELDS)
# Name of the item key column in the reports for each sheet kind.
KEY_COLUMN_BY_KIND = {ALBUM_PAGE: "uuid", SINGLE_PAGE: "track_id"}


def filter_rows_with_key(sheet_rows: DataFrame, kind: SheetKind) -> DataFrame:
    """Return the data rows of ``kind`` whose ``item_key`` is not blank or a repeated header."""
    rows = data_rows(sheet_rows.filter(is_kind(kind)), KEY_FIELDS)
    return rows.filter(~col("item_key").isin("", kind.pasted_key))


def album_wikis(catalog: Catalog) -> DataFrame:
    """Return the wiki URL and summary of each album on each album page."""
    return with_wiki_columns(_get_listed_items(catalog, ALBUM_PAGE, "info")).drop(
        "info"
    )


def track_wikis(catalog: Catalog) -> DataFrame:
    """Return the wiki URL and summary of each track, valid or not, on each single page."""
    return with_wiki_columns(_get_listed_items(catalog, SINGLE_PAGE, "info")).drop(
        "info"
    )


def track_lyrics(catalog: Catalog) -> DataFrame:
    """Return the full lyrics of each track, valid or not, on each single page."""
    return _get_listed_items(catalog, SINGLE_PAGE, "lyrics")


def build_point_in_time_wiki_report(
    catalog: Catalog, kind: SheetKind, edits: DataFrame
) -> DataFrame:
    """Build a wiki report in which each sheet reflects the ``edits`` from before its date.

    ``edits_seen`` counts those edits. Edits marked ``stored`` are already in the catalog. Edits are
    pre-aggregated by item and day, so an item's window partition has at most two rows per day.
    """
    key = KEY_COLUMN_BY_KIND[kind]
    date_col = "sheet_date"
    items = materialize(_get_listed_items(catalog, kind, "info"))
    table_edits = edits.filter(col("target") == kind.table)
    daily_edits = aggregate_edits(table_edits, [date_col, "stored"]).withColumnRenamed(
        "item_key", key
    )
    events = (
        items.select(key, date_col)
        .distinct()
        .unionByName(daily_edits, allowMissingColumns=True)
    )
    is_report = col("edits").isNull()
    is_new = ~col("stored")
    window = Window.partitionBy(key).orderBy(date_col, is_report.desc())
    states = events.withColumn("is_report", is_report).select(
        key,
        date_col,
        "is_report",
        zeroifnull(F.sum("edits").over(window)).alias("edits_seen"),
        bool_or(is_new & col("any_added")).over(window).alias("any_added"),
        last(when(is_new, col("last")), ignorenulls=True).over(window).alias("last"),
    )
    info = when(col("last").isNull(), col("info")).otherwise(apply_edits_to_info())
    snapshots = lookup_join(
        items, states.filter("is_report"), [key, date_col], "left"
    ).withColumn("info", info)
    return with_wiki_columns(snapshots).select(
        *items.drop("info").columns, *WIKI_COLUMNS, "edits_seen"
    )


def album_wiki_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the current wiki URL and summary of the albums on each album-page worksheet."""
    catalog = Catalog(spark, data_dir)
    return ALBUM_WIKI_REPORT.publish(album_wikis(catalog), catalog, out_dir)


def track_wiki_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the current wiki URL and summary of the tracks on each single-page worksheet."""
    catalog = Catalog(spark, data_dir)
    return TRACK_WIKI_REPORT.publish(track_wikis(catalog), catalog, out_dir)


def track_lyrics_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the lyrics of the tracks on each single-page worksheet."""
    catalog = Catalog(spark, data_dir)
    return TRACK_LYRICS_REPORT.publish(track_lyrics(catalog), catalog, out_dir)


def _get_listed_items(catalog: Catalog, kind: SheetKind, detail_col: str) -> DataFrame:
    """Return one row per sheet and catalog item. Keys are deduplicated and matched exactly."""
    key = KEY_COLUMN_BY_KIND[kind]
    keys = filter_rows_with_key(catalog["sheet_rows"], kind).select(
        "sheet_date", "sheet", col("item_key").alias(key)
    )
    items = catalog[kind.table].withColumnRenamed(kind.key_column, key)
    return lookup_join(keys.distinct(), items, [key]).select(
        *keys.columns, "title", "artist", detail_col
    )
