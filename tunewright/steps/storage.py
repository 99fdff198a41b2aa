"""Individual read and write steps. Write steps return the data read back from storage."""

from pyspark.sql import DataFrame, SparkSession

from tunewright.curation.images import build_requested_tasks
from tunewright.curation.reports import track_lyrics
from tunewright.curation.scripts import build_wiki_statements
from tunewright.curation.wiki import (
    WIKI_COLUMNS,
    annotate_sheets,
    build_info_changes,
    wiki_edits,
    apply_info_changes,
    with_wiki_columns,
)
from tunewright.sources.catalog import Catalog
from tunewright.sources.outputs import Output
from tunewright.sources.worksheets import (
    ALBUM_PAGE,
    ALBUM_WIKI,
    PAGE_KINDS,
    data_rows,
    is_kind,
)


def get_page_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the page worksheets, using headers as column names and padding short rows with nulls."""
    sheet_rows = Catalog(spark, data_dir)["sheet_rows"]
    return data_rows(sheet_rows.filter(is_kind(*PAGE_KINDS)), ALBUM_PAGE.required)


def source_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``datasources`` table with its declared schema."""
    return Catalog(spark, data_dir)["datasources"]


def write_lyrics_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the lyrics report, including sheet dates, as a new immutable dataset."""
    return Output(spark, out_dir).write(
        "dated_lyrics", track_lyrics(Catalog(spark, data_dir))
    )


def write_wiki_sheets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a new version of all wiki worksheets with the notes added to their cells."""
    sheet_rows = Catalog(spark, data_dir)["sheet_rows"]
    return Output(spark, out_dir).save(
        "sheet_rows", annotate_sheets(sheet_rows).select(*sheet_rows.columns)
    )


def write_wiki_script(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the track and album wiki edits to a single SQL script and return its lines."""
    statements = build_wiki_statements(Catalog(spark, data_dir)["sheet_rows"])
    lines = statements.orderBy("sheet", "row_no", "step").select("statement")
    return spark.read.text(
        Output(spark, out_dir).save_lines("wiki_script", lines)
    ).toDF("statement")


def append_image_tasks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the image tasks from all page worksheets to the crawl queue and return the queue."""
    catalog = Catalog(spark, data_dir)
    tasks = build_requested_tasks(catalog["sheet_rows"])
    return catalog.append(Output(spark, out_dir), "crawl_tasks", tasks)


def apply_album_edits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply wiki edits by key, save a snapshot, and return every album with its wiki columns."""
    catalog = Catalog(spark, data_dir)
    changes = build_info_changes(catalog, ALBUM_WIKI, wiki_edits(catalog["sheet_rows"]))
    snapshot = catalog.output(out_dir).save(
        "albums", apply_info_changes(catalog, ALBUM_WIKI, changes)
    )
    return with_wiki_columns(snapshot).select("uuid", "title", "artist", *WIKI_COLUMNS)
