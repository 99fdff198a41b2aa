"""Parse editors' worksheets, which consist of a header row and variable-length data rows.

Column order varies by sheet, so each header row is reduced to its field positions and joined back
to the data rows. Any number of sheets, of any size, are read in one pass.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    expr,
    greatest,
    inline,
    lit,
    size,
    struct,
)

from tunewright.session import run_concurrently
from tunewright.sources.catalog import Catalog
from tunewright.sources.outputs import Output
from tunewright.sources.schemas import PRIMARY_KEYS

HEADER_ROW = 1
KEY_FIELDS = ("item_key",)
IMAGE_FIELDS = ("artist_uuid", "image_flag", "image_url")
EDIT_FIELDS = ("item_key", "memo", "url_to_add", "content_to_add")
ALL_FIELDS = ("item_key", *IMAGE_FIELDS, "memo", "url_to_add", "content_to_add")


@dataclass(frozen=True, eq=False)
class SheetKind:
    """The layout that editors use for one kind of worksheet.

    Attributes:
        name: The value of the ``kind`` column for the sheet's rows.
        table: The catalog table that ``item_key`` references.
        required: The fields whose headers must be present.
        headers: Header text for fields whose header differs from the field name.
        pasted_key: The key column value that identifies a repeated, pasted-in header row.
        note_position: The 1-based position of the cell for a wiki sheet's outcome note.
    """

    name: str
    table: str
    required: tuple[str, ...]
    headers: Mapping[str, str]
    pasted_key: str | None = None
    note_position: int | None = None

    @property
    def key_column(self) -> str:
        """The primary key column of the referenced catalog table."""
        return PRIMARY_KEYS[self.table][0]

    def header(self, field: str) -> str:
        """Return the header text of a field for this sheet kind."""
        return {**COMMON_HEADERS, **self.headers}.get(field, field)


class SheetReader(Protocol):
    """A consumer of one ``kind`` of sheet that requires the headers of ``fields``."""

    name: str
    kind: SheetKind
    fields: Sequence[str]


# Header text and note column positions from the editors' templates.
COMMON_HEADERS = {"artist_uuid": "Artist_UUID"}
ALBUM_PAGE = SheetKind(
    "album_page",
    "albums",
    KEY_FIELDS + IMAGE_FIELDS,
    {"item_key": "albumuuid", "image_flag": "A12"},
    pasted_key="Album_UUID",
)
SINGLE_PAGE = SheetKind(
    "single_page",
    "tracks",
    KEY_FIELDS + IMAGE_FIELDS,
    {"item_key": "TrackId", "image_flag": "s12"},
    pasted_key="TrackId",
)
TRACK_WIKI = SheetKind(
    "track_wiki", "tracks", EDIT_FIELDS, {"item_key": "id"}, note_position=8
)
ALBUM_WIKI = SheetKind(
    "album_wiki", "albums", EDIT_FIELDS, {"item_key": "uuid"}, note_position=10
)

PAGE_KINDS = (ALBUM_PAGE, SINGLE_PAGE)
WIKI_KINDS = (TRACK_WIKI, ALBUM_WIKI)
KINDS = PAGE_KINDS + WIKI_KINDS


def is_kind(*kinds: SheetKind) -> Column:
    """Return a predicate matching rows of the given sheet kinds."""
    return col("kind").isin(*[kind.name for kind in kinds])


def filter_sheets(
    sheet_rows_df: DataFrame, sheet_names: Sequence[str] | None
) -> DataFrame:
    """Filter to the named sheets, or return all rows if ``sheet_names`` is None."""
    return (
        sheet_rows_df
        if sheet_names is None
        else sheet_rows_df.filter(col("sheet").isin(list(sheet_names)))
    )


def value_by_kind(values: Mapping[SheetKind, str | int]) -> Column:
    """Map each row's sheet kind to its entry in ``values``, or null if it has none."""
    return expr(_value_by_kind_sql(values))


def header_for_field(field: str) -> Column:
    """Return a field's header text for each row's sheet kind, or null if the kind lacks it."""
    return expr(_header_sql(field))


def with_fields(sheet_rows_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Extract each field's cell into a column, keeping all rows including headers.

    Each field maps to the first exactly matching header. Its value is null if the row is too short
    or the header is missing; empty cells remain empty strings. Also adds ``header_length`` and
    ``usable``, which is true if the sheet has all the headers that its kind requires.
    """
    layouts_df = sheet_rows_df.filter(col("row_no") == HEADER_ROW).selectExpr(
        "sheet",
        "size(cells) AS header_length",
        f"size(array_except({_required_headers_sql()}, cells)) = 0 AS usable",
        *[f"{_header_position_sql(field)} AS {field}_at" for field in fields],
    )
    return sheet_rows_df.join(layouts_df, "sheet", "left").selectExpr(
        *sheet_rows_df.columns,
        *[f"get(cells, {field}_at - 1) AS {field}" for field in fields],
        "coalesce(header_length, 0) AS header_length",
        "coalesce(usable, false) AS usable",
    )


def required_headers() -> Column:
    """Return the array of required headers for each row's sheet kind."""
    return expr(_required_headers_sql())


def data_rows(sheet_rows_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return non-header rows with ``sheet``, ``kind``, ``sheet_date``, ``row_no`` and ``fields``."""
    rows_df = with_fields(sheet_rows_df, fields).filter(col("row_no") > HEADER_ROW)
    return rows_df.select("sheet", "kind", "sheet_date", "row_no", *fields)


def get_sheet_headers(sheet_rows_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return each sheet's ``missing_headers`` for ``fields``, even if it has no header row."""
    missing_headers_sql = ", ".join(
        f"if(bool_or(row_no = {HEADER_ROW} AND {_header_position_sql(field)} > 0), NULL, {_header_sql(field)})"
        for field in fields
    )
    return sheet_rows_df.groupBy("sheet", "kind", "sheet_date").agg(
        expr(f"array_compact(array({missing_headers_sql})) AS missing_headers")
    )


def skipped_sheets(sheet_rows_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the sheets skipped by a job that requires ``fields``, with their missing headers."""
    return get_sheet_headers(sheet_rows_df, fields).filter(size("missing_headers") > 0)


def match_sheets_to_readers(
    sheet_rows_df: DataFrame, readers: Sequence[SheetReader], reader_col: str
) -> DataFrame:
    """Pair each reader (named in ``reader_col``) with its kind's sheets and ``missing_headers``."""
    reader_specs = [
        struct(
            lit(reader.name).alias(reader_col),
            lit(reader.kind.name).alias("read_kind"),
            lit([reader.kind.header(field) for field in reader.fields]).alias(
                "headers"
            ),
        )
        for reader in readers
    ]
    missing_headers = array_intersect("missing_headers", "headers")
    return (
        get_sheet_headers(sheet_rows_df, ALL_FIELDS)
        .select("*", inline(array(*reader_specs)))
        .filter(col("kind") == col("read_kind"))
        .select(
            "sheet_date",
            reader_col,
            "sheet",
            "kind",
            missing_headers.alias("missing_headers"),
        )
    )


def get_usable_sheets(sheet_rows_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the sheets that have headers for all ``fields``."""
    has_all_headers = " AND ".join(
        f"{_header_position_sql(field)} > 0" for field in fields
    )
    headers_df = sheet_rows_df.filter(col("row_no") == HEADER_ROW)
    return headers_df.filter(has_all_headers).select("sheet", "kind", "sheet_date")


def worksheet_import(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse all worksheets into a single table with named columns.

    Writes ``worksheet_rows``, partitioned by kind, and ``overlong_rows``: rows with more cells than
    their header, whose values may be misaligned.
    """
    sheet_rows_df = Catalog(spark, data_dir)["sheet_rows"]
    out = Output(spark, out_dir)
    parsed_df = (
        with_fields(sheet_rows_df, ALL_FIELDS)
        .filter(col("row_no") > HEADER_ROW)
        .withColumn(
            "extra_cells", greatest(size("cells") - col("header_length"), lit(0))
        )
    )
    worksheet_df = parsed_df.select(
        "sheet", "row_no", "kind", *ALL_FIELDS, "extra_cells"
    )
    overlong_df = parsed_df.filter(col("extra_cells") > 0).select(
        *sheet_rows_df.columns, "extra_cells"
    )
    saved_df, _ = run_concurrently(
        spark,
        lambda: out.save("worksheet_rows", worksheet_df, partition_by=["kind"]),
        lambda: out.save("overlong_rows", overlong_df),
    )
    return saved_df


def _value_by_kind_sql(values: Mapping[SheetKind, str | int]) -> str:
    cases = " ".join(
        f"WHEN {kind.name!r} THEN {value!r}" for kind, value in values.items()
    )
    return f"CASE kind {cases} END"


def _header_sql(field: str) -> str:
    overrides = {kind: kind.headers[field] for kind in KINDS if field in kind.headers}
    return (
        _value_by_kind_sql(overrides)
        if overrides
        else repr(COMMON_HEADERS.get(field, field))
    )


def _required_headers_sql() -> str:
    cases = " ".join(
        f"WHEN {kind.name!r} THEN array{tuple(map(kind.header, kind.required))}"
        for kind in KINDS
    )
    return f"CASE kind {cases} END"


def _header_position_sql(field: str) -> str:
    """Build SQL for the field's 1-based position in a header row, or 0 if it is absent."""
    return f"int(array_position(cells, {_header_sql(field)}))"
