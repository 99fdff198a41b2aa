"""Ingest worksheets exported by a spreadsheet service as JSON ranges of cell values.

Each line of an export is one range that starts in column A, for example
``{"range": "'2020-08-03_album_page_1'!A501:J1000", "values": [["a", "b"], [], ["c"]]}``. Large
sheets are split into many ranges, which are read in parallel. A sheet's date and kind are parsed
from its name.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    forall,
    lit,
    parse_json,
    posexplode,
    regexp_extract,
    regexp_substr,
    replace,
    trim,
    try_parse_json,
    try_variant_get,
    unix_micros,
    when,
)

from tunewright.functions.json_docs import is_object
from tunewright.operators.ranking import first_per_key
from tunewright.session import run_concurrently
from tunewright.sources.outputs import Output
from tunewright.sources.schemas import PRIMARY_KEYS
from tunewright.sources.worksheets import KINDS

RANGE_PATTERN = r"\A(?:'(.*)'|([^']*))!A(\d{1,18})(?::[A-Z]+\d*)?\z"
UNKNOWN_KIND = "other"


def read_ranges(spark: SparkSession, export_dir: str) -> DataFrame:
    """Parse each exported ``line`` into a range. Invalid lines have a non-null ``reason``."""
    parsed_json = try_parse_json("value")
    lines_df = spark.read.text(export_dir).filter(trim("value") != "")
    ranges_df = lines_df.select(
        col("value").alias("line"),
        try_variant_get(parsed_json, "$.range", "string").alias("range"),
        # Empty ranges are exported without a "values" field.
        coalesce(
            try_variant_get(parsed_json, "$.values", "variant"), parse_json(lit("[]"))
        )
        .try_cast("array<array<string>>")
        .alias("rows"),
        unix_micros("_metadata.file_modification_time").alias("exported_at"),
    )
    quoted_name, unquoted_name, first_row = (
        regexp_extract("range", RANGE_PATTERN, group) for group in (1, 2, 3)
    )
    sheet_name = concat(replace(quoted_name, lit("''"), lit("'")), unquoted_name)
    parsed_kind = regexp_substr(sheet_name, lit("|".join(kind.name for kind in KINDS)))
    has_valid_rows = forall("rows", lambda row: row.isNotNull()).eqNullSafe(True)
    reason = (
        when(~has_valid_rows | ~is_object(col("line")), "not a JSON range")
        .when(col("first_row").isNull(), "the range does not start in column A")
        .when(col("sheet_date").isNull(), "the sheet's name does not start with a date")
    )
    return ranges_df.withColumns(
        {
            "sheet": sheet_name,
            "kind": coalesce(parsed_kind, lit(UNKNOWN_KIND)),
            "sheet_date": regexp_substr(sheet_name, lit(r"^\d{4}-\d\d-\d\d")).try_cast(
                "date"
            ),
            "first_row": first_row.try_cast("long"),
        }
    ).withColumn("reason", reason)


def load_sheet_exports(
    spark: SparkSession, export_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load exported worksheet ranges as a new version of ``sheet_rows``.

    Overlapping rows are deduplicated, keeping the one from the most recently modified file. Invalid
    lines are quarantined in ``unplaced_ranges`` with the rejection reason.
    """
    ranges_df = read_ranges(spark, export_dir)
    out = Output(spark, out_dir)
    rows_df = (
        ranges_df.filter(col("reason").isNull())
        .select("*", posexplode("rows").alias("offset", "cells"))
        .select(
            "sheet",
            "kind",
            "sheet_date",
            (col("first_row") + col("offset")).alias("row_no"),
            "cells",
            (-col("exported_at")).alias("age"),
        )
    )
    latest_df = first_per_key(rows_df, PRIMARY_KEYS["sheet_rows"], ["age"]).drop("age")
    invalid_df = ranges_df.filter(col("reason").isNotNull()).select("line", "reason")
    sheet_rows_df, _ = run_concurrently(
        spark,
        lambda: out.save("sheet_rows", latest_df),
        lambda: out.save("unplaced_ranges", invalid_df),
    )
    return sheet_rows_df
