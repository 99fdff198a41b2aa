"""Read and write text dumps of catalog tables in MySQL's tab-separated export format.

Each file starts with a header. Line breaks inside values are escaped, so each record is one line
and files of any size are splittable across tasks, unlike quoted multi-line CSV.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    coalesce,
    count_if,
    explode,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    replace,
    size,
    split,
    transform,
    when,
)
from pyspark.sql.types import StructType

from tunewright.session import materialize, run_concurrently
from tunewright.sources.outputs import Output
from tunewright.sources.schemas import SCHEMAS, TEXT

NULL_MARKER = "\\N"
# Characters escaped in a dump, in addition to the backslash itself.
ESCAPES = {"\t": "\\t", "\n": "\\n", "\r": "\\r", "\0": "\\0"}


def write_dump(df: DataFrame, dump_dir: str) -> None:
    """Write a DataFrame as a dump. ``dump_dir`` must not already exist."""
    escaped_cols = [
        _escape(F.col(name).cast("string")).alias(name) for name in df.columns
    ]
    df.select(*escaped_cols).write.options(
        sep="\t",
        header=True,
        quote="",
        # The writer quotes lines starting with the comment character, so use one that is escaped.
        comment="\r",
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    ).csv(dump_dir)


def read_dump(spark: SparkSession, dump_dir: str, schema: StructType) -> DataFrame:
    """Parse a dump using ``schema``, raising ``ValueError`` if a file's header does not match.

    Malformed records have an error in ``reason``, the raw line in ``record``, and null for each
    value that could not be parsed.
    """
    lines_df = _read_record_lines(spark, dump_dir, "\t".join(schema.names))
    raw_cols = {field: get("fields", index) for index, field in enumerate(schema)}
    parsed_cols = {
        field: _unescape(col).try_cast(field.dataType)
        for field, col in raw_cols.items()
    }
    reason = when(size("fields") != len(schema), f"not {len(schema)} fields")
    for field in schema:
        if field.dataType != TEXT:
            cast_failed = parsed_cols[field].isNull() & (raw_cols[field] != NULL_MARKER)
            type_name = field.dataType.simpleString()
            reason = reason.when(
                cast_failed, f"{field.name} is not of type {type_name}"
            )
    return (
        lines_df.withColumn("fields", split("value", "\t"))
        .select(*parsed_cols.values(), reason, when(reason.isNotNull(), F.col("value")))
        .toDF(*schema.names, "reason", "record")
    )


def load_dump(
    spark: SparkSession,
    dump_dir: str,
    out_dir: str | None = None,
    table: str = "tracks",
) -> DataFrame:
    """Load a catalog table's dump with its declared schema, quarantining malformed records.

    Saves valid rows as a new version of the table and malformed rows as ``<table>_quarantine``.
    Returns all rows, with ``status`` set to ``loaded`` or ``quarantined``.
    """
    schema = SCHEMAS[table]
    out = Output(spark, out_dir)
    records_df = read_dump(spark, dump_dir, schema)
    is_valid = F.col("reason").isNull()
    loaded_df, quarantined_df = run_concurrently(
        spark,
        lambda: out.save(table, records_df.filter(is_valid).select(*schema.names)),
        lambda: out.save(f"{table}_quarantine", records_df.filter(~is_valid)),
    )
    return loaded_df.withColumn("status", lit("loaded")).union(
        quarantined_df.select(*schema.names, lit("quarantined"))
    )


def _read_record_lines(spark: SparkSession, dump_dir: str, header: str) -> DataFrame:
    """Read all but each file's first line. Spark's CSV reader would drop whitespace-only lines."""
    lines_df = spark.read.text(dump_dir, lineSep="\n")
    is_header = F.col("value") == header
    first_block_line_id = when(
        F.col("_metadata.file_block_start") == 0, monotonically_increasing_id()
    )
    file_stats_df = materialize(
        lines_df.select("_metadata.file_path", "value", first_block_line_id.alias("no"))
        .groupBy("file_path")
        .agg(
            min_by(is_header, "no").alias("starts_right"),
            (count_if(is_header) - 1).cast("int").alias("lookalikes"),
        )
    )
    if invalid_file := file_stats_df.filter(~F.col("starts_right")).first():
        raise ValueError(
            f"{invalid_file.file_path} does not start with the header {header!r}"
        )
    header_duplicates_df = file_stats_df.select(
        explode(array_repeat(lit(header), F.col("lookalikes")))
    )
    return lines_df.filter(~is_header).union(header_duplicates_df)


def _escape(text: Column) -> Column:
    for character, escape in {"\\": "\\\\", **ESCAPES}.items():
        text = replace(text, lit(character), lit(escape))
    return coalesce(text, lit(NULL_MARKER))


def _unescape(field: Column) -> Column:
    """Unescape a field, splitting on escaped backslashes first so any others start an escape."""

    def unescape_segment(segment: Column) -> Column:
        for character, escape in ESCAPES.items():
            segment = replace(segment, lit(escape), lit(character))
        return segment

    segments = transform(split(field, r"\\\\"), unescape_segment)
    return when(field != NULL_MARKER, array_join(segments, "\\"))
