"""Generate migration SQL scripts for manual review and execution. No SQL is executed here."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, when
from pyspark.sql.types import NumericType, StructField

from tunewright.functions.sql_text import fill, number_literal, text_literal
from tunewright.migration.entries import pending_entries
from tunewright.migration.links import LINK_ORDER, build_pending_links, routed_videos
from tunewright.migration.new_sources import build_source_columns
from tunewright.operators.ranking import with_row_number
from tunewright.rules import MigrationRules
from tunewright.session import materialize
from tunewright.sources.catalog import Catalog
from tunewright.sources.outputs import Output
from tunewright.sources.schemas import LINK_COLUMNS, SCHEMAS

# Statement templates (MySQL dialect).
INSERT_SOURCE_TEMPLATE = "INSERT INTO datasources ({columns}) VALUES ({values});"
SKIP_SOURCE_TEMPLATE = "-- videoId = {video_id} is already migrated to datasources"
INSERT_LINK_TEMPLATE = (
    "INSERT INTO collection_datasource (collection_id,datasource_id,priority,ext,source_uri)"
    " VALUES ({collection},{source},{priority},CAST({ext} AS JSON),{url});"
)


def build_source_statements(catalog: Catalog, rules: MigrationRules) -> DataFrame:
    """Build an INSERT statement for each pending video whose URL has no usable source.

    Videos that are already migrated get a SQL comment instead.
    """
    unmatched_videos = routed_videos(catalog, rules).filter(
        ~col("matched") & col("youtube_url").isNotNull()
    )
    pending_videos = pending_entries(catalog, rules, unmatched_videos).select(
        col("video_id").alias("id"),
        col("datasource_id").isNotNull().alias("already_migrated"),
    )
    columns = build_source_columns(rules)
    sources = (
        catalog["videos"]
        .join(pending_videos.distinct(), "id")
        .select(
            "already_migrated", *[value.alias(name) for name, value in columns.items()]
        )
    )
    schema = SCHEMAS["datasources"]
    values = [
        _field_literal(field) if field.name in columns else lit("NULL")
        for field in schema
    ]
    insert = fill(
        INSERT_SOURCE_TEMPLATE,
        columns=",".join(schema.names),
        values=concat_ws(",", *values),
    )
    comment = fill(SKIP_SOURCE_TEMPLATE, video_id=number_literal(col("old_video_id")))
    return sources.select(
        col("old_video_id").alias("video_id"),
        "already_migrated",
        text_literal(col("source_uri")).alias("uri_literal"),
        text_literal(col("youtube_id")).alias("key_literal"),
        when(col("already_migrated"), comment).otherwise(insert).alias("statement"),
    )


def build_link_statement() -> Column:
    """Build the INSERT statement for a link table row."""
    return fill(
        INSERT_LINK_TEMPLATE,
        collection=text_literal(col("collection_id")),
        source=text_literal(col("datasource_id")),
        priority=number_literal(col("priority")),
        ext=text_literal(col("ext")),
        url=text_literal(col("source_uri")),
    )


def source_insert_script(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: MigrationRules = MigrationRules(),
) -> DataFrame:
    """Export a SQL script that inserts new sources, with a comment per already migrated video."""
    statements = materialize(build_source_statements(Catalog(spark, data_dir), rules))
    lines = statements.orderBy("video_id").select("statement")
    Output(spark, out_dir).save_lines("source_script", lines)
    return statements


def link_insert_script(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: MigrationRules = MigrationRules(),
) -> DataFrame:
    """Export the resolved playlist links as one numbered SQL script, in playlist order."""
    links = (
        build_pending_links(Catalog(spark, data_dir), rules)
        .filter("resolved")
        .select(*LINK_COLUMNS)
    )
    script = with_row_number(links, LINK_ORDER, "line_no").select(
        "line_no", build_link_statement().alias("statement")
    )
    Output(spark, out_dir).save_lines("link_script", script.select("statement"))
    return script


def _field_literal(field: StructField) -> Column:
    if isinstance(field.dataType, NumericType):
        return number_literal(col(field.name))
    return text_literal(col(field.name).cast("string"))
