"""Create sources from videos for pending entries that have no usable existing source."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from tunewright.functions.json_docs import Edit, json_object, apply_edits
from tunewright.functions.urls import extract_video_key, build_video_url
from tunewright.functions.values import milliseconds, deterministic_id
from tunewright.migration.entries import pending_entries
from tunewright.migration.links import routed_videos
from tunewright.operators.changes import conform_to_schema
from tunewright.rules import MigrationRules
from tunewright.sources.catalog import Catalog
from tunewright.sources.schemas import SCHEMAS


def needs_source() -> Column:
    """Return a predicate that is true for routed videos with a URL but no source."""
    return col("youtube_url").isNotNull() & col("datasource_id").isNull()


def source_id(video_id: Column, rules: MigrationRules) -> Column:
    """Derive a deterministic source id from the batch number and video id."""
    return deterministic_id("video-source", lit(rules.batch), video_id)


def build_source_columns(rules: MigrationRules) -> dict[str, Column]:
    """Return the column expressions that map a ``videos`` row to a new source.

    Omitted columns default to null. The source has no track, so it is never a candidate for the
    best source of its URL.
    """
    url = build_video_url(col("filename"), rules.url_prefix)
    info_fields = {
        f"{rules.info_prefix}_{name}": col(name) for name in ("title", "artist")
    }
    passthrough_columns = ("created_at", "integrated_loudness", "width", "height")
    constants = {
        "track_id": "",
        "format_id": "",
        "valid": 1,
        "is_video": 1,
        "data_verified": 0,
        "display_status": 0,
        "source_name": rules.source_name,
        "cdn": rules.cdn,
        "is_migrate": rules.batch,
    }
    return {
        "id": source_id(col("id"), rules),
        "old_video_id": col("id"),
        "source_uri": url,
        "youtube_id": extract_video_key(url),
        "artist_name": col("artist"),
        "file_name": concat("filename", lit(".mp4")),
        "duration_ms": milliseconds(col("duration")),
        "info": json_object(**info_fields),
        "ext": apply_edits(col("ext"), [Edit("insert", "Title", col("title"))]),
        **{name: col(name) for name in passthrough_columns},
        **{name: lit(value) for name, value in constants.items()},
    }


def build_sources_for_videos(
    catalog: Catalog, video_ids: DataFrame, rules: MigrationRules
) -> DataFrame:
    """Build a full ``datasources`` row for each ``video_id``. The ids must be distinct."""
    videos = catalog["videos"].join(video_ids.select(col("video_id").alias("id")), "id")
    sources = videos.select(
        *[value.alias(name) for name, value in build_source_columns(rules).items()]
    )
    return conform_to_schema(sources, SCHEMAS["datasources"])


def build_missing_sources(catalog: Catalog, rules: MigrationRules) -> DataFrame:
    """Build one source per pending video that needs one, without deduplicating by URL."""
    videos = routed_videos(catalog, rules).filter(needs_source())
    video_ids = pending_entries(catalog, rules, videos).select("video_id").distinct()
    return build_sources_for_videos(catalog, video_ids, rules)


def new_sources_from_videos(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: MigrationRules = MigrationRules(),
) -> DataFrame:
    """Create a source for each pending video that has no usable source and was never migrated.

    Saves the change set ``new_sources`` and appends it to the working copy of ``datasources``.
    The append skips videos that already have a source there, regardless of batch number.
    """
    catalog = Catalog(spark, data_dir)
    output = catalog.output(out_dir)
    sources = output.save("new_sources", build_missing_sources(catalog, rules))
    catalog.append(output, "datasources", sources, unique=["old_video_id"])
    return sources
