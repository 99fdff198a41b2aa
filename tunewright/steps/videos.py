"""Individual column expressions that derive a URL and a source record from a video row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tunewright.functions.urls import opens_with_delimiter, upload_name, video_key
from tunewright.migration.new_sources import build_source_columns
from tunewright.rules import MigrationRules
from tunewright.sources.catalog import Catalog

RULES = MigrationRules()


def extract_upload_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the directory prefix from each filename."""
    return _select_per_video(spark, data_dir, upload_name=upload_name(col("filename")))


def flag_leading_delimiters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag videos whose key starts with the delimiter that normally terminates it."""
    has_leading_delimiter = opens_with_delimiter(upload_name(col("filename")))
    return _select_per_video(
        spark, data_dir, opens_with_delimiter=has_leading_delimiter
    )


def extract_video_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the video key from each filename."""
    return _select_per_video(spark, data_dir, video_key=video_key(col("filename")))


def source_ids(
    spark: SparkSession, data_dir: str, rules: MigrationRules = RULES
) -> DataFrame:
    """Return the source ID that this migration batch would assign to each video."""
    return _preview_source_columns(spark, data_dir, rules, "id")


def get_source_addresses(
    spark: SparkSession, data_dir: str, rules: MigrationRules = RULES
) -> DataFrame:
    """Return the watch URL and media file name of each video's source."""
    return _preview_source_columns(spark, data_dir, rules, "source_uri", "file_name")


def get_source_url_keys(
    spark: SparkSession, data_dir: str, rules: MigrationRules = RULES
) -> DataFrame:
    """Return the URL suffix that each video's source stores as its ``youtube_id``."""
    return _preview_source_columns(spark, data_dir, rules, "youtube_id")


def get_source_durations(
    spark: SparkSession, data_dir: str, rules: MigrationRules = RULES
) -> DataFrame:
    """Return the duration of each video's source in whole milliseconds."""
    return _preview_source_columns(spark, data_dir, rules, "duration_ms")


def get_source_base_fields(
    spark: SparkSession, data_dir: str, rules: MigrationRules = RULES
) -> DataFrame:
    """Return the source columns that are copied from the video or set to constants."""
    copied_columns = ("artist_name", "created_at", "width", "height")
    return _preview_source_columns(
        spark,
        data_dir,
        rules,
        *copied_columns,
        "track_id",
        "valid",
        "cdn",
        "is_migrate"
    )


def get_source_infos(
    spark: SparkSession, data_dir: str, rules: MigrationRules = RULES
) -> DataFrame:
    """Return the ``info`` JSON metadata of each video's source."""
    return _preview_source_columns(spark, data_dir, rules, "info")


def source_exts(
    spark: SparkSession, data_dir: str, rules: MigrationRules = RULES
) -> DataFrame:
    """Return each video's ``ext`` JSON, adding the video title if it is missing."""
    return _preview_source_columns(spark, data_dir, rules, "ext")


def _preview_source_columns(
    spark: SparkSession, data_dir: str, rules: MigrationRules, *column_names: str
) -> DataFrame:
    columns = build_source_columns(rules)
    return _select_per_video(
        spark, data_dir, **{name: columns[name] for name in column_names}
    )


def _select_per_video(
    spark: SparkSession, data_dir: str, **values: Column
) -> DataFrame:
    videos = Catalog(spark, data_dir)["videos"]
    return videos.select("id", *values.values()).toDF("video_id", *values)
