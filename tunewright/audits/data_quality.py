"""Data quality checks for records that would affect the migration or be silently skipped by it."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    lit,
    map_keys,
    substring,
    when,
)

from tunewright.functions.json_docs import (
    is_valid,
    key_text,
    members,
    normalized,
    to_compact_json,
    value_kind,
)
from tunewright.functions.text import is_blank
from tunewright.functions.urls import (
    KEY_DELIMITER,
    KEY_LENGTH,
    VALID_KEY_PATTERN,
    upload_name,
    extract_video_key,
    video_key,
    build_video_url,
)
from tunewright.functions.values import is_flag_set
from tunewright.migration.links import get_migrated_sources
from tunewright.operators.changes import union_all
from tunewright.operators.joins import lookup_join
from tunewright.rules import MigrationRules
from tunewright.session import materialize
from tunewright.sources.catalog import Catalog
from tunewright.sources.outputs import Output

JSON_COLUMNS = (
    "albums.info",
    "tracks.info",
    "videos.ext",
    "collection_video.ext",
    "collection_datasource.ext",
    "datasources.info",
    "datasources.ext",
    "crawl_tasks.task_detail",
    "track_counts.datasource_count",
)


class ForeignKey(NamedTuple):
    """A foreign key from ``table.column`` to ``parent.parent_key``."""

    table: str
    column: str
    parent: str
    parent_key: str

    @property
    def name(self) -> str:
        """The qualified name of the foreign key column, as ``table.column``."""
        return f"{self.table}.{self.column}"


FOREIGN_KEYS = (
    ForeignKey("collection_video", "collection_id", "collections", "id"),
    ForeignKey("collection_video", "video_id", "videos", "id"),
    ForeignKey("datasources", "old_video_id", "videos", "id"),
    ForeignKey("collection_datasource", "collection_id", "collections", "uuid"),
    ForeignKey("collection_datasource", "datasource_id", "datasources", "id"),
    ForeignKey("datasources", "track_id", "tracks", "id"),
    ForeignKey("track_counts", "track_id", "tracks", "id"),
)


def video_url_audit(
    spark: SparkSession, data_dir: str, rules: MigrationRules = MigrationRules()
) -> DataFrame:
    """Derive each video's URL and flag invalid or duplicate video keys.

    A key is ``truncated`` when its underscores were parsed as the delimiter. In that case,
    ``repaired_key`` holds the full key.
    """
    catalog = Catalog(spark, data_dir)
    filename = col("filename")
    videos_df = catalog["videos"].select(
        col("id").alias("video_id"),
        "filename",
        build_video_url(filename, rules.url_prefix).alias("youtube_url"),
    )
    url_counts_df = videos_df.groupBy("youtube_url").agg(
        count("*").alias("videos_with_url")
    )
    key_status = (
        when(filename.isNull(), "no_filename")
        .when(video_key(filename).rlike(rf"^{VALID_KEY_PATTERN}\z"), "ok")
        .when(
            upload_name(filename).rlike(rf"^{VALID_KEY_PATTERN}({KEY_DELIMITER}|\z)"),
            "truncated",
        )
        .otherwise("malformed")
    )
    full_key = substring(upload_name(filename), 1, KEY_LENGTH)
    return (
        lookup_join(videos_df, url_counts_df, ["youtube_url"], "left")
        .join(get_migrated_sources(catalog), "video_id", "left")
        .withColumn("key_status", key_status)
        .select(
            "video_id",
            "youtube_url",
            extract_video_key(col("youtube_url")).alias("youtube_id"),
            "key_status",
            when(col("key_status") == "truncated", full_key).alias("repaired_key"),
            coalesce("videos_with_url", lit(0)).alias("videos_with_url"),
            col("migrated_id").isNotNull().alias("already_migrated"),
        )
    )


def entry_ext_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate and normalize each distinct ``ext`` value in the legacy playlist entries.

    Entries that a strict JSON column would reject are saved as ``invalid_entries``.
    """
    ext = col("ext")
    entries_df = Catalog(spark, data_dir)["collection_video"].filter(ext.isNotNull())
    Output(spark, out_dir).save("invalid_entries", entries_df.filter(~is_valid(ext)))
    return (
        entries_df.groupBy("ext")
        .agg(count("*").alias("entries"))
        .withColumns(
            {
                "json_kind": when(is_valid(ext), value_kind(ext)).otherwise("invalid"),
                "key_count": array_size(map_keys(members(ext))),
                "normalized": normalized(ext),
            }
        )
    )


def json_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents in each JSON column by top-level key and value type.

    Documents without keys are counted under a null key, with type ``missing``, ``empty``,
    ``not_object`` or ``invalid``.
    """
    catalog = Catalog(spark, data_dir)
    doc = col("doc")
    documents_df = union_all(
        catalog[table]
        .select(lit(f"{table}.{column}"), column)
        .toDF("json_column", "doc")
        for table, column in (name.split(".") for name in JSON_COLUMNS)
    )
    keyless_type = (
        when(doc.isNull(), "missing")
        .when(col("members").isNotNull(), "empty")
        .when(is_valid(doc), "not_object")
        .otherwise("invalid")
    )
    value_type = when(col("key").isNull(), col("keyless")).otherwise(
        value_kind(col("value"))
    )
    # Playlist settings are heavily duplicated, so group first to parse each distinct document once.
    return (
        documents_df.groupBy("json_column", "doc")
        .count()
        .withColumn("members", members(doc))
        .select("json_column", "count", "members", keyless_type.alias("keyless"))
        .select("json_column", "count", "keyless", explode_outer("members"))
        .withColumns(
            {"json_key": key_text(col("key")), "value": to_compact_json(col("value"))}
        )
        .groupBy("json_column", "json_key", value_type.alias("value_type"))
        .agg(F.sum("count").alias("documents"))
    )


def reference_integrity_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the blank, dangling and invalid-parent references that joins drop, per foreign key.

    Saves each dangling value and its row count as ``dangling_values``.
    """
    catalog = Catalog(spark, data_dir)
    state = col("state")
    row_count = col("rows")
    counts_df = materialize(
        union_all(_classify_references(catalog, fk) for fk in FOREIGN_KEYS)
        .groupBy(
            "relation", "state", when(state == "dangling", col("value")).alias("value")
        )
        .agg(F.sum("rows").alias("rows"))
    )
    Output(spark, out_dir).save(
        "dangling_values", counts_df.filter(state == "dangling").drop("state")
    )
    foreign_keys_df = spark.range(1, numPartitions=1).select(
        explode(lit([fk.name for fk in FOREIGN_KEYS])).alias("relation")
    )
    return (
        counts_df.unionByName(foreign_keys_df, allowMissingColumns=True)
        .groupBy("relation")
        .agg(
            F.sum(row_count).alias("total_rows"),
            F.sum(when(state == "blank", row_count)).alias("blank_rows"),
            F.sum(when(state == "dangling", row_count)).alias("dangling_rows"),
            count("value").alias("dangling_values"),
            F.sum(when(state == "invalid_parent", row_count)).alias(
                "invalid_parent_rows"
            ),
        )
        .fillna(0)
    )


def _classify_references(catalog: Catalog, fk: ForeignKey) -> DataFrame:
    """Return each distinct foreign key value with its referential integrity state and row count."""
    value_counts_df = catalog[fk.table].groupBy(col(fk.column).alias("value")).count()
    parents_df = catalog[fk.parent].select(
        col(fk.parent_key).alias("value"), is_flag_set("valid").alias("parent_valid")
    )
    value_str = col("value").cast("string")
    state = (
        when(is_blank(value_str), "blank")
        .when(col("parent_valid"), "sound")
        .when(~col("parent_valid"), "invalid_parent")
        .otherwise("dangling")
    )
    return (
        value_counts_df.join(parents_df, "value", "left")
        .select(lit(fk.name), value_str, state, "count")
        .toDF("relation", "value", "state", "rows")
    )
