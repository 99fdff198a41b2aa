"""Progress and reconciliation reports for the playlist migration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    to_date,
    trunc,
    when,
)

from tunewright.functions.values import is_flag_set
from tunewright.migration.entries import (
    ITEM,
    get_eligible_entries,
    is_after_cutoff,
    linked_items,
    get_active_playlists,
    get_valid_videos,
    playlists,
    get_video_urls,
)
from tunewright.migration.links import routed_videos
from tunewright.operators.inversions import count_inversions
from tunewright.operators.joins import flag_matching, lookup_join
from tunewright.rules import MigrationRules
from tunewright.session import materialize
from tunewright.sources.catalog import Catalog


def migration_funnel(
    spark: SparkSession, data_dir: str, rules: MigrationRules = MigrationRules()
) -> DataFrame:
    """Count all legacy entries by month and outcome (skip reason or migration route)."""
    catalog = Catalog(spark, data_dir)
    playlists_df = playlists(catalog).select(
        "collection_id",
        "collection_uuid",
        when(~is_flag_set("valid"), "collection_invalid")
        .when(~is_flag_set("user_valid"), "user_invalid")
        .alias("playlist_fault"),
    )
    videos_df = routed_videos(catalog, rules, get_video_urls(catalog, rules)).select(
        "video_id",
        "youtube_url",
        is_flag_set("valid").alias("video_valid"),
        "matched",
        col("datasource_id").isNotNull().alias("has_source"),
    )
    entries_df = catalog["collection_video"].select(
        "collection_id", "video_id", "created_at"
    )
    entries_df = lookup_join(
        entries_df.join(playlists_df, "collection_id", "left"),
        videos_df,
        ["video_id"],
        "left",
    )
    outcome = (
        when(col("collection_uuid").isNull(), "no_collection")
        .when(col("playlist_fault").isNotNull(), col("playlist_fault"))
        .when(~is_after_cutoff(rules).eqNullSafe(True), "before_cutoff")
        .when(col("video_valid").isNull(), "no_video")
        .when(~col("video_valid"), "video_invalid")
        .when(col("youtube_url").isNull(), "no_url")
        .when(col("linked"), "already_linked")
        .when(col("matched"), "best_source")
        .when(col("has_source"), "migrated_source")
        .otherwise("needs_source")
    )
    return (
        flag_matching(entries_df, linked_items(catalog), "linked")
        .groupBy(
            trunc(to_date("created_at"), "month").alias("month"),
            outcome.alias("outcome"),
        )
        .agg(
            count("*").alias("entries"),
            count_distinct("collection_id").alias("playlists"),
            count_distinct("video_id").alias("videos"),
        )
    )


def migration_progress_by_user(
    spark: SparkSession, data_dir: str, rules: MigrationRules = MigrationRules()
) -> DataFrame:
    """Count linked and pending items per user, to find interrupted runs and plan new ones.

    An item is a distinct (playlist, URL) pair among the entries eligible for migration.
    """
    catalog = Catalog(spark, data_dir)
    items_df = (
        get_eligible_entries(catalog, get_valid_videos(catalog, rules).dropna(), rules)
        .filter(col("user_id").isNotNull())
        .groupBy(*ITEM)
        .agg(F.min("user_id").alias("user_id"), F.min("created_at").alias("created_at"))
        .join(linked_items(catalog).withColumn("linked", lit(True)), ITEM, "left")
    )
    is_pending = col("linked").isNull()
    playlist_counts_df = items_df.groupBy("user_id", "collection_uuid").agg(
        count("linked").alias("linked"),
        count_if(is_pending).alias("pending"),
        F.min(when(is_pending, col("created_at"))).alias("pending_at"),
    )
    linked_count = F.sum("linked")
    pending_count = F.sum("pending")
    state = (
        when(pending_count == 0, "done")
        .when(linked_count == 0, "not_started")
        .otherwise("partial")
    )
    return playlist_counts_df.groupBy("user_id").agg(
        count("*").alias("playlists"),
        linked_count.alias("linked_items"),
        pending_count.alias("pending_items"),
        (linked_count / (linked_count + pending_count)).alias("linked_share"),
        state.alias("state"),
        F.min("pending_at").alias("oldest_pending_at"),
    )


def playlist_reconciliation(
    spark: SparkSession, data_dir: str, rules: MigrationRules = MigrationRules()
) -> DataFrame:
    """Reconcile each active playlist's URLs between the legacy and new data models.

    ``stranded`` counts the missing URLs with no entry after the cutoff, which no migration run
    will add.
    """
    catalog = Catalog(spark, data_dir)
    active_playlists_df = get_active_playlists(catalog)
    old_items_df = (
        catalog["collection_video"]
        .join(active_playlists_df, "collection_id")
        .join(get_valid_videos(catalog, rules).dropna(), "video_id")
        .groupBy(*ITEM)
        .agg(bool_or(is_after_cutoff(rules).eqNullSafe(True)).alias("recent"))
    )
    in_old = col("recent").isNotNull()
    in_new = col("linked").isNotNull()
    counts_df = (
        old_items_df.join(
            linked_items(catalog).withColumn("linked", lit(True)), ITEM, "full"
        )
        .groupBy("collection_uuid")
        .agg(
            count_if(in_old & in_new).alias("in_both"),
            count_if(~in_new).alias("only_old"),
            count_if(~in_old).alias("only_new"),
            count_if(~in_new & ~col("recent")).alias("stranded"),
        )
    )
    return (
        active_playlists_df.select("collection_uuid")
        .join(counts_df, "collection_uuid", "left")
        .fillna(0)
        .withColumn("in_sync", col("only_old") + col("only_new") == 0)
    )


def playlist_order_drift(
    spark: SparkSession, data_dir: str, rules: MigrationRules = MigrationRules()
) -> DataFrame:
    """Measure each playlist's order drift as the fraction of URL pairs inverted after migration."""
    catalog = Catalog(spark, data_dir)
    old_positions_df = (
        catalog["collection_video"]
        .filter(col("rank").isNotNull())
        .join(playlists(catalog), "collection_id")
        .join(get_video_urls(catalog, rules).drop("valid"), "video_id")
        .groupBy(*ITEM)
        .agg(F.min("rank").alias("old"))
    )
    new_positions_df = (
        catalog["collection_datasource"]
        .select("collection_id", "source_uri", "priority")
        .toDF(*ITEM, "new")
        .dropna()
        .groupBy(*ITEM)
        .agg(F.min("new").alias("new"))
    )
    matched_df = materialize(
        old_positions_df.join(new_positions_df, ITEM).drop("youtube_url")
    )
    url_count = col("shared_urls")
    return (
        matched_df.groupBy("collection_uuid")
        .agg(
            count("*").alias("shared_urls"),
            count_if(col("old") != col("new")).alias("moved_urls"),
        )
        .filter(url_count > 1)
        .join(
            count_inversions(matched_df, "collection_uuid", "old", "new"),
            "collection_uuid",
        )
        .withColumnRenamed("inversions", "inverted_pairs")
        .withColumn("drift", col("inverted_pairs") / (url_count / 2 * (url_count - 1)))
    )
