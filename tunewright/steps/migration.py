"""Standalone filters, joins and rankings from the migration jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tunewright.functions.json_docs import valid_or_null
from tunewright.matching.releases import get_released_tracks
from tunewright.migration import entries, links, sources
from tunewright.migration.scripts import build_link_statement
from tunewright.operators.joins import flag_matching
from tunewright.operators.ranking import first_per_key
from tunewright.rules import MigrationRules
from tunewright.sources.catalog import Catalog
from tunewright.sources.schemas import LINK_KEY

RULES = MigrationRules()


def get_recent_entries(
    spark: SparkSession, data_dir: str, rules: MigrationRules = RULES
) -> DataFrame:
    """Return the legacy playlist entries created strictly after the cutoff."""
    return Catalog(spark, data_dir)["collection_video"].filter(
        entries.is_after_cutoff(rules)
    )


def get_entry_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return legacy playlist entries with invalid ``ext`` nulled for the link table's JSON column."""
    legacy_entries_df = Catalog(spark, data_dir)["collection_video"]
    return legacy_entries_df.withColumn("ext", valid_or_null(col("ext")))


def get_joined_entries(
    spark: SparkSession, data_dir: str, rules: MigrationRules = RULES
) -> DataFrame:
    """Return recent entries joined to their active playlist, its owner and their valid video's URL."""
    catalog = Catalog(spark, data_dir)
    eligible_df = entries.get_eligible_entries(
        catalog, entries.get_valid_videos(catalog, rules), rules
    )
    return eligible_df.select(*entries.ENTRY_COLUMNS, "user_id")


def get_unlinked_items(
    spark: SparkSession, data_dir: str, rules: MigrationRules = RULES
) -> DataFrame:
    """Count the entries for each playlist and derived URL that has no existing link."""
    pending_df = entries.pending_entries(Catalog(spark, data_dir), rules)
    return pending_df.groupBy(*entries.ITEM).agg(count("*").alias("entries"))


def sorted_entries(
    spark: SparkSession, data_dir: str, rules: MigrationRules = RULES
) -> DataFrame:
    """Return the pending entries sorted by playlist, then by rank."""
    pending_df = entries.pending_playlist_entries(spark, data_dir, rules)
    return pending_df.orderBy("collection_uuid", *links.ENTRY_ORDER)


def get_first_entries(
    spark: SparkSession, data_dir: str, rules: MigrationRules = RULES
) -> DataFrame:
    """Deduplicate pending entries, keeping the first for each playlist and URL."""
    pending_df = entries.pending_playlist_entries(spark, data_dir, rules)
    return first_per_key(pending_df, entries.ITEM, links.ENTRY_ORDER)


def get_distinct_pending_urls(
    spark: SparkSession, data_dir: str, rules: MigrationRules = RULES
) -> DataFrame:
    """Return the distinct URLs of the pending entries."""
    return entries.get_pending_urls(Catalog(spark, data_dir), rules)


def get_urls_without_source(
    spark: SparkSession, data_dir: str, rules: MigrationRules = RULES
) -> DataFrame:
    """Return the distinct URLs of valid videos that have no candidate source."""
    catalog = Catalog(spark, data_dir)
    urls_df = entries.get_valid_videos(catalog, rules).select("youtube_url").distinct()
    return urls_df.join(
        sources.best_sources(catalog, rules), "youtube_url", "left_anti"
    )


def get_sources_with_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid sources that reference a track."""
    return sources.get_valid_track_sources(Catalog(spark, data_dir))


def get_tracks_with_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid tracks that match a valid release on title and artist."""
    return get_released_tracks(Catalog(spark, data_dir))


def parse_log_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the count in each ``track_counts`` row into a numeric ``source_count``."""
    track_counts_df = Catalog(spark, data_dir)["track_counts"]
    return track_counts_df.withColumn("source_count", sources.logged_count())


def get_tracks_with_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the released tracks with their logged source count, where available."""
    return sources.counted_tracks(Catalog(spark, data_dir))


def get_format_scores(
    spark: SparkSession, data_dir: str, rules: MigrationRules = RULES
) -> DataFrame:
    """Return the format score of every source."""
    score = sources.format_score(col("format_id"), rules.preferred_formats)
    return Catalog(spark, data_dir)["datasources"].select(
        "id", "format_id", score.alias("format_score")
    )


def get_url_tracks(
    spark: SparkSession, data_dir: str, rules: MigrationRules = RULES
) -> DataFrame:
    """Return the candidates' distinct combinations of URL, track, source count and format score."""
    candidates_df = sources.candidates(Catalog(spark, data_dir), rules)
    return candidates_df.select(
        "source_uri", "track_id", "source_count", "format_score"
    ).distinct()


def get_candidate_positions(
    spark: SparkSession, data_dir: str, rules: MigrationRules = RULES
) -> DataFrame:
    """Return the rank of each candidate among the candidates for its URL."""
    ranked_df = sources.ranked_source_candidates(spark, data_dir, rules)
    return ranked_df.select("source_uri", "position", "datasource_id")


def get_best_source_per_url(
    spark: SparkSession, data_dir: str, rules: MigrationRules = RULES
) -> DataFrame:
    """Return the top-ranked candidate for every URL in the catalog."""
    return sources.select_best_candidates(
        sources.candidates(Catalog(spark, data_dir), rules)
    )


def flag_migrated_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each video from which any source, valid or not, was created."""
    catalog = Catalog(spark, data_dir)
    video_ids_df = catalog["videos"].select(col("id").alias("video_id"))
    migrated_ids_df = catalog["datasources"].select(
        col("old_video_id").alias("video_id")
    )
    return flag_matching(video_ids_df, migrated_ids_df, "already_migrated")


def get_preferred_links(
    spark: SparkSession, data_dir: str, rules: MigrationRules = RULES
) -> DataFrame:
    """Deduplicate existing and planned links by playlist and URL, preferring existing links."""
    catalog = Catalog(spark, data_dir)
    columns = [*LINK_KEY, "source_uri"]
    routed_df = entries.get_eligible_entries(
        catalog, links.routed_videos(catalog, rules), rules
    )
    planned_df = links.entries_to_links(links.first_entries(routed_df)).filter(
        "resolved"
    )
    existing_df = catalog["collection_datasource"].select(
        *columns, lit(False).alias("planned")
    )
    combined_df = existing_df.union(planned_df.select(*columns, lit(True)))
    return first_per_key(combined_df, ["collection_id", "source_uri"], ["planned"])


def build_stored_link_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the INSERT statement that would restore each existing link."""
    links_df = Catalog(spark, data_dir)["collection_datasource"]
    return links_df.select(*LINK_KEY, build_link_statement().alias("statement"))
