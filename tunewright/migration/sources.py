"""Select the best catalog source for each URL.

A candidate is a valid source of a valid track that a store has released. Candidates are ranked by
their track's logged source count, then by format, then by id.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    get,
    lit,
    struct,
    when,
)

from tunewright.functions.json_docs import extract_text
from tunewright.functions.values import is_flag_set, whole_number
from tunewright.matching.releases import count_release_matches, get_released_tracks
from tunewright.migration.entries import (
    get_valid_videos,
    pending_entries,
    get_pending_urls,
)
from tunewright.operators.joins import anti_join, lookup_join, adaptive_semi_join
from tunewright.operators.ranking import with_row_number_per_key
from tunewright.rules import MigrationRules
from tunewright.session import materialize
from tunewright.sources.catalog import Catalog

# Scores for missing and non-preferred formats. Preferred formats score above both.
NO_FORMAT_SCORE, OTHER_FORMAT_SCORE = 6, 7
# Reasons a URL has no candidate, indexed by the furthest validation stage any of its sources reach.
UNMATCHED_REASONS = [
    "no_source",
    "source_invalid",
    "no_track",
    "track_invalid",
    "no_release",
]


def format_score(format_id: Column, preferred_formats: Sequence[str]) -> Column:
    """Score a format by preference; higher is better."""
    score = when(format_id != "", OTHER_FORMAT_SCORE).otherwise(NO_FORMAT_SCORE)
    for points, name in enumerate(reversed(preferred_formats), OTHER_FORMAT_SCORE + 1):
        score = when(format_id == name, points).otherwise(score)
    return score


def logged_count() -> Column:
    """Parse the count in a count log row; null unless it is a quoted or unquoted whole number."""
    return whole_number(extract_text(col("datasource_count"), "all"))


def get_logged_counts(catalog: Catalog) -> DataFrame:
    """Return the maximum ``source_count`` and the number of ``log_rows`` for each logged track."""
    return (
        catalog["track_counts"]
        .groupBy("track_id")
        .agg(F.max(logged_count()).alias("source_count"), count("*").alias("log_rows"))
    )


def get_valid_track_sources(catalog: Catalog) -> DataFrame:
    """Return the valid sources that have a non-empty ``track_id``."""
    sources = catalog["datasources"].filter(
        is_flag_set("valid") & (col("track_id") != "")
    )
    return sources.select(
        col("id").alias("datasource_id"), "source_uri", "track_id", "format_id"
    )


def counted_tracks(catalog: Catalog, tracks: DataFrame | None = None) -> DataFrame:
    """Add the logged ``source_count`` to ``tracks`` (by default, all released tracks)."""
    tracks = get_released_tracks(catalog) if tracks is None else tracks
    return tracks.join(get_logged_counts(catalog).drop("log_rows"), "track_id", "left")


def candidates(
    catalog: Catalog, rules: MigrationRules, tracks: DataFrame | None = None
) -> DataFrame:
    """Return the valid sources of ``counted_tracks`` that have a URL, with ranking columns."""
    tracks = counted_tracks(catalog) if tracks is None else tracks
    sources = get_valid_track_sources(catalog).filter(col("source_uri").isNotNull())
    score = format_score(col("format_id"), rules.preferred_formats)
    return lookup_join(
        sources.withColumn("format_score", score).drop("format_id"),
        tracks,
        ["track_id"],
    )


def candidate_rank() -> Column:
    """Return a sort key that is lowest for the best candidate.

    Counts are never negative, so candidates with a null count sort last.
    """
    return struct(
        coalesce(-col("source_count"), lit(1)).alias("by_count"),
        (-col("format_score")).alias("by_format"),
        "datasource_id",
        "source_count",
        "format_score",
    )


def select_best_candidates(scored_candidates: DataFrame) -> DataFrame:
    """Return the best candidate and the number of ``candidates`` for each URL."""
    return combine_winners(scored_candidates.withColumn("candidates", lit(1)))


def combine_winners(partial: DataFrame) -> DataFrame:
    """Merge partial ``select_best_candidates`` results computed on disjoint sets of candidates."""
    best = partial.groupBy("source_uri").agg(
        F.min(candidate_rank()).alias("best"), F.sum("candidates").alias("candidates")
    )
    return best.select(
        "source_uri",
        "best.datasource_id",
        "best.source_count",
        "best.format_score",
        "candidates",
    )


def best_sources(catalog: Catalog, rules: MigrationRules) -> DataFrame:
    """Map every ``youtube_url`` with a candidate, pending or not, to its best ``datasource_id``."""
    best = select_best_candidates(candidates(catalog, rules))
    return best.select(col("source_uri").alias("youtube_url"), "datasource_id")


def filter_catalog_by_videos(catalog: Catalog, videos: DataFrame) -> Catalog:
    """Return a view of the catalog with only the rows needed to select sources for ``videos``.

    Semi joins filter sources by ``youtube_url`` and ``video_id``, then the related tracks, releases
    and counts. This avoids ranking the whole catalog for a small set of videos.
    """
    all_sources = catalog["datasources"].select(
        "id", "source_uri", "old_video_id", "track_id", "format_id", "valid"
    )
    by_url = adaptive_semi_join(
        all_sources, videos.select(col("youtube_url").alias("source_uri"))
    )
    source_video_ids = all_sources.select("id", "old_video_id")
    by_video = adaptive_semi_join(
        source_video_ids, videos.select(col("video_id").alias("old_video_id"))
    )
    sources = materialize(by_url.unionByName(by_video, allowMissingColumns=True))
    track_ids = sources.select("track_id")
    tracks = catalog["tracks"].select("id", "title", "artist", "valid")
    tracks = materialize(adaptive_semi_join(tracks, track_ids.toDF("id")))
    release_keys = tracks.select("title", "artist").toDF("track_name", "track_artist")
    return catalog.replace(
        datasources=sources,
        tracks=tracks,
        releases=adaptive_semi_join(catalog["releases"], release_keys),
        track_counts=adaptive_semi_join(catalog["track_counts"], track_ids),
    )


def best_source_per_url(
    spark: SparkSession, data_dir: str, rules: MigrationRules = MigrationRules()
) -> DataFrame:
    """Select the best existing source for each URL pending migration."""
    catalog = Catalog(spark, data_dir)
    return get_pending_urls(catalog, rules).join(
        best_sources(catalog, rules), "youtube_url"
    )


def unmatched_urls(
    spark: SparkSession, data_dir: str, rules: MigrationRules = MigrationRules()
) -> DataFrame:
    """List the URLs pending migration that have no usable source in the catalog."""
    catalog = Catalog(spark, data_dir)
    matched_urls = best_sources(catalog, rules).select("youtube_url")
    return get_pending_urls(
        catalog, rules, anti_join(get_valid_videos(catalog, rules), matched_urls)
    )


def ranked_source_candidates(
    spark: SparkSession, data_dir: str, rules: MigrationRules = MigrationRules()
) -> DataFrame:
    """Rank all usable sources per URL to explain the selection and show the fallback order."""
    scored_candidates = candidates(Catalog(spark, data_dir), rules).select(
        "datasource_id", "source_uri", "track_id", "source_count", "format_score"
    )
    return with_row_number_per_key(
        scored_candidates, ["source_uri"], [candidate_rank()], "position"
    )


def best_source_folded(
    spark: SparkSession, data_dir: str, rules: MigrationRules = MigrationRules()
) -> DataFrame:
    """Select best sources under a case- and accent-insensitive collation and report the effect.

    Only the join between tracks and releases is relaxed. ``effect`` is ``gained`` where exact
    matching finds no source, and otherwise ``same`` or ``different``.
    """
    catalog = Catalog(spark, data_dir)
    release_counts = count_release_matches(
        catalog, catalog["tracks"].filter(is_flag_set("valid"))
    )
    tracks = release_counts.filter(col("folded_releases") > 0).select(
        "track_id", (col("exact_releases") > 0).alias("exact")
    )
    rank = candidate_rank()
    best = (
        candidates(catalog, rules, counted_tracks(catalog, tracks))
        .groupBy(col("source_uri").alias("youtube_url"))
        .agg(
            F.min(rank)["datasource_id"].alias("datasource_id"),
            F.min(when(col("exact"), rank))["datasource_id"].alias(
                "exact_datasource_id"
            ),
        )
    )
    effect = (
        when(col("exact_datasource_id").isNull(), "gained")
        .when(col("exact_datasource_id") == col("datasource_id"), "same")
        .otherwise("different")
    )
    return (
        get_pending_urls(catalog, rules)
        .join(best, "youtube_url")
        .withColumn("effect", effect)
    )


def unmatched_url_reasons(
    spark: SparkSession, data_dir: str, rules: MigrationRules = MigrationRules()
) -> DataFrame:
    """Report why each unmatched pending URL has no usable source and how many entries use it."""
    catalog = Catalog(spark, data_dir)
    tracks = (
        catalog["tracks"]
        .filter(col("id") != "")
        .select(col("id").alias("track_id"), is_flag_set("valid").alias("track_valid"))
        .join(
            get_released_tracks(catalog).withColumn("released", lit(True)),
            "track_id",
            "left",
        )
    )
    sources = catalog["datasources"].select(
        col("source_uri").alias("youtube_url"), "track_id", "valid"
    )
    reason_index = UNMATCHED_REASONS.index
    validation_stage = (
        when(~is_flag_set("valid"), reason_index("source_invalid"))
        .when(col("track_valid").isNull(), reason_index("no_track"))
        .when(~col("track_valid"), reason_index("track_invalid"))
        .when(col("released").isNull(), reason_index("no_release"))
        .otherwise(len(UNMATCHED_REASONS))
    )
    source_stats = (
        lookup_join(sources, tracks, ["track_id"], "left")
        .groupBy("youtube_url")
        .agg(F.max(validation_stage).alias("progress"), count("*").alias("sources"))
    )
    pending_counts = (
        pending_entries(catalog, rules)
        .filter(col("youtube_url").isNotNull())
        .groupBy("youtube_url")
        .agg(
            count("*").alias("pending_entries"),
            count_distinct("collection_id").alias("playlists"),
        )
    )
    return (
        pending_counts.join(source_stats, "youtube_url", "left")
        .fillna({"progress": reason_index("no_source"), "sources": 0})
        .withColumn("reason", get(lit(UNMATCHED_REASONS), "progress"))
        .filter(col("reason").isNotNull())
        .select("youtube_url", "reason", "sources", "pending_entries", "playlists")
    )
