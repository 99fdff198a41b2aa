"""Jobs that handle non-canonical watch URLs, such as short links, which exact matching misses.

These variants cause the migration to create duplicate sources and to add videos to playlists that
already contain them. Run these jobs before the migration.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, min_by, struct

from tunewright.functions.urls import canonicalize_url
from tunewright.migration.entries import get_valid_videos, pending_entries
from tunewright.migration.sources import candidate_rank, candidates
from tunewright.operators.changes import updated
from tunewright.operators.joins import lookup_join
from tunewright.rules import MigrationRules
from tunewright.sources.catalog import Catalog
from tunewright.sources.schemas import LINK_KEY


def plan_url_repairs(catalog: Catalog, rules: MigrationRules) -> DataFrame:
    """Plan repairs for link URLs that are non-canonical, or null but available from the source."""
    sources = (
        catalog["datasources"]
        .select("id", "source_uri")
        .toDF("datasource_id", "sources_uri")
    )
    links = catalog["collection_datasource"].select(
        *LINK_KEY, col("source_uri").alias("old_uri")
    )
    old_uri = col("old_uri")
    links_with_fallback = links.filter(old_uri.isNotNull()).unionByName(
        links.filter(old_uri.isNull()).join(sources, "datasource_id"),
        allowMissingColumns=True,
    )
    canonical_uri = canonicalize_url(
        coalesce(old_uri, "sources_uri"), rules.url_prefix, rules.short_prefixes
    )
    return links_with_fallback.select(
        *links.columns, canonical_uri.alias("source_uri")
    ).filter(col("source_uri") != coalesce(old_uri, lit("")))


def link_url_repair(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: MigrationRules = MigrationRules(),
) -> DataFrame:
    """Canonicalize stored link URLs so the migration recognizes the links as already migrated.

    Saves the change set ``link_urls`` and a new snapshot of ``collection_datasource``.
    """
    catalog = Catalog(spark, data_dir)
    output = catalog.output(out_dir)
    repairs = output.save("link_urls", plan_url_repairs(catalog, rules))
    links = updated(catalog["collection_datasource"], repairs.drop("old_uri"), LINK_KEY)
    output.save("collection_datasource", links)
    return repairs


def variant_url_sources(
    spark: SparkSession, data_dir: str, rules: MigrationRules = MigrationRules()
) -> DataFrame:
    """Find unmatched URLs that have a usable source stored under a non-canonical variant.

    Returns each URL's best source, its stored ``source_uri`` and the number of pending entries.
    """
    catalog = Catalog(spark, data_dir)
    stored_uri = col("source_uri")
    variant_only_urls = (
        candidates(catalog, rules)
        .withColumn(
            "youtube_url",
            canonicalize_url(stored_uri, rules.url_prefix, rules.short_prefixes),
        )
        .groupBy("youtube_url")
        .agg(
            min_by(struct("datasource_id", stored_uri), candidate_rank()).alias("best"),
            bool_or(stored_uri == col("youtube_url")).alias("matched"),
        )
        .filter(~col("matched"))
    )
    best_sources = variant_only_urls.select("youtube_url", "best.*")
    videos = lookup_join(
        get_valid_videos(catalog, rules), best_sources, ["youtube_url"]
    )
    matched_entries = pending_entries(catalog, rules, videos)
    return matched_entries.groupBy(*best_sources.columns).agg(
        count("*").alias("pending_entries")
    )
