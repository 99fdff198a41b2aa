"""Build the links that migrate pending playlist entries to the new data model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from tunewright.functions.json_docs import is_valid
from tunewright.migration.entries import (
    ENTRY_COLUMNS,
    ITEM,
    get_eligible_entries,
    linked_items,
    get_valid_videos,
)
from tunewright.migration.sources import best_sources
from tunewright.operators.joins import lookup_join
from tunewright.operators.ranking import first_per_key
from tunewright.rules import MigrationRules
from tunewright.session import run_concurrently
from tunewright.sources.catalog import Catalog
from tunewright.sources.outputs import Output

# Sort order for deduplication: the first entry per playlist and URL is kept.
ENTRY_ORDER = ["rank", "video_id", "ext"]
# Sort order of links in change sets and scripts.
LINK_ORDER = ["collection_id", "priority", "source_uri"]


def get_migrated_sources(catalog: Catalog) -> DataFrame:
    """Return the lowest source id for each previously migrated video, including invalid sources."""
    sources = catalog["datasources"].filter(col("old_video_id").isNotNull())
    return sources.groupBy(col("old_video_id").alias("video_id")).agg(
        F.min("id").alias("migrated_id")
    )


def routed_videos(
    catalog: Catalog, rules: MigrationRules, videos: DataFrame | None = None
) -> DataFrame:
    """Add the replacement ``datasource_id`` to ``videos`` (by default, all valid videos).

    Uses the best source for the video's URL, in which case ``matched`` is true. Falls back to a
    source previously migrated from the video, or null if there is none.
    """
    videos = get_valid_videos(catalog, rules) if videos is None else videos
    return (
        lookup_join(videos, best_sources(catalog, rules), ["youtube_url"], "left")
        .join(get_migrated_sources(catalog), "video_id", "left")
        .select(
            *videos.columns,
            coalesce("datasource_id", "migrated_id").alias("datasource_id"),
            col("datasource_id").isNotNull().alias("matched"),
        )
    )


def first_entries(entries: DataFrame, *carried: str) -> DataFrame:
    """Deduplicate entries of routed videos by playlist and URL, treating null URLs as equal.

    Any ``carried`` columns are passed through.
    """
    return first_per_key(
        entries.select(*ENTRY_COLUMNS, "datasource_id", "matched", *carried),
        ITEM,
        ENTRY_ORDER,
    )


def get_deduplicated_entries(
    catalog: Catalog, videos: DataFrame, rules: MigrationRules
) -> DataFrame:
    """Return the pending entries for the routed ``videos``, deduplicated by ``first_entries``.

    Deduplication runs before the anti join with linked items. Both sides are then unique on the
    join key and co-partitioned, so the join needs no extra shuffle and cannot be skewed.
    """
    deduplicated = first_entries(get_eligible_entries(catalog, videos, rules))
    return deduplicated.join(linked_items(catalog), ITEM, "left_anti")


def entries_to_links(entries: DataFrame, *carried: str) -> DataFrame:
    """Convert deduplicated entries to link table rows, passing through any ``carried`` columns.

    A link is ``resolved`` if it has both a source and a URL. An ``ext`` value that the table's JSON
    column would reject is moved to ``invalid_ext``.
    """
    return entries.withColumn(
        "_sound", col("ext").isNull() | is_valid(col("ext"))
    ).select(
        col("collection_uuid").alias("collection_id"),
        "datasource_id",
        col("rank").alias("priority"),
        when(col("_sound"), col("ext")).alias("ext"),
        col("youtube_url").alias("source_uri"),
        (col("datasource_id").isNotNull() & col("youtube_url").isNotNull()).alias(
            "resolved"
        ),
        when(~col("_sound"), col("ext")).alias("invalid_ext"),
        *carried,
    )


def build_pending_links(catalog: Catalog, rules: MigrationRules) -> DataFrame:
    """Build one link per pending playlist and URL, using the catalog's existing sources."""
    return entries_to_links(
        get_deduplicated_entries(catalog, routed_videos(catalog, rules), rules)
    )


def links_via_best_source(
    spark: SparkSession, data_dir: str, rules: MigrationRules = MigrationRules()
) -> DataFrame:
    """Link pending entries to the best source for their URL, once per playlist and URL."""
    catalog = Catalog(spark, data_dir)
    videos = routed_videos(catalog, rules).filter(col("matched"))
    return get_deduplicated_entries(catalog, videos, rules).drop("matched")


def links_via_migrated_source(
    spark: SparkSession, data_dir: str, rules: MigrationRules = MigrationRules()
) -> DataFrame:
    """Link pending entries whose URL has no usable source to the one migrated from their video.

    The source is null if the video of the entry kept by deduplication was never migrated.
    """
    catalog = Catalog(spark, data_dir)
    videos = routed_videos(catalog, rules).filter(~col("matched"))
    return get_deduplicated_entries(catalog, videos, rules).drop("matched")


def playlist_links(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: MigrationRules = MigrationRules(),
) -> DataFrame:
    """Build all links that migrate pending playlist entries to the new data model.

    Saves resolved links as the change set ``new_links``, in playlist order, and the rest as
    ``unresolved_links``. Links whose ``ext`` is invalid JSON are reported in ``invalid_link_ext``.
    """
    output = Output(spark, out_dir)
    # Columnar storage partitioned by "resolved" lets the reads below prune columns and partitions.
    links = output.save(
        "all_links", build_pending_links(Catalog(spark, data_dir), rules), ["resolved"]
    )
    result = links.drop("invalid_ext")
    resolved_links = result.filter("resolved").drop("resolved").orderBy(*LINK_ORDER)
    run_concurrently(
        spark,
        lambda: output.save("new_links", resolved_links),
        lambda: output.save(
            "unresolved_links", result.filter(~col("resolved")).drop("resolved")
        ),
        lambda: output.save(
            "invalid_link_ext", links.filter(col("invalid_ext").isNotNull())
        ),
    )
    return result
