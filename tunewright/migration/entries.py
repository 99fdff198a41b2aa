"""Identify the old playlist entries that are pending migration."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from tunewright.functions.urls import build_video_url
from tunewright.functions.values import is_flag_set, timestamp_ntz_literal
from tunewright.operators.changes import union_all
from tunewright.operators.joins import lookup_join, broadcast_if_small
from tunewright.operators.membership import Membership
from tunewright.rules import MigrationRules
from tunewright.sources.catalog import Catalog

# In the new model a URL is unique within a playlist, even if several old entries map to it.
ITEM = ["collection_uuid", "youtube_url"]
ENTRY_COLUMNS = [*ITEM, "video_id", "rank", "ext"]


def playlists(catalog: Catalog) -> DataFrame:
    """Return all playlists with their join keys.

    Old entries reference ``collection_id``, and new links reference ``collection_uuid``.
    """
    return catalog["collections"].withColumnsRenamed(
        {"id": "collection_id", "uuid": "collection_uuid"}
    )


def get_active_playlists(catalog: Catalog) -> DataFrame:
    """Return the valid playlists of valid users."""
    active_playlists = playlists(catalog).filter(
        is_flag_set("valid") & is_flag_set("user_valid")
    )
    return active_playlists.select("collection_id", "collection_uuid", "user_id")


def get_playlist_key(catalog: Catalog) -> list[str]:
    """Return the columns that uniquely identify a playlist in the new model.

    The key includes the old id unless two playlists may share a uuid. Entries that were just joined
    on that id can then be grouped without another shuffle.
    """
    duplicate_hashes = (
        playlists(catalog)
        .groupBy(xxhash64("collection_uuid"))
        .count()
        .filter("count > 1")
    )
    return (
        ["collection_id", "collection_uuid"]
        if duplicate_hashes.isEmpty()
        else ["collection_uuid"]
    )


def filter_catalog_by_users(catalog: Catalog, users: DataFrame) -> Catalog:
    """Return a catalog view limited to the playlists, entries and links of the given users.

    A null ``user_id`` selects playlists without an owner. Use the view to find pending work, not to
    write results. If few playlists match, the large tables are scanned but not shuffled.
    """
    owners = broadcast_if_small(users.select(col("user_id").alias("owner")).distinct())
    is_owned = col("user_id").eqNullSafe(col("owner"))
    owned_playlists = broadcast_if_small(
        catalog["collections"].join(owners, is_owned, "left_semi")
    )

    def filter_table(table_name: str, key_column: str) -> DataFrame:
        keys = owned_playlists.select(col(key_column).alias("collection_id"))
        return catalog[table_name].join(keys, "collection_id", "left_semi")

    return catalog.replace(
        collections=owned_playlists,
        collection_video=filter_table("collection_video", "id"),
        collection_datasource=filter_table("collection_datasource", "uuid"),
    )


def get_video_urls(catalog: Catalog, rules: MigrationRules) -> DataFrame:
    """Return every video's URL and ``valid`` flag."""
    return catalog["videos"].select(
        col("id").alias("video_id"),
        build_video_url(col("filename"), rules.url_prefix).alias("youtube_url"),
        "valid",
    )


def get_valid_videos(catalog: Catalog, rules: MigrationRules) -> DataFrame:
    """Return the id and URL of every valid video."""
    return get_video_urls(catalog, rules).filter(is_flag_set("valid")).drop("valid")


def linked_items(catalog: Catalog) -> DataFrame:
    """Return the distinct (playlist, URL) pairs that already exist in the new model."""
    links = catalog["collection_datasource"].filter(col("source_uri").isNotNull())
    return links.select("collection_id", "source_uri").toDF(*ITEM).distinct()


def build_link_membership(catalog: Catalog) -> Membership:
    """Build a lookup of linked (playlist, URL) pairs, to check entries during the playlist join."""
    links = catalog["collection_datasource"].select("collection_id", "source_uri")
    return Membership(links.toDF(*ITEM))


def get_playlists_with_link_arrays(catalog: Catalog, linked: Membership) -> DataFrame:
    """Return the active playlists, each with its link arrays from ``linked``."""
    return get_active_playlists(catalog).join(
        linked.lists(hot_owners=False), "collection_uuid", "left"
    )


def unlinked(
    entries: DataFrame, linked: Membership, unlisted: DataFrame | None = None
) -> list[DataFrame]:
    """Return the entries that have no link, as a list of DataFrames to union.

    ``entries`` must already be joined to the link arrays from ``linked``.
    """
    flagged_dfs = linked.flag(entries, "_linked", unlisted=unlisted)
    return [df.filter(~col("_linked")).drop("_linked") for df in flagged_dfs]


def is_after_cutoff(rules: MigrationRules) -> Column:
    """Check whether an entry was created after the cutoff; null if ``created_at`` is null."""
    return col("created_at") > timestamp_ntz_literal(rules.cutoff)


def get_eligible_entries(
    catalog: Catalog, videos: DataFrame, rules: MigrationRules
) -> DataFrame:
    """Return the post-cutoff entries of active playlists, joined to all columns of ``videos``.

    The entries table is the largest, so compute video-level columns on ``videos`` beforehand to
    avoid another join against the entries.
    """
    recent_entries = catalog["collection_video"].filter(is_after_cutoff(rules))
    return lookup_join(
        recent_entries.join(get_active_playlists(catalog), "collection_id"),
        videos,
        ["video_id"],
    )


def get_entries_with_link_arrays(
    catalog: Catalog, videos: DataFrame, linked: Membership, rules: MigrationRules
) -> DataFrame:
    """Return the eligible entries, each with its playlist's link arrays from ``linked``.

    Playlists are joined last, with their link arrays attached. The entries are therefore shuffled
    twice, never carrying the long playlist uuid, and end up partitioned by playlist.
    """
    recent_entries = catalog["collection_video"].filter(is_after_cutoff(rules))
    playlists_with_links = get_playlists_with_link_arrays(catalog, linked)
    return lookup_join(recent_entries, videos, ["video_id"]).join(
        playlists_with_links, "collection_id"
    )


def pending_entries(
    catalog: Catalog, rules: MigrationRules, videos: DataFrame | None = None
) -> DataFrame:
    """Return eligible entries whose playlist has no link to their URL yet, including duplicates."""
    videos = get_valid_videos(catalog, rules) if videos is None else videos
    linked = build_link_membership(catalog)
    return union_all(
        unlinked(get_entries_with_link_arrays(catalog, videos, linked, rules), linked)
    )


def get_pending_urls(
    catalog: Catalog, rules: MigrationRules, videos: DataFrame | None = None
) -> DataFrame:
    """Return the distinct URLs of pending entries, including null if a filename is missing."""
    return pending_entries(catalog, rules, videos).select("youtube_url").distinct()


def pending_playlist_entries(
    spark: SparkSession, data_dir: str, rules: MigrationRules = MigrationRules()
) -> DataFrame:
    """Find the old playlist entries that have no link in the new model, with their video URLs."""
    return pending_entries(Catalog(spark, data_dir), rules).select(*ENTRY_COLUMNS)
