"""Detect duplicate tracks and near-duplicate playlists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from tunewright.functions.values import is_flag_set
from tunewright.migration.entries import get_active_playlists, get_valid_videos
from tunewright.migration.sources import get_valid_track_sources
from tunewright.operators.components import find_connected_components
from tunewright.operators.joins import lookup_join
from tunewright.operators.similar_sets import find_similar_sets
from tunewright.rules import MigrationRules
from tunewright.sources.catalog import Catalog


def duplicate_track_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster valid tracks that are likely to be the same recording.

    Two tracks are connected if they have the same title and artist, or valid sources with the same
    URL. Each connected component is a cluster, identified by its lowest track id.
    """
    catalog = Catalog(spark, data_dir)
    tracks = (
        catalog["tracks"]
        .filter(is_flag_set("valid"))
        .withColumnRenamed("id", "track_id")
    )
    named_tracks = tracks.filter((col("title") != "") & (col("artist") != ""))
    sources = (
        get_valid_track_sources(catalog)
        .filter(col("source_uri") != "")
        .join(tracks.select("track_id"), "track_id", "left_semi")
    )
    components = find_connected_components(
        _build_star_edges(named_tracks, "title", "artist").union(
            _build_star_edges(sources, "source_uri")
        )
    )
    cluster_members = (
        tracks.select("track_id")
        .join(components.toDF("track_id", "root"), "track_id", "left")
        .select("track_id", coalesce("root", "track_id").alias("cluster_id"))
    )
    cluster_sizes = components.groupBy(col("root").alias("cluster_id")).agg(
        (count("*") + 1).alias("cluster_size")
    )
    return (
        lookup_join(cluster_members, cluster_sizes, ["cluster_id"], "left")
        .select("track_id", "cluster_id", "cluster_size")
        .fillna({"cluster_size": 1})
    )


def similar_playlists(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 0.8,
    min_urls: int = 5,
    rules: MigrationRules = MigrationRules(),
) -> DataFrame:
    """Find pairs of active playlists that are duplicates or near-duplicates, before migration.

    ``similarity`` is the Jaccard similarity of the two playlists' URL sets.
    """
    catalog = Catalog(spark, data_dir)
    videos = get_valid_videos(catalog, rules)
    # Use each URL's lowest video id as a surrogate key: it is equally unique and much smaller.
    url_ids = videos.groupBy("youtube_url").agg(F.min("video_id").alias("url_id"))
    entries = catalog["collection_video"].join(
        get_active_playlists(catalog), "collection_id", "left_semi"
    )
    playlist_urls = lookup_join(
        entries, lookup_join(videos, url_ids, ["youtube_url"]), ["video_id"]
    )
    pairs = find_similar_sets(
        playlist_urls.select("collection_id", "url_id"), threshold, min_urls
    )
    return pairs.toDF("collection_a", "collection_b", "shared_urls", "similarity")


def _build_star_edges(df: DataFrame, *key_columns: str) -> DataFrame:
    """Build edges from each track to the lowest track id with the same key, avoiding all pairs."""
    tracks = df.select("track_id", *key_columns)
    hubs = tracks.groupBy(*key_columns).agg(
        F.min("track_id").alias("hub"), count("*").alias("size")
    )
    return lookup_join(tracks, hubs.filter(col("size") > 1), key_columns).select(
        "track_id", "hub"
    )
