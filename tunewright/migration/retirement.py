"""Post-migration cleanup: archive legacy playlist entries that links have replaced."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from tunewright.functions.values import is_flag_set
from tunewright.migration.entries import (
    ITEM,
    build_link_membership,
    playlists,
    get_video_urls,
)
from tunewright.migration.links import get_migrated_sources
from tunewright.operators.changes import union_all
from tunewright.operators.joins import flag_matching, semi_join, lookup_join
from tunewright.plans.runs import Run
from tunewright.rules import MigrationRules
from tunewright.session import materialize
from tunewright.sources.catalog import Catalog

PLAYLIST_VIDEO_KEY = ["collection_id", "video_id"]


def replaced_pairs(catalog: Catalog, rules: MigrationRules) -> DataFrame:
    """Return legacy (playlist, video) pairs whose URL the new playlist links via a valid source."""
    valid_source_ids = (
        catalog["datasources"]
        .filter(is_flag_set("valid"))
        .select("id")
        .toDF("datasource_id")
    )
    links = semi_join(catalog["collection_datasource"], valid_source_ids)
    links = materialize(links.select("collection_id", "source_uri"))
    membership = build_link_membership(catalog.replace(collection_datasource=links))
    playlist_lookup = (
        playlists(catalog)
        .select(PLAYLIST_VIDEO_KEY[0], ITEM[0])
        .join(membership.lists(), ITEM[0], "left")
    )
    pairs = catalog["collection_video"].select(*PLAYLIST_VIDEO_KEY)
    pairs = lookup_join(pairs, get_video_urls(catalog, rules), ["video_id"]).join(
        playlist_lookup, "collection_id"
    )
    return (
        union_all(membership.flag(pairs, "linked"))
        .filter("linked")
        .select(*PLAYLIST_VIDEO_KEY)
        .distinct()
    )


def old_model_retirement(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: MigrationRules = MigrationRules(),
) -> DataFrame:
    """Archive playlist entries replaced by the new model and report which videos can be retired.

    Writes ``entry_archive`` before writing the remaining entries to ``collection_video``. A video's
    ``action`` is ``keep`` if any of its entries remain, ``keep_file`` if a source uses its file,
    and otherwise ``retire``. Rerun with the same ``out_dir`` to resume.
    """
    catalog = Catalog(spark, data_dir)
    run = Run.over(catalog, out_dir, job="retirement", url_prefix=rules.url_prefix)
    entries = catalog["collection_video"]
    replaced_keys = run.step("replaced_pairs", lambda: replaced_pairs(catalog, rules))
    flagged = run.step(
        "marked_entries", lambda: flag_matching(entries, replaced_keys, "replaced")
    )
    is_replaced = col("replaced")
    archived = run.step(
        "entry_archive", lambda: flagged.filter(is_replaced).drop("replaced")
    )
    retained = run.step(
        "collection_video", lambda: flagged.filter(~is_replaced).drop("replaced")
    )

    videos = catalog["videos"].select(col("id").alias("video_id"))
    for count_col, df in (("entries_archived", archived), ("entries_kept", retained)):
        counts = df.groupBy("video_id").agg(count("*").alias(count_col))
        videos = videos.join(counts, "video_id", "left").fillna({count_col: 0})
    action = (
        when(col("entries_kept") > 0, "keep")
        .when(col("migrated_id").isNotNull(), "keep_file")
        .otherwise("retire")
    )
    videos_with_sources = videos.join(get_migrated_sources(catalog), "video_id", "left")
    return videos_with_sources.select(*videos.columns, action.alias("action"))
