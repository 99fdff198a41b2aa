"""Prioritize curation work by the number of playlists and users it affects."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_distinct,
    desc,
    explode,
    lit,
    when,
)

from tunewright.curation.wiki import wiki_url
from tunewright.functions.values import is_flag_set
from tunewright.migration.entries import get_active_playlists
from tunewright.migration.sources import get_valid_track_sources
from tunewright.operators.cover import greedy_cover
from tunewright.operators.joins import lookup_join
from tunewright.operators.ranking import top_per_key
from tunewright.session import create_summary_df
from tunewright.sources.catalog import Catalog
from tunewright.sources.outputs import Output
from tunewright.sources.worksheets import HEADER_ROW, SINGLE_PAGE

GAP_TYPES = ["wiki", "lyrics"]


def get_playlist_track_links(catalog: Catalog) -> DataFrame:
    """Return one row per link between an active playlist and a valid track source."""
    links = catalog["collection_datasource"].select(
        col("collection_id").alias("collection_uuid"), "datasource_id"
    )
    return (
        links.join(get_valid_track_sources(catalog), "datasource_id")
        .join(get_active_playlists(catalog), "collection_uuid")
        .select("track_id", "collection_id", "user_id")
    )


def backlog(catalog: Catalog, size: int) -> DataFrame:
    """Return the top ``size`` valid tracks per gap type, ranked by active playlist count."""
    playlist_counts = (
        get_playlist_track_links(catalog)
        .groupBy("track_id")
        .agg(count_distinct("collection_id").alias("playlists"))
    )
    missing_lyrics = ~coalesce("lyrics", lit("")).rlike(r"[^ \t\n\r]")
    gaps = [
        when(cond, gap)
        for gap, cond in zip(GAP_TYPES, (_is_missing_wiki(), missing_lyrics))
    ]
    tracks = _get_valid_tracks(catalog).select(
        "track_id", "title", "artist", explode(array(*gaps)).alias("gap")
    )
    track_gaps = tracks.filter(col("gap").isNotNull()).join(playlist_counts, "track_id")
    ranked = top_per_key(
        track_gaps, ["gap"], [desc("playlists"), "track_id"], size, "position"
    )
    return ranked.select("gap", "position", "track_id", "title", "artist", "playlists")


def backlog_sheets(tracks: DataFrame, sheet_date: date) -> DataFrame:
    """Format a backlog as one single-page worksheet per gap type, readable by the track reports."""
    key_header, *image_headers = [
        SINGLE_PAGE.header(field) for field in SINGLE_PAGE.required
    ]
    header = [key_header, "track_title", "artist", "playlists", *image_headers]
    header_rows = tracks.sparkSession.range(1, numPartitions=1).select(
        explode(lit(GAP_TYPES)).alias("gap"),
        lit(HEADER_ROW).alias("row_no"),
        lit(header).alias("cells"),
    )
    columns = ["track_id", "title", "artist", "playlists"]
    cells = array(*[coalesce(col(name).cast("string"), lit("")) for name in columns])
    rows = tracks.select(
        "gap", (col("position") + HEADER_ROW).alias("row_no"), cells.alias("cells")
    )
    return header_rows.unionByName(rows).select(
        concat(lit(f"{sheet_date}_backlog_"), "gap").alias("sheet"),
        lit(SINGLE_PAGE.name).alias("kind"),
        lit(sheet_date).alias("sheet_date"),
        col("row_no").cast("long"),
        "cells",
    )


def curation_backlog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    size: int = 200,
    sheet_date: date | None = None,
) -> DataFrame:
    """List the most playlisted tracks missing a wiki link or lyrics, and build editor worksheets.

    The worksheets are saved as ``backlog_sheets`` and dated ``sheet_date`` (default: today).
    """
    out = Output(spark, out_dir)
    tracks = out.save("backlog", backlog(Catalog(spark, data_dir), size))
    out.save("backlog_sheets", backlog_sheets(tracks, sheet_date or date.today()))
    return tracks


def curation_cover_plan(
    spark: SparkSession, data_dir: str, picks: int = 20
) -> DataFrame:
    """Greedily select the tracks missing a wiki link that cover the most distinct users."""
    catalog = Catalog(spark, data_dir)
    candidates = (
        _get_valid_tracks(catalog).filter(_is_missing_wiki()).select("track_id")
    )
    listeners = get_playlist_track_links(catalog).filter(col("user_id").isNotNull())
    links = lookup_join(listeners, candidates, ["track_id"], "left_semi")
    plan, total_users = [], 0
    for rank, (track_id, gain) in enumerate(
        greedy_cover(links, "track_id", "user_id", picks), 1
    ):
        total_users += gain
        plan.append((rank, track_id, gain, total_users))
    schema = "pick int, track_id string, new_users bigint, total_users bigint"
    return create_summary_df(spark, plan, schema)


def _get_valid_tracks(catalog: Catalog) -> DataFrame:
    return (
        catalog["tracks"]
        .filter(is_flag_set("valid"))
        .withColumnRenamed("id", "track_id")
    )


def _is_missing_wiki() -> Column:
    """Check for a null or empty wiki URL. Rejected links don't count: they were reviewed."""
    return coalesce(wiki_url(col("info")), lit("")) == ""
