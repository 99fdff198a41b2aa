"""Resolve the free-text artist names of tracks, albums, videos and releases to artist records.

Name matching ignores case, accents, spaces and punctuation. An artist matches the name on their
record and any alias: a name that editors listed under them and that no artist record has. Channel
names such as "BoVEVO" are matched without their suffix. A mention's ``resolution`` is the first of
these rules that applies:

* ``editor``: page worksheets list this specific track or album under an artist;
* ``name``: exactly one artist matches the name;
* ``same_title``: several artists match, and editors assigned a work with the same title and name;
* ``ambiguous``: several artists match and cannot be disambiguated;
* ``video_title``: a video's artist is unknown, but its title contains a known artist's name;
* ``track_title``: a video's artist is a channel or blank, and its title matches a track title
  that belongs to exactly one artist;
* ``channel``: the name is an uploader's channel name;
* ``unknown`` or ``no_name``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    nullif,
    regexp_replace,
    to_json,
    when,
)

from tunewright.functions.text import fold, squash, title_parts
from tunewright.operators.changes import union_all
from tunewright.operators.joins import anti_join, flag_matching, lookup_join
from tunewright.operators.ranking import first_per_key
from tunewright.session import materialize
from tunewright.sources.catalog import Catalog
from tunewright.sources.worksheets import PAGE_KINDS, data_rows, is_kind, value_by_kind

MENTION_KEY = ["source_table", "item_key"]
# Suffixes of uploader channel names, and video quality suffixes found in some titles.
CHANNEL_SUFFIX_PATTERN = "(channel|vevo|topic|official)+$"
QUALITY_SUFFIX_PATTERN = r"\s(hd|hq|4k)\s*$"


def extract_artist_mentions(catalog: Catalog) -> DataFrame:
    """Return one row per track, album, video and distinct release.

    A release's key is its title and artist encoded as a JSON array.
    """
    releases = catalog["releases"].select("track_name", "track_artist").distinct()
    tables = {
        "tracks": catalog["tracks"].select("id", "title", "artist"),
        "albums": catalog["albums"].select("uuid", "title", "artist"),
        "videos": catalog["videos"].select(col("id").cast("string"), "title", "artist"),
        "releases": releases.select(to_json(array(*releases.columns)), "*"),
    }
    mentions = union_all(
        df.toDF("item_key", "title", "artist_name").withColumn(
            "source_table", lit(table_name)
        )
        for table_name, df in tables.items()
    )
    return mentions.withColumns(
        {"title": fold(col("title")), "name_key": squash(fold(col("artist_name")))}
    )


def get_editor_assigned_artists(catalog: Catalog) -> DataFrame:
    """Return the existing artist most often assigned to each track and album in page worksheets."""
    page_rows = data_rows(
        catalog["sheet_rows"].filter(is_kind(*PAGE_KINDS)), ["item_key", "artist_uuid"]
    )
    artists = catalog["artists"].select(col("uuid").alias("artist_uuid"))
    votes = (
        page_rows.join(artists, "artist_uuid", "left_semi")
        .withColumn(
            "source_table", value_by_kind({kind: kind.table for kind in PAGE_KINDS})
        )
        .groupBy(*MENTION_KEY, col("artist_uuid").alias("by_editor"))
        .agg((-count("*")).alias("place"))
    )
    return first_per_key(votes, MENTION_KEY, ["place"]).drop("place")


def artist_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the catalog's artist names to artists, disambiguating shared and channel names.

    ``artist_uuid`` is null when the evidence is insufficient. ``namesakes`` is the number of
    artists that match the name.
    """
    catalog = Catalog(spark, data_dir)
    mentions = materialize(
        lookup_join(
            extract_artist_mentions(catalog),
            get_editor_assigned_artists(catalog),
            MENTION_KEY,
            "left",
        )
    )
    editor_assigned = mentions.filter(
        col("by_editor").isNotNull() & (col("name_key") != "")
    )
    primary_names = catalog["artists"].select(
        squash(fold(col("name"))).alias("name_key"), "uuid"
    )
    aliases = anti_join(
        editor_assigned.select("name_key", "by_editor"),
        primary_names.select("name_key"),
    )
    name_lookup = materialize(
        primary_names.union(aliases)
        .filter(col("name_key") != "")
        .groupBy("name_key")
        .agg(
            count_distinct("uuid").alias("namesakes"),
            _unique_value_or_null("uuid").alias("by_name"),
        )
    )
    work_lookup = editor_assigned.groupBy("name_key", "title").agg(
        _unique_value_or_null("by_editor").alias("by_work")
    )

    evidence = lookup_join(
        _strip_channel_suffixes(mentions, name_lookup),
        name_lookup,
        ["name_key"],
        "left",
    )
    evidence = lookup_join(evidence, work_lookup, ["name_key", "title"], "left")
    evidence = lookup_join(
        evidence, _infer_artists_from_titles(mentions, name_lookup), MENTION_KEY, "left"
    )
    is_channel = col("is_channel")
    by_track = when(is_channel | (col("name_key") == ""), col("by_track"))
    resolution = (
        when(col("by_editor").isNotNull(), "editor")
        .when(col("by_name").isNotNull(), "name")
        .when(col("by_work").isNotNull(), "same_title")
        .when(col("namesakes").isNotNull(), "ambiguous")
        .when(col("by_title").isNotNull(), "video_title")
        .when(by_track.isNotNull(), "track_title")
        .when(is_channel, "channel")
        .when(col("name_key") != "", "unknown")
        .otherwise("no_name")
    )
    by_title = when(col("namesakes").isNull(), coalesce("by_title", by_track))
    return evidence.select(
        *MENTION_KEY,
        "artist_name",
        coalesce("by_editor", "by_name", "by_work", by_title).alias("artist_uuid"),
        resolution.alias("resolution"),
        coalesce("namesakes", lit(0)).alias("namesakes"),
    )


def _strip_channel_suffixes(mentions: DataFrame, name_lookup: DataFrame) -> DataFrame:
    """Strip channel suffixes from video artist names and flag those rows as ``is_channel``.

    Names that already match a known artist are left unchanged.
    """
    name_key = col("name_key")
    is_video = col("source_table") == "videos"
    is_channel = is_video & ~col("known") & name_key.rlike(CHANNEL_SUFFIX_PATTERN)
    stripped_name = when(
        is_channel, regexp_replace(name_key, CHANNEL_SUFFIX_PATTERN, "")
    ).otherwise(name_key)
    flagged = flag_matching(mentions, name_lookup.select("name_key"), "known")
    return flagged.withColumns(
        {"is_channel": is_channel, "name_key": stripped_name}
    ).drop("known")


def _infer_artists_from_titles(
    mentions: DataFrame, name_lookup: DataFrame
) -> DataFrame:
    """Return the unique artist, if any, whose name or track matches a whole video title segment."""
    tracks = lookup_join(
        mentions.filter(col("source_table") == "tracks"),
        name_lookup,
        ["name_key"],
        "left",
    )
    # Treat an unresolved track artist as a different artist, which makes the title ambiguous.
    performers = (
        tracks.withColumn("performer", coalesce("by_editor", "by_name", lit("")))
        .groupBy(squash(col("title")).alias("name_key"))
        .agg(nullif(_unique_value_or_null("performer"), lit("")).alias("performer"))
    )
    title_segments = (
        mentions.filter(col("source_table") == "videos")
        .select(*MENTION_KEY, explode(title_parts(col("title"))).alias("part"))
        .select(
            *MENTION_KEY,
            squash(regexp_replace("part", QUALITY_SUFFIX_PATTERN, "")).alias(
                "name_key"
            ),
        )
    )
    matches = lookup_join(
        title_segments,
        name_lookup.unionByName(performers, allowMissingColumns=True),
        ["name_key"],
    )
    return matches.groupBy(*MENTION_KEY).agg(
        _unique_value_or_null("by_name").alias("by_title"),
        _unique_value_or_null("performer").alias("by_track"),
    )


def _unique_value_or_null(column: str) -> Column:
    """Aggregate to the group's only distinct non-null value, or null if there isn't exactly one."""
    return when(F.min(column) == F.max(column), F.min(column))
