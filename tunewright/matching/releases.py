"""Match tracks to store releases by title and artist, since the tables share no id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, length, when

from tunewright.functions.text import fold
from tunewright.functions.values import is_flag_set
from tunewright.operators.edit_distance import edit_distance_join
from tunewright.operators.joins import semi_join, lookup_join
from tunewright.operators.ranking import first_per_key
from tunewright.session import materialize, run_concurrently
from tunewright.sources.catalog import Catalog

NAME_COLUMNS = ["title", "artist"]
NORMALIZED_NAME_COLUMNS = ["folded_title", "folded_artist"]


def with_normalized_name(df: DataFrame) -> DataFrame:
    """Add ``folded_title`` and ``folded_artist``, normalized for case and accents."""
    return df.withColumns(
        {
            normalized: fold(col(name))
            for name, normalized in zip(NAME_COLUMNS, NORMALIZED_NAME_COLUMNS)
        }
    )


def get_release_names(catalog: Catalog) -> DataFrame:
    """Return ``title`` and ``artist`` of each valid release that has both, including duplicates."""
    valid_releases = catalog["releases"].filter(is_flag_set("valid"))
    names = valid_releases.select("track_name", "track_artist").toDF(*NAME_COLUMNS)
    # Joins on these columns infer the same filter, so plans with and without one share a shuffle.
    return names.filter(isnotnull("title") & isnotnull("artist"))


def get_released_tracks(catalog: Catalog) -> DataFrame:
    """Return the ``track_id`` of valid tracks whose title and artist equal a valid release's."""
    tracks = catalog["tracks"].filter(is_flag_set("valid")).select("id", *NAME_COLUMNS)
    return semi_join(tracks, get_release_names(catalog)).select(
        col("id").alias("track_id")
    )


def count_release_matches(catalog: Catalog, tracks: DataFrame) -> DataFrame:
    """Count the valid releases that match each track, both exactly and after normalization."""
    exact_counts = (
        get_release_names(catalog)
        .groupBy(*NAME_COLUMNS)
        .agg(count("*").alias("exact_releases"))
    )
    normalized_counts = (
        with_normalized_name(exact_counts)
        .groupBy(*NORMALIZED_NAME_COLUMNS)
        .agg(F.sum("exact_releases").alias("folded_releases"))
    )
    tracks_with_counts = lookup_join(
        tracks.select(col("id").alias("track_id"), *NAME_COLUMNS),
        exact_counts,
        NAME_COLUMNS,
        "left",
    )
    return (
        lookup_join(
            with_normalized_name(tracks_with_counts),
            normalized_counts,
            NORMALIZED_NAME_COLUMNS,
            "left",
        )
        .select("track_id", "exact_releases", "folded_releases")
        .fillna(0)
    )


def track_release_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match every track to store releases by title and artist, exactly and after normalization."""
    catalog = Catalog(spark, data_dir)
    match_kind = (
        when(col("exact_releases") > 0, "exact")
        .when(col("folded_releases") > 0, "folded")
        .otherwise("none")
    )
    return count_release_matches(catalog, catalog["tracks"]).withColumn(
        "match_kind", match_kind
    )


def fuzzy_release_match(
    spark: SparkSession, data_dir: str, max_edits: int = 2, min_length: int = 5
) -> DataFrame:
    """Suggest a release for valid tracks that are unmatched only because of a typo in the title.

    Names are normalized before comparison. The suggestion is the closest title by the same artist
    within edit distance ``max_edits``, with no false negatives. Titles shorter than ``min_length``
    characters are skipped because a typo cannot be distinguished from a different song.
    """
    catalog = Catalog(spark, data_dir)
    valid_tracks = (
        catalog["tracks"]
        .filter(is_flag_set("valid"))
        .select("id", *NAME_COLUMNS)
        .dropna()
    )
    release_names = with_normalized_name(get_release_names(catalog).distinct())
    tracks, releases = run_concurrently(
        spark,
        lambda: materialize(with_normalized_name(valid_tracks).drop(*NAME_COLUMNS)),
        lambda: materialize(
            first_per_key(release_names, NORMALIZED_NAME_COLUMNS, NAME_COLUMNS)
        ),
    )
    unmatched_names = materialize(
        tracks.filter(length("folded_title") >= min_length)
        .select(*NORMALIZED_NAME_COLUMNS)
        .distinct()
        .join(releases, NORMALIZED_NAME_COLUMNS, "left_anti")
    )
    candidate_releases = releases.withColumnRenamed("folded_title", "release_title")
    fuzzy_matches = edit_distance_join(
        unmatched_names,
        candidate_releases,
        "folded_title",
        "release_title",
        ["folded_artist"],
        max_edits,
    )
    return lookup_join(
        tracks,
        first_per_key(fuzzy_matches, NORMALIZED_NAME_COLUMNS, ["distance"]),
        NORMALIZED_NAME_COLUMNS,
    ).select(
        col("id").alias("track_id"),
        col("title").alias("track_name"),
        col("artist").alias("track_artist"),
        "distance",
    )
