"""Match videos to tracks with a classifier trained on editor assignments.

Tracks are indexed by blocking keys of varying selectivity, from title plus artist down to title
bigrams. Each video is joined to the index on keys derived from its own text. When several tracks
share a key, only those whose artist appears in the video's text are kept, falling back to all of
them if the video has no artist match at all. A classifier then scores the candidates.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_remove,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    flatten,
    get,
    least,
    lit,
    reverse,
    size,
    struct,
    transform,
    trim,
    try_divide,
    xxhash64,
    zip_with,
)

from tunewright.functions.text import (
    is_blank,
    containment_ratio,
    squash,
    title_parts,
    words,
)
from tunewright.functions.values import is_flag_set, timestamp_ntz_literal
from tunewright.learning.classifier import (
    bucketize_ratio,
    load_or_train_model,
    tokens,
    with_probability,
)
from tunewright.matching.releases import NAME_COLUMNS, with_normalized_name
from tunewright.operators.joins import flag_matching, semi_join, lookup_join, tiled_join
from tunewright.operators.ranking import first_per_key
from tunewright.session import materialize, run_concurrently
from tunewright.sources.catalog import Catalog
from tunewright.sources.outputs import Output


def get_labeled_track_names(catalog: Catalog) -> DataFrame:
    """Return ``video_id`` and the ``name`` of each valid track editors assigned to its sources."""
    tracks = (
        catalog["tracks"]
        .filter(is_flag_set("valid"))
        .withColumnRenamed("id", "track_id")
    )
    sources = catalog["datasources"].select(
        col("old_video_id").alias("video_id"), "track_id"
    )
    assigned = sources.dropna().join(tracks, "track_id")
    return assigned.select("video_id", struct(*NAME_COLUMNS).alias("name")).distinct()


def generate_track_candidates(catalog: Catalog, videos: DataFrame) -> DataFrame:
    """Generate candidate tracks for each video, with match features in ``tokens``."""
    valid = catalog["tracks"].filter(is_flag_set("valid"))
    tracks = materialize(
        with_normalized_name(
            valid.groupBy(*NAME_COLUMNS).agg(F.min("id").alias("track_id"))
        )
    )
    videos = with_normalized_name(videos.select("video_id", *NAME_COLUMNS))
    candidate_pairs = (
        _join_on_blocking_key(
            _build_track_blocking_keys(tracks), _build_video_blocking_keys(videos)
        )
        .groupBy("video_id", "track_id")
        .agg(F.min("sharing").alias("sharing"))
    )
    video_texts = videos.select(
        "video_id",
        concat_ws(" ", *NAME_COLUMNS).alias("text"),
        concat_ws(" ", "folded_title", "folded_artist").alias("folded_text"),
        words(col("folded_title")).alias("video_words"),
    )
    return (
        candidate_pairs.join(video_texts, "video_id")
        .join(tracks, "track_id")
        .select(
            "video_id",
            "track_id",
            struct(*NAME_COLUMNS).alias("name"),
            _match_features().alias("tokens"),
        )
    )


def video_track_matcher(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    score_from: datetime = datetime(2018, 5, 1),
    min_confidence: float = 0.2,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict the track for each video using only its title and artist.

    ``labelled`` flags videos that editors have already assigned. Predictions for migrated sources
    without a track are saved as the ``track_assignments`` change set.
    """
    catalog = Catalog(spark, data_dir)
    out = Output(spark, out_dir)
    labels = materialize(get_labeled_track_names(catalog))
    is_train = (col("created_at") < timestamp_ntz_literal(score_from)).eqNullSafe(True)
    videos = flag_matching(
        catalog["videos"].select(
            col("id").alias("video_id"), *NAME_COLUMNS, is_train.alias("past")
        ),
        labels.select("video_id"),
        "labelled",
    )
    videos = materialize(
        videos.filter(col("labelled") | ~col("past")).hint("rebalance")
    )
    train_videos = videos.filter(col("past"))
    holdout_videos = videos.filter(~col("past"))
    candidates = materialize(
        flag_matching(generate_track_candidates(catalog, videos), labels, "right")
    )

    examples = semi_join(candidates, train_videos.select("video_id"))
    model = load_or_train_model(out, examples, "right", model_dir)
    matches = with_probability(model, candidates, "confidence").filter(
        col("confidence") >= min_confidence
    )
    best = first_per_key(
        matches.withColumn("doubt", -col("confidence")), ["video_id"], ["doubt"]
    )
    scored = holdout_videos.join(best, "video_id", "left")
    scores = out.save(
        "scores",
        scored.select("video_id", "track_id", "confidence", "labelled", "right"),
    )

    unassigned_sources = catalog["datasources"].filter(is_blank(col("track_id")))
    assignments = unassigned_sources.select(
        "id", col("old_video_id").alias("video_id")
    ).join(scores.select("video_id", "track_id", "confidence").dropna(), "video_id")
    metrics = scores.filter(col("labelled")).agg(
        count("*").alias("labelled_videos"),
        count("track_id").alias("suggested"),
        try_divide(count_if("right"), count("*")).alias("accuracy"),
    )
    run_concurrently(
        spark,
        lambda: out.save("track_assignments", assignments),
        lambda: out.save("quality", metrics),
    )
    return scores.drop("right")


def _join_on_blocking_key(track_keys: DataFrame, video_keys: DataFrame) -> DataFrame:
    """Join videos to tracks by blocking key. ``sharing`` is the number of tracks with that key."""
    track_keys = materialize(track_keys)
    key_counts = track_keys.groupBy("key").agg(count("*").alias("sharing"))
    # Most video keys match no track, so attach the artist names only after the lookup.
    hits = lookup_join(
        video_keys.select("video_id", explode("keys").alias("key")), key_counts, ["key"]
    )
    matched_keys = materialize(hits.join(video_keys.drop("keys"), "video_id"))
    track_keys = materialize(semi_join(track_keys, matched_keys.select("key")))

    def explode_names(df: DataFrame) -> DataFrame:
        return df.withColumn("word", explode("names")).drop("names")

    pair_cols = ["video_id", "track_id", "sharing"]
    artist_matches = tiled_join(
        explode_names(matched_keys), explode_names(track_keys), ["key", "word"]
    )
    artist_matches = materialize(artist_matches.select(*pair_cols))
    flagged = flag_matching(
        matched_keys.drop("names"), artist_matches.select("video_id"), "served"
    )
    fallback_keys = materialize(flagged.filter((col("sharing") == 1) | ~col("served")))
    return artist_matches.union(
        tiled_join(fallback_keys, track_keys.drop("names"), ["key"]).select(*pair_cols)
    )


def _artist_name_variants(*variants: Column) -> Column:
    """Merge arrays of artist words and full names, dropping duplicates, nulls and empty strings."""
    distinct = array_distinct(concat(*variants))
    return array_remove(array_compact(distinct), "").alias("names")


def _key(kind: str, *texts: Column) -> Column:
    return xxhash64(lit(kind), *texts)


def _bigrams(terms: Column) -> Column:
    """Concatenate each pair of adjacent array elements."""
    return array_compact(zip_with(terms, F.slice(terms, 2, size(terms)), _joined))


def _joined(first: Column, second: Column) -> Column:
    return concat(first, second)


def _build_track_blocking_keys(tracks: DataFrame) -> DataFrame:
    song, artist = col("song"), col("by")
    keys = concat(
        array(
            _key("spelling", col("title")),
            _key("title", song),
            _key("by", artist, song),
        ),
        transform("words", lambda word: _key("by", artist, word)),
        transform(_bigrams(col("words")), lambda bigram: _key("pair", bigram)),
    )
    names = _artist_name_variants(words(col("folded_artist")), array(artist))
    return tracks.withColumns(
        {
            "song": squash(col("folded_title")),
            "by": squash(col("folded_artist")),
            "words": words(col("folded_title")),
        }
    ).select("track_id", names, explode(array_distinct(keys)).alias("key"))


def _build_video_blocking_keys(videos: DataFrame) -> DataFrame:
    """Build the blocking keys for each video.

    Any title part may be the song. The artist may be the first part, the last part or the value of
    the artist column.
    """
    parts = col("parts")
    artists = array(squash(col("folded_artist")), get(parts, 0), get(reverse(parts), 0))

    def build_artist_keys(artist: Column) -> Column:
        return transform(
            concat("songs", "words"), lambda song: _key("by", artist, song)
        )

    keys = concat(
        transform(title_parts(col("title")), lambda part: _key("spelling", trim(part))),
        transform("songs", lambda song: _key("title", song)),
        transform(_bigrams(col("words")), lambda bigram: _key("pair", bigram)),
        flatten(transform(array_distinct(artists), build_artist_keys)),
    )
    names = _artist_name_variants(col("words"), words(col("folded_artist")), artists)
    return (
        videos.withColumn("parts", transform(title_parts(col("folded_title")), squash))
        .withColumn("songs", concat(parts, _bigrams(parts)))
        .withColumn("words", words(col("folded_title")))
        .select("video_id", names, array_distinct(keys).alias("keys"))
    )


def _match_features() -> Column:
    text = col("folded_text")
    title = col("folded_title")
    artist = col("folded_artist")
    track_words = concat(words(title), words(artist))
    return tokens(
        title_whole=squash(text).contains(squash(title)),
        artist_whole=(squash(artist) != "") & squash(text).contains(squash(artist)),
        title_words=bucketize_ratio(containment_ratio(words(title), words(text))),
        artist_words=bucketize_ratio(containment_ratio(words(artist), words(text))),
        unexplained=least(size(array_except("video_words", track_words)), lit(4)),
        same_spelling=col("text").contains(col("title")),
        unshared_key=col("sharing") == 1,
    )
