"""Sessionization of playlist additions, so that a playlist is synced once per editing session.

Entries are pre-aggregated into tumbling windows (slots) as long as the session gap, so a session
cannot break within a slot. Sessions are then computed in one pass over each playlist's rows. For
skewed playlists they are computed over slots instead, whose number is bounded by elapsed time
regardless of the entry count.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lag, when

from tunewright.operators.joins import lookup_join, broadcast_if_small
from tunewright.session import materialize
from tunewright.sources.outputs import Output
from tunewright.streaming.tables import (
    AppendOnlyTable,
    StreamingJob,
    UpsertTable,
    create_stream_writer,
)

SLOT = ["collection_id", "slot"]
SESSION = ["collection_id", "session_start"]
PLAYLIST = ["collection_id"]
# Playlists with more activity rows than this are treated as skewed and not sorted in a single task.
PASS_ROWS = 100_000


def aggregate_slot_activity(entries: DataFrame, gap: timedelta) -> DataFrame:
    """Return the entry count and first and last timestamps per playlist, time slot and video."""
    slot = F.window("created_at", f"{gap.total_seconds()} seconds")
    return (
        entries.dropna(subset=["collection_id", "created_at"])
        .groupBy("collection_id", slot.alias("slot"), "video_id")
        .agg(
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
            count("*").alias("entries"),
        )
        .withColumn("slot", col("slot.start"))
    )


def sessionize(activity: DataFrame, gap: timedelta) -> DataFrame:
    """Sessionize ``aggregate_slot_activity`` rows. A pause of exactly ``gap`` continues a session."""
    window = Window.partitionBy("collection_id").orderBy("slot")
    is_same_session = (col("first_at") <= lag("last_at").over(window) + gap).eqNullSafe(
        True
    )
    slots = (
        activity.groupBy(*SLOT)
        .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
        .withColumn("opens_at", when(~is_same_session, col("first_at")))
        .select(*SLOT, F.max("opens_at").over(window).alias("session_start"))
    )
    return _aggregate_sessions(lookup_join(activity, slots, SLOT))


def sessionize_single_shuffle(activity: DataFrame, gap: timedelta) -> DataFrame:
    """Compute the same result as ``sessionize`` in one shuffle, with each playlist in one task."""
    window = Window.partitionBy(*PLAYLIST).orderBy("first_at")
    previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = (col("first_at") <= previous_end + gap).eqNullSafe(True)
    with_starts = activity.withColumn(
        "opens_at", when(~is_same_session, col("first_at"))
    )
    return _aggregate_sessions(
        with_starts.withColumn("session_start", F.max("opens_at").over(window))
    )


def build_edit_session_stream(
    entries: DataFrame, output: Output, gap: timedelta = timedelta(minutes=30)
) -> StreamingJob:
    """Build a stream that upserts each playlist's sessions into ``edit_sessions``.

    A late entry may extend a session or merge two, so each batch recomputes the sessions within
    ``gap`` of its time range for each playlist. A session that is merged into another is replaced
    by a tombstone (a row with null ``entries``), which is hidden from readers.
    """
    activity_rows = aggregate_slot_activity(entries, gap)
    activity_table = AppendOnlyTable(
        output, "edit_activity", activity_rows.schema, divided_by=PLAYLIST
    )
    schema = sessionize(activity_rows, gap).schema
    sessions_table = UpsertTable(
        output, "edit_sessions", schema, SESSION, divided_by=PLAYLIST
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_activity = activity_table.commit(
            aggregate_slot_activity(batch_df, gap), batch_id
        )
        time_ranges = broadcast_if_small(_get_time_ranges(new_activity))
        old_sessions = _drop_tombstones(
            sessions_table.read(batch_id, time_ranges.select(*PLAYLIST))
        )
        is_within_gap = _overlaps_time_range("session_start", "session_end", gap)
        old_sessions = materialize(
            lookup_join(old_sessions, time_ranges, PLAYLIST).filter(is_within_gap)[
                [*SESSION, "session_end"]
            ]
        )
        intervals = time_ranges.union(old_sessions).toDF(
            *PLAYLIST, "first_at", "last_at"
        )
        new_sessions = _sessionize_within_ranges(
            activity_table.read_around(batch_id + 1, time_ranges), intervals, gap
        )
        sessions_table.commit(
            new_sessions.join(old_sessions[SESSION], SESSION, "full"), batch_id
        )

    return StreamingJob(
        sessions_table,
        [create_stream_writer(sessions_table, entries, process_batch)],
        _drop_tombstones,
    )


def _drop_tombstones(sessions: DataFrame) -> DataFrame:
    return sessions.filter(col("entries").isNotNull())


def _aggregate_sessions(activity: DataFrame) -> DataFrame:
    return activity.groupBy(*SESSION).agg(
        F.max("last_at").alias("session_end"),
        F.sum("entries").alias("entries"),
        count_distinct("video_id").alias("videos"),
    )


def _get_time_ranges(intervals: DataFrame) -> DataFrame:
    """Return the earliest start and latest end of each playlist's intervals."""
    return intervals.groupBy(*PLAYLIST).agg(
        F.min("first_at").alias("earliest"), F.max("last_at").alias("latest")
    )


def _overlaps_time_range(
    start: str, end: str, tolerance: timedelta = timedelta()
) -> Column:
    """Return whether a row's interval is within ``tolerance`` of its playlist's time range."""
    return (col(end) >= col("earliest") - tolerance) & (
        col(start) <= col("latest") + tolerance
    )


def _sessionize_within_ranges(
    activity: DataFrame, intervals: DataFrame, gap: timedelta
) -> DataFrame:
    """Sessionize the activity within the overall time range of each playlist's ``intervals``."""
    time_ranges = broadcast_if_small(
        _get_time_ranges(intervals).join(activity.groupBy(*PLAYLIST).count(), PLAYLIST)
    )
    is_skewed = col("count") > PASS_ROWS
    activity_in_range = activity.join(time_ranges, PLAYLIST).filter(
        _overlaps_time_range("first_at", "last_at")
    )
    unskewed_sessions = sessionize_single_shuffle(
        activity_in_range.filter(~is_skewed), gap
    )
    skewed_ranges = time_ranges.filter(is_skewed)
    if skewed_ranges.isEmpty():
        return unskewed_sessions
    skewed_activity = lookup_join(
        activity, broadcast_if_small(skewed_ranges), PLAYLIST
    ).filter(_overlaps_time_range("first_at", "last_at"))
    return unskewed_sessions.union(sessionize(skewed_activity, gap))
