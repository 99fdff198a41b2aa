"""Streaming jobs that keep the new playlist model in sync while the legacy one is still in use.

Only the input table is streamed. Source selection and all other lookup data are computed once when
a stream is set up and stored in buckets.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunewright.migration.entries import (
    ITEM,
    is_after_cutoff,
    build_link_membership,
    get_active_playlists,
    get_playlists_with_link_arrays,
    unlinked,
)
from tunewright.migration.links import (
    ENTRY_ORDER,
    entries_to_links,
    first_entries,
    get_deduplicated_entries,
    routed_videos,
)
from tunewright.migration.new_sources import needs_source, build_sources_for_videos
from tunewright.migration.sources import (
    candidates,
    combine_winners,
    counted_tracks,
    select_best_candidates,
)
from tunewright.operators.changes import filter_new_rows, union_all
from tunewright.operators.joins import (
    semi_join,
    lookup_join,
    broadcast_if_small,
    adaptive_semi_join,
)
from tunewright.operators.ranking import first_per_key
from tunewright.rules import MigrationRules
from tunewright.session import materialize, run_concurrently
from tunewright.sources.catalog import Catalog
from tunewright.sources.outputs import Output
from tunewright.sources.schemas import SCHEMAS
from tunewright.streaming.buckets import LookupTable
from tunewright.streaming.tables import (
    AppendOnlyTable,
    StreamingJob,
    create_stream_writer,
)


class _EntryLookups:
    """Lookup tables for finding a micro-batch's pending entries for the given routed ``videos``."""

    def __init__(
        self, catalog: Catalog, videos: DataFrame, output: Output, rules: MigrationRules
    ):
        self._rules = rules
        self._linked = build_link_membership(catalog)
        self._unlisted = None
        playlists = get_playlists_with_link_arrays(catalog, self._linked)
        self._videos = LookupTable(output, "routed_videos", videos, ["video_id"])
        self._playlists = LookupTable(output, "playlists", playlists, ["collection_id"])
        if self._linked.unlisted is not None:
            self._unlisted = LookupTable(
                output, "linked_items", self._linked.unlisted, ITEM
            )
            large_playlist_keys = self._linked.unlisted.select("collection_uuid")
            self._crowded = broadcast_if_small(
                adaptive_semi_join(get_active_playlists(catalog), large_playlist_keys)
            )

    def pending(self, batch_df: DataFrame) -> list[DataFrame]:
        """Return the pending entries as DataFrames, the first of them partitioned by playlist."""
        recent_df = batch_df.filter(is_after_cutoff(self._rules))
        playlists, videos = run_concurrently(
            batch_df.sparkSession,
            lambda: self._playlists.matching(recent_df),
            lambda: self._videos.matching(recent_df),
        )
        eligible_df = lookup_join(recent_df, videos, ["video_id"]).join(
            playlists, "collection_id"
        )
        if self._unlisted is None:
            return unlinked(eligible_df, self._linked)
        # Deriving these keys from eligible_df would join the whole batch a second time.
        lookup_keys = lookup_join(
            recent_df.join(self._crowded, "collection_id"), videos, ["video_id"]
        )
        return unlinked(eligible_df, self._linked, self._unlisted.matching(lookup_keys))


def build_playlist_link_stream(
    entries: DataFrame,
    catalog: Catalog,
    output: Output,
    rules: MigrationRules = MigrationRules(),
) -> StreamingJob:
    """Build a stream that keeps ``playlist_links`` equal to the batch result for entries so far.

    A higher-priority entry for the same playlist and URL replaces the link, however late it is.
    """
    videos = routed_videos(catalog, rules)
    lookups = _EntryLookups(catalog, videos, output, rules)
    schema = get_deduplicated_entries(
        catalog.replace(collection_video=entries), videos, rules
    ).schema
    table = AppendOnlyTable(output, "playlist_links", schema, first_entries)

    def deduplicate(pending_df: DataFrame) -> DataFrame:
        # Including the legacy playlist ID in the key reuses the partitioning and avoids a shuffle.
        rows = pending_df.select("collection_id", *schema.names)
        return first_per_key(rows, ["collection_id", *ITEM], ENTRY_ORDER).drop(
            "collection_id"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.commit(union_all(map(deduplicate, lookups.pending(batch_df))), batch_id)

    def to_links(deduplicated_df: DataFrame) -> DataFrame:
        return entries_to_links(deduplicated_df).drop("invalid_ext")

    return StreamingJob(
        table, [create_stream_writer(table, entries, process_batch)], to_links
    )


def build_new_source_stream(
    entries: DataFrame,
    catalog: Catalog,
    output: Output,
    rules: MigrationRules = MigrationRules(),
) -> StreamingJob:
    """Build a stream that appends a source to ``new_sources`` when a pending entry first needs it."""
    key = ["old_video_id"]
    videos = materialize(routed_videos(catalog, rules).filter(needs_source()))
    # Only links to these videos' URLs can make a new source unnecessary, so filter out the rest.
    links = catalog["collection_datasource"].select("collection_id", "source_uri")
    links = materialize(
        semi_join(links, videos.select("youtube_url").toDF("source_uri"))
    )
    lookups = _EntryLookups(
        catalog.replace(collection_datasource=links), videos, output, rules
    )
    source_lookup = LookupTable(
        output,
        "possible_sources",
        build_sources_for_videos(catalog, videos, rules),
        key,
    )
    table = AppendOnlyTable(
        output, "new_sources", SCHEMAS["datasources"], divided_by=key
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Deduplicate on IDs alone, so full rows are fetched only for the sources to be written.
        pending_df = union_all(lookups.pending(batch_df))
        video_ids = materialize(pending_df.select("video_id").toDF(*key).distinct())
        new_video_ids = filter_new_rows(video_ids, table.read(batch_id, video_ids), key)
        table.commit(source_lookup.matching(new_video_ids), batch_id)

    return StreamingJob(table, [create_stream_writer(table, entries, process_batch)])


def build_best_source_stream(
    sources: DataFrame,
    catalog: Catalog,
    output: Output,
    rules: MigrationRules = MigrationRules(),
) -> StreamingJob:
    """Build a stream that keeps each URL's best source and candidate count in ``best_sources``."""
    all_tracks = counted_tracks(catalog)
    track_lookup = LookupTable(output, "counted_tracks", all_tracks, ["track_id"])

    def select_best_sources(source_rows: DataFrame, tracks: DataFrame) -> DataFrame:
        return select_best_candidates(
            candidates(catalog.replace(datasources=source_rows), rules, tracks)
        )

    schema = select_best_sources(sources, all_tracks).schema
    table = AppendOnlyTable(output, "best_sources", schema, combine_winners)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.commit(
            select_best_sources(batch_df, track_lookup.matching(batch_df)), batch_id
        )

    return StreamingJob(table, [create_stream_writer(table, sources, process_batch)])
