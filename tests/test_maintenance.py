"""Maintenance jobs write correct snapshots and are idempotent."""

import json

import pytest

from tests.compare import to_multiset, normalize_json
from tests.stops import list_datasets, get_file_mtimes, stopped_at
from tests.tables import read_table
from tunewright.functions.json_docs import apply_edits
from tunewright.maintenance import links, sources
from tunewright.migration.links import build_pending_links
from tunewright.migration.sources import get_logged_counts
from tunewright.operators.changes import filter_new_rows
from tunewright.rules import MigrationRules
from tunewright.sources.catalog import Catalog
from tunewright.sources.outputs import Output
from tunewright.sources.schemas import LINK_COLUMNS, LINK_KEY

RULES = MigrationRules()


@pytest.fixture
def catalog(spark, awkward):
    return Catalog(spark, awkward)


@pytest.fixture
def out(spark, out_dir):
    return Output(spark, out_dir)


def get_link_keys(links_df):
    key_counts = to_multiset(links_df.select(*LINK_KEY))
    assert set(key_counts.values()) == {1}
    return set(key_counts)


def test_link_upsert_is_idempotent(spark, awkward, out_dir, catalog, out):
    merged_df = links.link_upsert(spark, awkward, out_dir)
    stored_df = out.latest("collection_datasource")
    assert to_multiset(stored_df) == to_multiset(merged_df.select(*LINK_COLUMNS))
    remerged_df = links.merge_links(
        stored_df, build_pending_links(catalog, RULES).filter("resolved")
    )
    assert to_multiset(remerged_df.select(*LINK_COLUMNS)) == to_multiset(stored_df)


def test_relink_applies_plan_and_is_idempotent(spark, awkward, out_dir, catalog, out):
    plan = links.relink_to_best_source(spark, awkward, out_dir).collect()
    assert {row.action for row in plan} == {"repoint", "drop"}
    stored_df = out.latest("collection_datasource")
    old_keys = {(row.collection_id, row.old_datasource_id) for row in plan}
    new_keys = {(row.collection_id, row.new_datasource_id) for row in plan}
    assert (
        get_link_keys(stored_df)
        == get_link_keys(catalog["collection_datasource"]) - old_keys | new_keys
    )
    assert links.plan_weak_link_redirects(
        catalog.replace(collection_datasource=stored_df), RULES
    ).isEmpty()


def test_track_dedup_removes_all_duplicates(spark, awkward, catalog):
    removals_df = links.playlist_track_dedup(spark, awkward)
    remaining_df = filter_new_rows(
        catalog["collection_datasource"], removals_df, LINK_KEY
    )
    assert links.find_duplicate_track_links(
        catalog.replace(collection_datasource=remaining_df)
    ).isEmpty()


def test_source_merge_invalidates_duplicates_and_repoints_links(
    spark, awkward, out_dir, catalog, out
):
    merged_rows = sources.duplicate_source_merge(spark, awkward, out_dir).collect()
    survivor_by_id = {row.datasource_id: row.survivor_id for row in merged_rows}
    assert get_link_keys(out.latest("collection_datasource")) == {
        (playlist_id, survivor_by_id.get(source_id, source_id))
        for playlist_id, source_id in get_link_keys(catalog["collection_datasource"])
    }
    assert to_multiset(out.latest("datasources")) == to_multiset(
        (row | {"valid": 0} if row["id"] in survivor_by_id else row).values()
        for row in read_table(awkward, "datasources")
    )


def test_refreshed_log_matches_recomputed_counts(spark, awkward, out_dir, catalog, out):
    counts_df = sources.track_count_refresh(spark, awkward, out_dir)
    logged_df = get_logged_counts(
        catalog.replace(track_counts=out.latest("track_counts"))
    )
    assert to_multiset(logged_df) == to_multiset(
        (row.track_id, row.source_count, 1) for row in counts_df.collect()
    )


def get_upgraded_fields(source):
    """Return the expected patched ``ext`` for a source, along with its keys, CDN and origin."""
    try:
        ext = {
            "origin": source["source_name"],
            **json.loads(source["ext"]),
            "schema": 2,
        }
    except (TypeError, ValueError):
        return normalize_json(source["ext"]), None, None, None
    ext.pop("tmp", None)
    if "cdn" in ext:
        ext["cdn"] = source["cdn"]
    return normalize_json(json.dumps(ext)), sorted(ext), ext.get("cdn"), ext["origin"]


@pytest.mark.parametrize("tables", ["awkward", "small_sample"])
def test_json_patch_matches_python_reference(spark, request, tables, out_dir, out):
    data_dir = request.getfixturevalue(tables)
    result = sources.source_json_patch(spark, data_dir, out_dir).collect()
    assert {row.id: (normalize_json(row.ext), *row[2:]) for row in result} == {
        source["id"]: get_upgraded_fields(source)
        for source in read_table(data_dir, "datasources")
    }
    stored_df = out.latest("datasources")
    assert to_multiset(stored_df.drop("ext")) == to_multiset(
        Catalog(spark, data_dir)["datasources"].drop("ext")
    )
    assert to_multiset(
        stored_df.select(apply_edits(stored_df.ext, sources.build_ext_upgrade_edits()))
    ) == to_multiset(stored_df.select("ext"))


def test_rollback_archives_and_unlinks_before_deleting(
    spark, awkward, out_dir, catalog, out
):
    with stopped_at("collection_datasource"):
        sources.migration_batch_rollback(spark, awkward, out_dir, batch=190628)
    assert list_datasets(out_dir) == {"removed_links", "removed_sources"}

    result = sources.migration_batch_rollback(
        spark, awkward, out_dir, batch=190628
    ).collect()
    deleted_ids = {row.datasource_id for row in result if row.action == "deleted"}
    archives = {
        "datasources": ("removed_sources", "id"),
        "collection_datasource": ("removed_links", "datasource_id"),
    }
    for table, (archive, id_col) in archives.items():
        rows = catalog[table].collect()
        assert (
            to_multiset(out.read([archive]))
            == to_multiset(row for row in rows if row[id_col] in deleted_ids)
            != {}
        )
        assert to_multiset(out.read([table])) == to_multiset(
            row for row in rows if row[id_col] not in deleted_ids
        )

    mtimes_before = get_file_mtimes(out_dir)
    sources.migration_batch_rollback(spark, awkward, out_dir, batch=190628)
    assert get_file_mtimes(out_dir) == mtimes_before


def test_rollback_ignores_sources_without_batch(spark, catalog_of):
    data_dir = catalog_of(
        datasources=[{"id": "direct", "is_migrate": 0}, {"id": "unknown"}]
    )
    assert sources.migration_batch_rollback(spark, data_dir).isEmpty()
    with pytest.raises(ValueError):
        sources.migration_batch_rollback(spark, data_dir, batch=0)
