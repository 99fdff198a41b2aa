"""Maintenance jobs that repair the source table and its per-track counts."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    map_keys,
    sort_array,
    struct,
    transform,
    when,
)

from tunewright.functions.json_docs import (
    Edit,
    json_object,
    key_text,
    members,
    apply_edits,
    extract_text,
)
from tunewright.functions.text import is_blank
from tunewright.functions.values import is_flag_set
from tunewright.maintenance.links import plan_redirects, apply_redirects
from tunewright.migration.sources import get_logged_counts, get_valid_track_sources
from tunewright.operators.changes import updated
from tunewright.operators.joins import lookup_join
from tunewright.plans.runs import Run
from tunewright.session import materialize, run_concurrently
from tunewright.sources.catalog import Catalog


def build_ext_upgrade_edits() -> list[Edit]:
    """Return the JSON edits that upgrade a source's ``ext`` to schema version 2."""
    return [
        Edit("set", "schema", 2),
        Edit("replace", "cdn", col("cdn")),
        Edit("remove", "tmp"),
        Edit("insert", "origin", col("source_name")),
    ]


def find_duplicate_sources(catalog: Catalog) -> DataFrame:
    """Return trackless migrated sources that are duplicates by URL, with their ``survivor_id``.

    The survivor is chosen by preferring valid sources, then the oldest, then the lowest id.
    """
    trackless_sources = catalog["datasources"].filter(
        col("old_video_id").isNotNull()
        & is_blank(col("track_id"))
        & col("source_uri").isNotNull()
    )
    sort_key = struct(
        ~is_flag_set("valid"), col("created_at").isNull(), "created_at", "id"
    )
    url_groups = trackless_sources.groupBy("source_uri").agg(
        F.min(sort_key)["id"].alias("survivor_id"), count("*").alias("copies")
    )
    return (
        lookup_join(
            trackless_sources, url_groups.filter(col("copies") > 1), ["source_uri"]
        )
        .filter(col("id") != col("survivor_id"))
        .select(col("id").alias("datasource_id"), "survivor_id", "source_uri")
    )


def source_json_patch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    edits: Sequence[Edit] | None = None,
) -> DataFrame:
    """Apply JSON edits, by default ``build_ext_upgrade_edits()``, to every source's ``ext``.

    Saves a new snapshot of ``datasources``, and returns each ``ext`` with its keys, CDN and origin.
    """
    catalog = Catalog(spark, data_dir)
    ext = col("ext")
    patched = catalog["datasources"].withColumn(
        "ext", apply_edits(ext, build_ext_upgrade_edits() if edits is None else edits)
    )
    return (
        catalog.output(out_dir)
        .save("datasources", patched)
        .select(
            "id",
            "ext",
            sort_array(transform(map_keys(members(ext)), key_text)).alias("ext_keys"),
            extract_text(ext, "cdn").alias("ext_cdn"),
            extract_text(ext, "origin").alias("ext_origin"),
        )
    )


def track_count_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recount each track's valid sources and save a new ``track_counts`` log.

    Best-source selection depends on this log. Returns the new counts alongside the previous ones.
    """
    catalog = Catalog(spark, data_dir)
    actual_counts = (
        get_valid_track_sources(catalog)
        .groupBy("track_id")
        .agg(count("*").alias("source_count"))
    )
    logged_counts = get_logged_counts(catalog).withColumnRenamed(
        "source_count", "logged_count"
    )
    action = (
        when(col("log_rows") == 0, "inserted")
        .when(col("logged_count") == col("source_count"), "unchanged")
        .otherwise("updated")
    )
    counts = materialize(
        catalog["tracks"]
        .select(col("id").alias("track_id"))
        .join(actual_counts, "track_id", "left")
        .join(logged_counts, "track_id", "left")
        .fillna(0, ["source_count", "log_rows"])
        .select(
            "track_id",
            "source_count",
            "log_rows",
            "logged_count",
            action.alias("action"),
        )
    )
    count_log = counts.select(
        "track_id", json_object(all=col("source_count")).alias("datasource_count")
    )
    catalog.output(out_dir).save("track_counts", count_log)
    return counts


def duplicate_source_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge duplicate trackless sources that migrations created for the same URL.

    Saves new snapshots of ``collection_datasource``, with links redirected to the survivors, and
    then of ``datasources``, with the duplicates marked invalid. Returns the duplicates with their
    counts of moved and dropped links.
    """
    catalog = Catalog(spark, data_dir)
    output = catalog.output(out_dir)
    links = catalog["collection_datasource"]
    duplicates = materialize(find_duplicate_sources(catalog))
    targets = duplicates.select(
        "datasource_id", col("survivor_id").alias("new_datasource_id")
    )
    redirects = output.save(
        "link_redirects",
        plan_redirects(links, lookup_join(links, targets, ["datasource_id"])),
    )
    output.save("collection_datasource", apply_redirects(links, redirects))
    invalidated = duplicates.select(
        col("datasource_id").alias("id"), lit(0).alias("valid")
    )
    output.save("datasources", updated(catalog["datasources"], invalidated, ["id"]))
    action_counts = redirects.groupBy("datasource_id").agg(
        count_if(col("action") == "repoint").alias("links_moved"),
        count_if(col("action") == "drop").alias("links_dropped"),
    )
    return duplicates.join(action_counts, "datasource_id", "left").fillna(0)


def migration_batch_rollback(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch: int | None = None,
) -> DataFrame:
    """Roll back a migration batch, by default the latest, deleting its sources and their links.

    Sources that editors have since assigned a track are kept. Rows are archived before deletion,
    and links are deleted before their sources. Rerun with the same ``out_dir`` to resume.
    """
    catalog = Catalog(spark, data_dir)
    sources = catalog["datasources"]
    links = catalog["collection_datasource"]
    if batch is None:
        batch = sources.agg(F.max("is_migrate")).first()[0]
    elif batch <= 0:
        raise ValueError("Migration batches have positive numbers")
    run = Run.over(catalog, out_dir, job="rollback", batch=batch)

    in_batch = ((col("is_migrate") > 0) & (col("is_migrate") == lit(batch))).eqNullSafe(
        True
    )
    should_delete = in_batch & is_blank(col("track_id"))
    ids_to_delete = sources.filter(should_delete).select(
        col("id").alias("datasource_id")
    )

    def filter_links(join_type: str) -> DataFrame:
        return links.join(ids_to_delete, "datasource_id", join_type).select(
            *links.columns
        )

    removed_links, _ = run_concurrently(
        spark,
        partial(run.step, "removed_links", lambda: filter_links("left_semi")),
        partial(run.step, "removed_sources", lambda: sources.filter(should_delete)),
    )
    run.step("collection_datasource", lambda: filter_links("left_anti"))
    run.step("datasources", lambda: sources.filter(~should_delete))

    removed_link_counts = removed_links.groupBy("datasource_id").agg(
        count("*").alias("links_removed")
    )
    return (
        sources.filter(in_batch)
        .select(
            col("id").alias("datasource_id"),
            "old_video_id",
            col("is_migrate").alias("batch"),
            when(should_delete, "deleted").otherwise("kept").alias("action"),
        )
        .join(removed_link_counts, "datasource_id", "left")
        .fillna(0, ["links_removed"])
    )
