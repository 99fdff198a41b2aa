"""Maintenance jobs that repair the link table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from tunewright.functions.text import is_blank
from tunewright.functions.values import is_flag_set
from tunewright.migration.links import build_pending_links
from tunewright.migration.sources import (
    candidates,
    get_valid_track_sources,
    select_best_candidates,
)
from tunewright.operators.changes import filter_new_rows, updated
from tunewright.operators.joins import lookup_join
from tunewright.operators.ranking import first_per_key, with_row_number_per_key
from tunewright.rules import MigrationRules
from tunewright.session import materialize
from tunewright.sources.catalog import Catalog
from tunewright.sources.outputs import Output
from tunewright.sources.schemas import LINK_COLUMNS, LINK_KEY


def playlist_order() -> Column:
    """Return the sort key for a playlist's links: priority (nulls first), then source id."""
    return struct("priority", "datasource_id")


def merge_links(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` into the link table, adding ``action`` and ``previous_uri`` columns.

    Incoming links are deduplicated by key, keeping the lowest URL.
    """
    value_columns = [name for name in LINK_COLUMNS if name not in LINK_KEY]
    deduplicated = first_per_key(
        incoming.select(*LINK_COLUMNS), LINK_KEY, ["source_uri"]
    )
    old, new = col("old"), col("new")
    joined = existing.select(*LINK_KEY, struct(*value_columns).alias("old")).join(
        deduplicated.select(*LINK_KEY, struct(*value_columns).alias("new")),
        LINK_KEY,
        "full",
    )
    action = (
        when(new.isNull(), "kept").when(old.isNull(), "inserted").otherwise("updated")
    )
    return joined.select(
        *LINK_KEY,
        *[coalesce(new, old)[name].alias(name) for name in value_columns],
        action.alias("action"),
        when(new.isNotNull(), old["source_uri"]).alias("previous_uri"),
    )


def plan_redirects(links: DataFrame, links_to_redirect: DataFrame) -> DataFrame:
    """Determine which of ``links_to_redirect`` can be repointed to their ``new_datasource_id``.

    A playlist may link to a source only once, so ``action`` is ``repoint`` for its first link to
    each target, unless ``links`` already contains that pair, and ``drop`` for all other links.
    """
    links_to_redirect = materialize(links_to_redirect)
    target_key = ["collection_id", "new_datasource_id"]
    repointable = (
        links_to_redirect.groupBy(*target_key)
        .agg(F.min(playlist_order())["datasource_id"].alias("datasource_id"))
        .join(links.select(*LINK_KEY).toDF(*target_key), target_key, "left_anti")
        .select(*LINK_KEY, lit("repoint").alias("action"))
    )
    return links_to_redirect.join(repointable, LINK_KEY, "left").fillna(
        {"action": "drop"}
    )


def apply_redirects(links: DataFrame, redirects: DataFrame) -> DataFrame:
    """Apply the output of ``plan_redirects`` to the link table."""
    repointed = redirects.filter(col("action") == "repoint").withColumn(
        "datasource_id", col("new_datasource_id")
    )
    return filter_new_rows(links, redirects, LINK_KEY).union(
        repointed.select(*LINK_COLUMNS)
    )


def plan_weak_link_redirects(catalog: Catalog, rules: MigrationRules) -> DataFrame:
    """Plan redirects from missing, invalid or trackless sources to the link URL's best source."""
    links = catalog["collection_datasource"]
    weak_links = links.join(
        get_valid_track_sources(catalog).select("datasource_id"),
        "datasource_id",
        "left_anti",
    )
    targets = select_best_candidates(candidates(catalog, rules)).select(
        "source_uri", col("datasource_id").alias("new_datasource_id")
    )
    return plan_redirects(links, lookup_join(weak_links, targets, ["source_uri"]))


def plan_dangling_link_redirects(catalog: Catalog) -> DataFrame:
    """Plan redirects from nonexistent sources to a valid source with the link's URL.

    Sources with a track are preferred, with ties broken by lowest id.
    """
    links = catalog["collection_datasource"]
    sources = catalog["datasources"]
    source_ids = sources.select(col("id").alias("datasource_id"))
    sort_key = struct(is_blank(col("track_id")), "id")
    targets = (
        sources.filter(is_flag_set("valid"))
        .groupBy("source_uri")
        .agg(F.min(sort_key)["id"].alias("new_datasource_id"))
    )
    dangling_links = links.join(source_ids, "datasource_id", "left_anti")
    return plan_redirects(links, lookup_join(dangling_links, targets, ["source_uri"]))


def find_duplicate_track_links(catalog: Catalog) -> DataFrame:
    """Return links that duplicate the track of an earlier link in the same playlist."""
    group_key = ["collection_id", "track_id"]
    links = (
        catalog["collection_datasource"]
        .select(*LINK_KEY, "priority")
        .join(
            get_valid_track_sources(catalog).select("datasource_id", "track_id"),
            "datasource_id",
        )
    )
    duplicate_groups = (
        links.groupBy(*group_key)
        .agg(
            F.min(playlist_order())["datasource_id"].alias("kept_datasource_id"),
            count("*").alias("links"),
        )
        .filter(col("links") > 1)
    )
    return (
        lookup_join(links, duplicate_groups, group_key)
        .filter(col("datasource_id") != col("kept_datasource_id"))
        .select(*LINK_KEY, "priority", "track_id", "kept_datasource_id")
    )


def link_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: MigrationRules = MigrationRules(),
) -> DataFrame:
    """Upsert the pending links into the link table, overwriting existing links on key conflict.

    Saves the merged table as a new snapshot of ``collection_datasource``.
    """
    catalog = Catalog(spark, data_dir)
    incoming = build_pending_links(catalog, rules).filter("resolved")
    merged = materialize(merge_links(catalog["collection_datasource"], incoming))
    catalog.output(out_dir).save("collection_datasource", merged.select(*LINK_COLUMNS))
    return merged


def relink_to_best_source(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: MigrationRules = MigrationRules(),
) -> DataFrame:
    """Redirect links from missing, invalid or trackless sources to their URL's current best source.

    Saves the change set ``link_redirects`` and a new snapshot of ``collection_datasource``.
    """
    catalog = Catalog(spark, data_dir)
    return _write_redirects(
        catalog, plan_weak_link_redirects(catalog, rules), catalog.output(out_dir)
    )


def dangling_link_repair(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Redirect links with a missing source, such as ``nan``, to a valid source with the same URL.

    Such links come from migrations that wrote links before their sources. Saves the change set
    ``link_redirects`` and a new snapshot of ``collection_datasource``.
    """
    catalog = Catalog(spark, data_dir)
    return _write_redirects(
        catalog, plan_dangling_link_redirects(catalog), catalog.output(out_dir)
    )


def playlist_renumbering(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Renumber each playlist's links sequentially from 1, removing gaps and breaking ties.

    Migrated links keep their old ranks, which collide with those of directly created links. Saves
    the changed links as ``link_priorities``, and a new snapshot of ``collection_datasource``.
    """
    catalog = Catalog(spark, data_dir)
    links = catalog["collection_datasource"]
    output = catalog.output(out_dir)
    old_priorities = links.select(*LINK_KEY, col("priority").alias("old_priority"))
    renumbered = with_row_number_per_key(
        old_priorities, ["collection_id"], ["old_priority", "datasource_id"], "priority"
    )
    changed_links = renumbered.filter(~col("old_priority").eqNullSafe(col("priority")))
    changes = output.save(
        "link_priorities",
        changed_links.withColumn("priority", col("priority").cast("int")),
    )
    output.save(
        "collection_datasource", updated(links, changes.drop("old_priority"), LINK_KEY)
    )
    return changes


def playlist_track_dedup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find duplicate tracks in each playlist and mark all but the first link to each for removal.

    Saves the change set ``link_removals``.
    """
    return Output(spark, out_dir).save(
        "link_removals", find_duplicate_track_links(Catalog(spark, data_dir))
    )


def _write_redirects(
    catalog: Catalog, redirects: DataFrame, output: Output
) -> DataFrame:
    redirects = output.save("link_redirects", redirects)
    output.save(
        "collection_datasource",
        apply_redirects(catalog["collection_datasource"], redirects),
    )
    return redirects.select(
        "collection_id",
        col("datasource_id").alias("old_datasource_id"),
        "new_datasource_id",
        "priority",
        "action",
    )
