"""Staged migration in which each stage reads the previous stage's output as its catalog."""

from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, when

from tunewright.maintenance.links import dangling_link_repair
from tunewright.maintenance.url_variants import link_url_repair
from tunewright.operators.changes import union_all
from tunewright.operators.joins import flag_matching, lookup_join
from tunewright.plans.playlist_migration import PlaylistMigration, video_ref
from tunewright.plans.runs import Run
from tunewright.rules import MigrationRules
from tunewright.sources.catalog import Catalog
from tunewright.sources.outputs import Output
from tunewright.sources.schemas import LINK_COLUMNS

LINKS_TABLE = "collection_datasource"
WAVES = (1, 2)


def light_users_first(catalog: Catalog, most_playlists: int) -> DataFrame:
    """Assign ``wave`` 1 to users with at most ``most_playlists`` playlists, and 2 to the rest.

    A null ``user_id`` is always assigned to wave 2.
    """
    is_light_user = col("user_id").isNotNull() & (count("*") <= most_playlists)
    wave = when(is_light_user, WAVES[0]).otherwise(WAVES[1])
    return catalog["collections"].groupBy("user_id").agg(wave.alias("wave"))


def staged_playlist_migration(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    most_playlists: int = 2,
    rules: MigrationRules = MigrationRules(),
) -> DataFrame:
    """Repair existing links, then migrate users in two waves, those with few playlists first.

    Waves get consecutive batch numbers. Rerun with the same ``out_dir`` to resume; on completion,
    that directory is the migrated catalog. Returns the final links, each with the ``wave`` that
    added it (0 for existing links) and the ``source_batch`` that created its source.
    """
    output = Output(spark, out_dir)
    catalog_dir = data_dir
    run = Run(
        output,
        job="staged migration",
        input=data_dir,
        most=most_playlists,
        **asdict(rules),
    )
    repairs = {
        "link_urls": partial(link_url_repair, rules=rules),
        "dangling": dangling_link_repair,
    }
    for name, repair in repairs.items():
        if not output.inside(name).versions(LINKS_TABLE):
            repair(spark, catalog_dir, output.folder.path(name))
        catalog_dir = output.folder.path(name)

    catalog = Catalog(spark, catalog_dir)
    waves_df = run.step("waves", partial(light_users_first, catalog, most_playlists))
    link_dfs = [catalog[LINKS_TABLE].withColumn("wave", lit(0))]
    new_source_dfs = []
    for batch, wave in enumerate(WAVES, rules.batch):
        wave_output = output.inside(f"wave{wave}")
        users_df = waves_df.filter(col("wave") == wave)
        migration = PlaylistMigration(
            catalog, wave_output, replace(rules, batch=batch), users_df
        )
        migration.store_links()
        link_dfs.append(
            migration.new_links.select(*LINK_COLUMNS, lit(wave).alias("wave"))
        )
        new_source_dfs.append(migration.new_sources.select("id"))
        catalog = Catalog(spark, wave_output.folder.root)
    catalog.output(output.folder.root)

    sources_df = flag_matching(
        catalog["datasources"], union_all(new_source_dfs), "created"
    ).select(
        col("id").alias("datasource_id"),
        when(col("created"), video_ref("old_video_id")).alias("source_ref"),
        col("is_migrate").alias("source_batch"),
    )
    return lookup_join(
        union_all(link_dfs), sources_df, ["datasource_id"], "left"
    ).select(
        "collection_id",
        coalesce("source_ref", "datasource_id").alias("source_ref"),
        *LINK_COLUMNS[1:],
        "wave",
        "source_batch",
    )
