"""Export playlists in the new data model as JSON documents for a player."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    sort_array,
    struct,
    when,
)

from tunewright.functions.values import is_flag_set
from tunewright.migration.entries import get_active_playlists
from tunewright.operators.joins import lookup_join
from tunewright.operators.ranking import with_row_number_per_key
from tunewright.session import materialize
from tunewright.sources.catalog import Catalog
from tunewright.sources.outputs import Output

PLAY_ORDER = ["priority", "datasource_id"]


def get_active_links(catalog: Catalog) -> DataFrame:
    """Return links of active playlists, flagged ``playable`` if the source exists and is valid."""
    links = catalog["collection_datasource"].select(
        col("collection_id").alias("collection_uuid"), *PLAY_ORDER
    )
    sources = catalog["datasources"].select(
        col("id").alias("datasource_id"), "duration_ms", "valid"
    )
    return (
        links.join(get_active_playlists(catalog), "collection_uuid", "left_semi")
        .join(sources.filter(is_flag_set("valid")), "datasource_id", "left")
        .select(*links.columns, "duration_ms", is_flag_set("valid").alias("playable"))
    )


def playlist_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export one document per active playlist with its ordered playable sources and total duration.

    Each playlist is aggregated into a single row. Use ``playlist_export_pages`` for playlists that
    are too large for that.
    """
    catalog = Catalog(spark, data_dir)
    contents = (
        get_active_links(catalog)
        .groupBy("collection_uuid")
        .agg(*_content_aggregates(), count_if(~col("playable")).alias("dead_links"))
    )
    documents = (
        get_active_playlists(catalog)
        .drop("collection_id")
        .join(contents, "collection_uuid", "left")
        .withColumn("source_ids", coalesce("source_ids", array()))
        .fillna(0, ["total_duration_ms", "dead_links"])
    )
    return _export_documents(Output(spark, out_dir), "playlists", documents)


def playlist_export_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, page_size: int = 100
) -> DataFrame:
    """Export active playlists as numbered pages of at most ``page_size`` playable sources.

    Each task holds at most one range partition of a playlist. Playlists with no playable sources
    produce no pages.
    """
    catalog = Catalog(spark, data_dir)
    playable_links = get_active_links(catalog).filter(col("playable"))
    pages = (
        with_row_number_per_key(
            playable_links, ["collection_uuid"], PLAY_ORDER, "position"
        )
        .groupBy("collection_uuid", ceil(col("position") / page_size).alias("page"))
        .agg(*_content_aggregates())
    )
    documents = lookup_join(
        pages, get_active_playlists(catalog), ["collection_uuid"]
    ).select("collection_uuid", "user_id", "page", "source_ids", "total_duration_ms")
    return _export_documents(Output(spark, out_dir), "playlist_pages", documents)


def _content_aggregates() -> list[Column]:
    sorted_links = sort_array(collect_list(when(col("playable"), struct(*PLAY_ORDER))))
    return [
        sorted_links["datasource_id"].alias("source_ids"),
        coalesce(F.sum("duration_ms"), lit(0)).alias("total_duration_ms"),
    ]


def _export_documents(output: Output, name: str, documents: DataFrame) -> DataFrame:
    documents = materialize(documents)
    output.publish(
        output.next_version(name),
        documents.write.option("ignoreNullFields", "false").json,
    )
    return documents
