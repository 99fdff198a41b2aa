"""Final step of the image workflow: update artist images from completed fetch tasks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from tunewright.curation.images import COMPLETE
from tunewright.functions.json_docs import with_extracted_texts
from tunewright.functions.text import is_blank
from tunewright.operators.changes import updated
from tunewright.rules import CrawlRules
from tunewright.sources.catalog import Catalog


def build_image_changes(catalog: Catalog, rules: CrawlRules) -> DataFrame:
    """Return one image update per affected artist, with the ``task_id`` that supplied the image.

    Completed fetches apply in the order they were queued. A fetch sets the image if the image is
    missing or ``when_exists`` is ``replace``. The latest ``replace`` fetch therefore takes
    precedence; without one, the earliest fetch fills in a missing image. The aggregation keeps
    only these two candidates per artist.
    """
    completed_tasks_df = catalog["crawl_tasks"].filter(
        (col("action_id") == rules.action_id) & (col("status") == COMPLETE)
    )
    json_paths = {name: [name] for name in ("url", "object_type", "when_exists")}
    fetch = struct("created_at", "id", "url")
    candidates_df = (
        with_extracted_texts(completed_tasks_df, col("task_detail"), **json_paths)
        .filter((col("object_type") == "artist") & (col("url") != ""))
        .groupBy(col("object_id").alias("uuid"))
        .agg(
            F.min(fetch).alias("first"),
            F.max(when(col("when_exists") == "replace", fetch)).alias("replacing"),
        )
    )
    old_image_url = col("square_image_url")
    selected_fetch = coalesce("replacing", when(is_blank(old_image_url), col("first")))
    return (
        catalog["artists"]
        .join(candidates_df, "uuid")
        .filter(selected_fetch.isNotNull())
        .select(
            "uuid",
            selected_fetch["url"].alias("square_image_url"),
            old_image_url.alias("old_image_url"),
            selected_fetch["id"].alias("task_id"),
        )
    )


def artist_image_update(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: CrawlRules = CrawlRules(),
) -> DataFrame:
    """Update artists with the images fetched by the crawler and flag those still missing one.

    Saves the change set ``artist_image_changes`` and a new snapshot of ``artists``.
    """
    catalog = Catalog(spark, data_dir)
    artists_df = catalog["artists"]
    output = catalog.output(out_dir)
    changes_df = output.save(
        "artist_image_changes", build_image_changes(catalog, rules)
    )
    output.save(
        "artists",
        updated(artists_df, changes_df.select("uuid", "square_image_url"), ["uuid"]),
    )
    fetched_df = changes_df.select(
        "uuid", col("square_image_url").alias("fetched_url"), "task_id"
    )
    image_url = coalesce("fetched_url", "square_image_url")
    return artists_df.join(fetched_df, "uuid", "left").select(
        col("uuid").alias("artist_uuid"),
        col("square_image_url").alias("old_image_url"),
        image_url.alias("image_url"),
        "task_id",
        is_blank(image_url).alias("still_missing"),
    )
