"""Apply reviewed wiki edits to the JSON ``info`` column of tracks and albums.

Edits apply in (sheet, row) order. Each one removes ``wiki`` and sets an existing ``wiki_url`` to
``not ok``; an ``added`` edit then stores its own URL and summary. An item's final state depends
only on its last edit and on whether any edit was ``added``, so edits are aggregated instead of
replayed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    bool_or,
    coalesce,
    col,
    concat,
    lit,
    size,
    struct,
    to_variant_object,
    when,
)

from tunewright.functions.json_docs import (
    Edit,
    is_object,
    apply_edits,
    extract_text,
    with_extracted_texts,
)
from tunewright.operators.changes import union_all, updated
from tunewright.session import materialize, run_concurrently
from tunewright.sources.catalog import Catalog
from tunewright.sources.outputs import Output
from tunewright.sources.worksheets import (
    ALBUM_WIKI,
    EDIT_FIELDS,
    HEADER_ROW,
    TRACK_WIKI,
    WIKI_KINDS,
    SheetKind,
    data_rows,
    is_kind,
    value_by_kind,
    skipped_sheets,
    with_fields,
)

# Review statuses that editors enter in the memo column. A rejected link is also stored as "not ok".
ADDED = "added"
REJECTED = "not ok"
ACCEPTED = "ok"
# Header and values of the note column written back to the sheets.
NOTE_HEADER = "note"
ADDED_NOTE = "wiki added"
REMOVED_NOTE = "remove wiki"

ITEM_KEY_COLUMNS = ["target", "item_key"]
WIKI_COLUMNS = ["wiki_url", "wiki_content"]


def wiki_url(info: Column) -> Column:
    """Extract the wiki URL from an ``info`` document."""
    return extract_text(info, "wiki_url")


def with_wiki_columns(items: DataFrame) -> DataFrame:
    """Add the ``WIKI_COLUMNS``, extracted from the ``info`` column."""
    return with_extracted_texts(
        items, col("info"), wiki_url=["wiki_url"], wiki_content=["wiki", "brief"]
    )


def is_editable(info: Column) -> Column:
    """Return whether edits can be applied to ``info``, i.e. it is null or a JSON object."""
    return info.isNull() | is_object(info)


def is_reviewed_edit() -> Column:
    """Return whether a wiki sheet row is an edit. URL and content may be empty, but not null."""
    is_complete = col("url_to_add").isNotNull() & col("content_to_add").isNotNull()
    return col("memo").isin(ADDED, REJECTED).eqNullSafe(True) & is_complete


def wiki_edits(sheet_rows: DataFrame) -> DataFrame:
    """Return the reviewed edits in the wiki sheets, with each edit's table name as ``target``."""
    rows = data_rows(sheet_rows.filter(is_kind(*WIKI_KINDS)), EDIT_FIELDS)
    return (
        rows.filter(is_reviewed_edit() & col("item_key").isNotNull())
        .withColumn("target", value_by_kind({kind: kind.table for kind in WIKI_KINDS}))
        .drop("kind")
    )


def wiki_items(catalog: Catalog, *kinds: SheetKind) -> DataFrame:
    """Return the tracks or albums for the given sheet kinds, keyed by target and item key."""
    return union_all(
        catalog[kind.table].select(
            lit(kind.table).alias("target"),
            col(kind.key_column).alias("item_key"),
            "artist",
            "info",
        )
        for kind in kinds
    )


def aggregate_edits(edits: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate to one row per item: the ``edits`` count, ``any_added`` and the ``last`` edit.

    ``extra_keys`` lists additional columns to group by.
    """
    partial_aggregates = edits.withColumns(
        {
            "edits": lit(1),
            "any_added": col("memo") == ADDED,
            "last": struct("sheet", "row_no", "memo", "url_to_add", "content_to_add"),
        }
    )
    return merge_edit_aggregates(partial_aggregates, extra_keys)


def merge_edit_aggregates(
    partial_aggregates: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Merge partial aggregates of disjoint sets of edits. The merge is order-independent."""
    return partial_aggregates.groupBy(*ITEM_KEY_COLUMNS, *extra_keys).agg(
        F.sum("edits").alias("edits"),
        bool_or("any_added").alias("any_added"),
        F.max("last").alias("last"),
    )


def apply_edits_to_info() -> Column:
    """Return the updated ``info`` for an item joined to its ``aggregate_edits`` row."""
    any_added = col("any_added")
    is_last_added = col("last.memo") == ADDED
    summary = to_variant_object(struct(col("last.content_to_add").alias("brief")))
    url = when(is_last_added, col("last.url_to_add")).otherwise(REJECTED)
    return apply_edits(
        coalesce("info", when(any_added, "{}")),
        [
            Edit("remove", "wiki"),
            Edit("replace", "wiki_url", REJECTED),
            Edit("set", "wiki", summary, only_if=is_last_added),
            Edit("set", "wiki_url", url, only_if=any_added),
        ],
    )


def build_info_changes(
    catalog: Catalog, kind: SheetKind, edits: DataFrame
) -> DataFrame:
    """Build the change set: each edited item's key, new ``info``, ``old_info`` and edit count."""
    return (
        wiki_items(catalog, kind)
        .join(aggregate_edits(edits), ITEM_KEY_COLUMNS)
        .select(
            col("item_key").alias(kind.key_column),
            apply_edits_to_info().alias("info"),
            col("info").alias("old_info"),
            "edits",
        )
    )


def apply_info_changes(
    catalog: Catalog, kind: SheetKind, changes: DataFrame
) -> DataFrame:
    """Return the full tracks or albums table with a change set applied."""
    key_columns = [kind.key_column]
    return updated(
        catalog[kind.table], changes.select(*key_columns, "info"), key_columns
    )


def classify_edit_outcomes(edits: DataFrame, items: DataFrame) -> DataFrame:
    """Classify each edit as ``applied``, ``unknown_key`` or ``unusable_info``."""
    items = items.select("item_key", is_editable(col("info")).alias("editable"))
    outcome = (
        when(col("editable"), "applied")
        .when(~col("editable"), "unusable_info")
        .otherwise("unknown_key")
    )
    return edits.join(items, "item_key", "left").select(
        "sheet_date", "sheet", "row_no", "item_key", "memo", outcome.alias("outcome")
    )


def build_sheet_note() -> Column:
    """Build the note for a wiki sheet row. Rejections get one even if too incomplete to apply."""
    return (
        when(col("row_no") == HEADER_ROW, NOTE_HEADER)
        .when(col("memo") == REJECTED, REMOVED_NOTE)
        .when(is_reviewed_edit(), ADDED_NOTE)
    )


def annotate_sheets(sheet_rows: DataFrame) -> DataFrame:
    """Add a ``note`` column to every wiki sheet row and write the note into its ``cells``.

    ``applied`` flags the rows that are reviewed edits. Sheets missing a required header are not
    ``usable``; their cells are left unchanged, as are those of any row without a note.
    """
    usable, cells = col("usable"), col("cells")
    note_position = value_by_kind({kind: kind.note_position for kind in WIKI_KINDS})
    annotated_cells = concat(
        F.slice(cells, 1, note_position - 1),
        array_repeat(lit(""), note_position - 1 - size(cells)),
        array("note"),
        F.slice(cells, note_position + 1, size(cells)),
    )
    return (
        with_fields(sheet_rows.filter(is_kind(*WIKI_KINDS)), EDIT_FIELDS)
        .select(
            *sheet_rows.columns,
            usable,
            when(usable, build_sheet_note()).alias("note"),
            (usable & (col("row_no") > HEADER_ROW) & is_reviewed_edit()).alias(
                "applied"
            ),
        )
        .withColumn(
            "cells", when(col("note").isNull(), cells).otherwise(annotated_cells)
        )
    )


def track_wiki_update(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the reviewed wiki edits to tracks, and return every track's resulting wiki data."""
    return _run_wiki_update(Catalog(spark, data_dir), TRACK_WIKI, out_dir)


def album_wiki_update(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the reviewed wiki edits to albums, and return every album's resulting wiki data."""
    return _run_wiki_update(Catalog(spark, data_dir), ALBUM_WIKI, out_dir)


def wiki_sheet_notes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Annotate wiki sheet rows with the effect of their review status and save a new version.

    The saved ``wiki_sheets`` includes all wiki sheets; the result excludes those missing a header.
    """
    sheet_rows = Catalog(spark, data_dir)["sheet_rows"].filter(is_kind(*WIKI_KINDS))
    output = Output(spark, out_dir)
    saved_sheets, _ = run_concurrently(
        spark,
        lambda: output.save("wiki_sheets", annotate_sheets(sheet_rows)),
        lambda: output.save(
            "wiki_skipped_sheets", skipped_sheets(sheet_rows, EDIT_FIELDS)
        ),
    )
    return saved_sheets.filter("usable").select(
        "sheet", "row_no", "note", "applied", "cells"
    )


def _run_wiki_update(
    catalog: Catalog, kind: SheetKind, out_dir: str | None
) -> DataFrame:
    """Save the change set, then the new snapshot, and only then the sheets marking it applied."""
    sheet_rows = catalog["sheet_rows"].filter(is_kind(kind))
    output = catalog.output(out_dir)
    edits = materialize(wiki_edits(sheet_rows))
    key_column = kind.key_column
    changes, _ = run_concurrently(
        catalog.spark,
        lambda: output.save(
            f"{kind.name}_changes", build_info_changes(catalog, kind, edits)
        ),
        lambda: output.save(
            f"{kind.name}_skipped_sheets", skipped_sheets(sheet_rows, EDIT_FIELDS)
        ),
    )
    outcomes = classify_edit_outcomes(
        edits, changes.select(key_column, "old_info").toDF("item_key", "info")
    )
    snapshot, _ = run_concurrently(
        catalog.spark,
        lambda: output.save(kind.table, apply_info_changes(catalog, kind, changes)),
        lambda: output.save(
            f"{kind.name}_failed_edits", outcomes.filter("outcome <> 'applied'")
        ),
    )
    output.save(f"{kind.name}_sheets", annotate_sheets(sheet_rows))
    with_edit_counts = snapshot.join(
        changes.select(key_column, "edits"), key_column, "left"
    ).fillna({"edits": 0})
    return with_wiki_columns(with_edit_counts.select(key_column, "info", "edits"))
