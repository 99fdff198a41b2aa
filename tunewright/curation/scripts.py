"""Export curation changes as SQL scripts to review and run manually. No SQL is executed here."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, explode, lit, when

from tunewright.curation.images import build_requested_tasks
from tunewright.curation.wiki import ADDED, wiki_edits
from tunewright.functions.sql_text import fill, number_literal, text_literal
from tunewright.rules import CrawlRules
from tunewright.session import materialize, run_concurrently
from tunewright.sources.catalog import Catalog
from tunewright.sources.outputs import Output
from tunewright.sources.worksheets import PAGE_KINDS, WIKI_KINDS, is_kind

# Statement templates (MySQL dialect).
CLEAR_WIKI_TEMPLATE = (
    "UPDATE {table} SET info = JSON_REPLACE(JSON_REMOVE(info,'$.wiki'),'$.wiki_url','not ok')"
    " WHERE {column} = {key};"
)
SET_WIKI_TEMPLATE = (
    "UPDATE {table} SET info = JSON_SET(IF(info IS NULL,JSON_OBJECT(),info),"
    "'$.wiki',JSON_OBJECT('brief',{content}),'$.wiki_url',{url}) WHERE {column} = {key};"
)
INSERT_TASK_TEMPLATE = (
    "INSERT INTO crawl_tasks (id,action_id,object_id,task_detail,priority) VALUES"
    " ({id},{action},{artist},JSON_OBJECT('url',{url},'object_type','artist',"
    "'when_exists','replace','PIC',{requested_by}),{priority});"
)


def build_wiki_statements(sheet_rows: DataFrame) -> DataFrame:
    """Build UPDATEs that clear the wiki for every edit (step 1) and set it for additions (step 2)."""
    key_column_by_table = create_map(
        *[lit(name) for kind in WIKI_KINDS for name in (kind.table, kind.key_column)]
    )
    params = {
        "table": col("target"),
        "column": key_column_by_table[col("target")],
        "key": text_literal(col("item_key")),
    }
    content = text_literal(col("content_to_add"))
    url = text_literal(col("url_to_add"))
    statement = when(col("step") == 1, fill(CLEAR_WIKI_TEMPLATE, **params)).otherwise(
        fill(SET_WIKI_TEMPLATE, **params, content=content, url=url)
    )
    steps = when(col("memo") == ADDED, lit([1, 2])).otherwise(lit([1]))
    return (
        wiki_edits(sheet_rows)
        .withColumn("step", explode(steps))
        .select("sheet", "row_no", "step", "target", statement.alias("statement"))
    )


def build_task_statements(
    sheet_rows: DataFrame, rules: CrawlRules = CrawlRules()
) -> DataFrame:
    """Build an INSERT per requested crawl task, plus its editor-supplied artist and URL literals."""
    artist = text_literal(col("object_id"))
    url = text_literal(col("image_url"))
    statement = fill(
        INSERT_TASK_TEMPLATE,
        id=text_literal(col("id")),
        action=text_literal(col("action_id")),
        artist=artist,
        url=url,
        requested_by=text_literal(lit(rules.requested_by)),
        priority=number_literal(col("priority")),
    )
    return build_requested_tasks(sheet_rows, rules).select(
        "kind",
        "sheet",
        "row_no",
        artist.alias("artist_literal"),
        url.alias("url_literal"),
        statement.alias("statement"),
    )


def wiki_update_script(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the reviewed wiki edits as SQL, one script per table, in execution order."""
    statements = materialize(
        build_wiki_statements(Catalog(spark, data_dir)["sheet_rows"])
    )
    filters = {
        f"{kind.table}_wiki_script": col("target") == kind.table for kind in WIKI_KINDS
    }
    _save_scripts(
        Output(spark, out_dir), statements, filters, ["sheet", "row_no", "step"]
    )
    return statements


def image_task_script(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: CrawlRules = CrawlRules(),
) -> DataFrame:
    """Export the requested image tasks as SQL inserts, one script per sheet kind."""
    statements = materialize(
        build_task_statements(Catalog(spark, data_dir)["sheet_rows"], rules)
    )
    filters = {f"{kind.name}_task_script": is_kind(kind) for kind in PAGE_KINDS}
    _save_scripts(Output(spark, out_dir), statements, filters, ["sheet", "row_no"])
    return statements.drop("kind")


def _save_scripts(
    out: Output,
    statements: DataFrame,
    filters: Mapping[str, Column],
    order_by: Sequence[str],
) -> None:
    writers = [
        partial(
            out.save_lines,
            name,
            statements.filter(cond).orderBy(*order_by).select("statement"),
        )
        for name, cond in filters.items()
    ]
    run_concurrently(out.spark, *writers)
