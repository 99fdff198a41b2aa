"""Detect wiki links that point to the wrong page, using editor reviews as labels."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    concat,
    get,
    regexp_extract,
    regexp_replace,
    size,
    try_url_decode,
    when,
)

from tunewright.curation.wiki import ACCEPTED, ADDED, REJECTED
from tunewright.functions.text import fold, containment_ratio, words
from tunewright.learning.classifier import (
    quality,
    bucketize_ratio,
    load_or_train_model,
    tokens,
    with_probability,
)
from tunewright.sources.catalog import Catalog
from tunewright.sources.outputs import Output
from tunewright.sources.worksheets import WIKI_KINDS, data_rows, is_kind


def with_link_tokens(df: DataFrame) -> DataFrame:
    """Add feature ``tokens`` comparing the page name in ``wiki_url`` to ``title`` and ``artist``.

    The page name may match the title, the artist or neither, and may end in a disambiguation
    qualifier such as ``(film)`` that appears in neither.
    """
    page_name = regexp_replace("wiki_url", "^[^/]*//[^/]*/([^/]*/)?", "")
    text_cols = {
        "_page": coalesce(try_url_decode(page_name), page_name),
        "_title": col("title"),
        "_artist": col("artist"),
    }
    normalized = df.withColumns(
        {column: fold(text) for column, text in text_cols.items()}
    )
    page, title, artist = (words(col(column)) for column in text_cols)
    item_words = concat(title, artist)
    qualifier = array_except(
        words(regexp_extract("_page", r"\(([^()]*)\)$", 1)), item_words
    )
    features = tokens(
        title_named=bucketize_ratio(containment_ratio(title, page)),
        artist_named=bucketize_ratio(containment_ratio(artist, page)),
        both_named=(containment_ratio(title, page) > 0.5)
        & (containment_ratio(artist, page) > 0.5),
        page_explained=bucketize_ratio(containment_ratio(page, item_words)),
        qualifier=when(size(qualifier) > 1, "several words").otherwise(
            get(qualifier, 0)
        ),
    )
    return normalized.select(*df.columns, features.alias("tokens"))


def wiki_review_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    score_from: date = date(2020, 7, 15),
    model_dir: str | None = None,
) -> DataFrame:
    """Predict the probability that each wiki link is wrong so editors can prioritize reviews.

    ``wrong_page`` is the editor's label, or null if there is none.
    """
    sheet_rows = Catalog(spark, data_dir)["sheet_rows"].filter(is_kind(*WIKI_KINDS))
    out = Output(spark, out_dir)
    is_train = col("sheet_date") < score_from
    model = load_or_train_model(
        out,
        _get_links_under_review(sheet_rows.filter(is_train)),
        "wrong_page",
        model_dir,
    )
    scored = with_probability(
        model,
        _get_links_under_review(sheet_rows.filter(~is_train)),
        "wrong_probability",
    )
    scores = out.save(
        "scores", scored.select("sheet", "row_no", "wrong_probability", "wrong_page")
    )
    out.save("quality", quality(scores, "wrong_probability", "wrong_page"))
    return scores


def _get_links_under_review(sheet_rows: DataFrame) -> DataFrame:
    memo = col("memo")
    links = (
        data_rows(sheet_rows, ["title", "artist", "wiki_url", "memo"])
        .filter(col("wiki_url").startswith("http"))
        .withColumn(
            "wrong_page", when(memo.isin(ACCEPTED, ADDED, REJECTED), memo != ACCEPTED)
        )
    )
    return with_link_tokens(links)
