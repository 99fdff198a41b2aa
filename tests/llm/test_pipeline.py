"""Test the five stages end to end, with a synthetic case for each. The toxic word is made up."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.compare import to_multiset
from tests.llm.texts import EDGE_CASE_ROWS, documents, labels, prose, text_of
from tests.stops import get_file_mtimes, stopped_at
from tunewright.llm.queries import WORD_BPE, resolve_tokenizer_path
from tunewright.session import get_checkpoint_dir
from tunewright.sources.files import Folder


def list_scratch_dirs(spark) -> set[str]:
    names = Folder(spark, get_checkpoint_dir(spark)).children("")
    return {name for name in names if name.startswith("scratch-")}


def write_corpus(spark, data_dir: Path, rows, toxic_ids=(), low_quality_ids=()) -> str:
    documents(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    ids_df = labels(spark, [(doc_id, None) for doc_id, _ in rows])
    label_exprs = {
        "quality": ~ids_df.doc_id.isin(list(low_quality_ids)),
        "toxic": ids_df.doc_id.isin(list(toxic_ids)),
    }
    labels_df = ids_df.withColumns(
        {name: expr.cast("int") for name, expr in label_exprs.items()}
    )
    labels_df.drop("label").write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


def test_each_stage_drops_expected_rows_and_interrupted_run_resumes(
    spark, tmp_path, out_dir
):
    clean = [(i, text_of(prose(i, 90))) for i in range(100, 400)]
    toxic = [(i, text_of(prose(i, 90), ["zwoxhead"])) for i in range(400, 430)]
    low_quality = [
        (i, " ".join(word + "###" for word in prose(i, 90))) for i in range(500, 540)
    ]
    near_dups = [
        (600, clean[0][1].replace(" ", "\n", 1)),
        (601, EDGE_CASE_ROWS[-1][1] + " more"),
    ]
    passage_dups = [
        (700, text_of(prose(700, 30), prose(101, 60))),
        (701, text_of(prose(102, 55))),
    ]
    rows = [*EDGE_CASE_ROWS, *clean, *toxic, *low_quality, *near_dups, *passage_dups]
    data_dir = write_corpus(spark, tmp_path, rows, dict(toxic), dict(low_quality))

    initial_scratch_dirs = list_scratch_dirs(spark)
    with stopped_at("quality_rules"):
        corpus_pipeline.run(spark, data_dir, out_dir)
    toxicity_mtimes = get_file_mtimes(f"{out_dir}/toxicity")
    pieces = corpus_pipeline.run(spark, data_dir, out_dir)
    assert toxicity_mtimes and get_file_mtimes(f"{out_dir}/toxicity") == toxicity_mtimes
    assert list_scratch_dirs(spark) == initial_scratch_dirs

    stage_dfs = [
        spark.read.parquet(f"{out_dir}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == documents(spark, []).dtypes for df in stage_dfs)
    non_toxic, high_quality, deduped, final = (
        to_multiset(df.select("doc_id", "text")) for df in stage_dfs
    )
    base_rule_failures = [*EDGE_CASE_ROWS[:5], *EDGE_CASE_ROWS[9:12]]
    assert to_multiset(rows) - non_toxic == to_multiset(
        toxic
    ) and non_toxic - high_quality == to_multiset(low_quality + base_rule_failures)
    assert high_quality - deduped == to_multiset(
        [*near_dups, EDGE_CASE_ROWS[5]]
    ) and deduped - final == to_multiset(passage_dups)
    assert final - deduped == to_multiset([(700, text_of(prose(700, 30)))])
    assert to_multiset(
        stage_dfs[-1].select("doc_id", "n_chars").dropna()
    ) == to_multiset([(700, 149)])

    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(WORD_BPE)))
    token_counts = [
        (i, len(tokenizer.encode(text, add_special_tokens=False)) + 1)
        for i, text in final
    ]
    assert to_multiset(
        pieces.filter("start = 0").select("doc_id", "doc_tokens")
    ) == to_multiset(token_counts)
    assert pieces.agg(F.sum("length")).first()[0] == sum(
        count for _, count in token_counts
    )


@pytest.mark.parametrize(
    "rows", [[], EDGE_CASE_ROWS[:5]], ids=["no rows", "hardly any words"]
)
def test_each_stage_handles_degenerate_input_in_isolation(spark, tmp_path, rows):
    data_dir = write_corpus(spark, tmp_path, rows)
    docs = documents(spark, rows)
    counts = [
        stage(spark, docs, data_dir).count() for _, stage in corpus_pipeline.STAGES
    ]
    assert counts == ([5, 0, 3, 5, 5] if rows else [0] * 5)
