"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the corpus directory, which
contains the labels. Every stage except the last preserves its input columns. The quality stage
drops null and empty texts, and the near-duplicate stage keeps one copy of duplicate rows. Extra
columns are passed through regardless of their names, and empty input produces no sequences.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct, when

from tunewright.cli import main
from tunewright.llm.corpus import read_documents, read_labels
from tunewright.llm.packing import pack_documents
from tunewright.llm.passages import remove_repeated_passages
from tunewright.llm.quality import QualityScreen
from tunewright.llm.queries import (
    WORD_BPE,
    WORD_BPE_END,
    resolve_tokenizer_path,
    train_toxicity_model,
)
from tunewright.llm.scratch import tidying
from tunewright.llm.simhash import drop_near_duplicates
from tunewright.plans.runs import Run
from tunewright.sources.outputs import Output


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a lexicon model trained on the labels."""
    return train_toxicity_model(docs, sf_dir).drop_toxic(docs)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or a cutoff certified for their language."""
    return QualityScreen(docs, read_labels(spark, sf_dir, "quality")).kept()


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the lowest ID in each SimHash group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen in earlier documents, update ``n_chars``, and drop emptied texts."""
    passthrough = struct("*").dropFields("text").alias("others")
    deduped_df = remove_repeated_passages(docs.select("doc_id", "text", passthrough))
    is_modified = col("removed_words") > 0
    columns = {name: col("others")[name] for name in docs.columns} | {
        "text": col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = when(is_modified, length("text")).otherwise(
            columns["n_chars"]
        )
    filtered_df = deduped_df.filter(~is_modified | (col("text") != ""))
    return filtered_df.select(*[columns[name].alias(name) for name in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents, split them into pieces, and pack those into 2048-token sequences."""
    pieces = pack_documents(docs, resolve_tokenizer_path(WORD_BPE), WORD_BPE_END)
    return pieces.withColumn("ids_crc32", crc32("ids")).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed pieces.

    Each stage's output is written as Parquet to ``<out_dir>/<stage>`` and read back by the next
    stage. Rerunning with the same ``out_dir`` resumes after the last completed stage. A stage's
    intermediate tables are deleted as soon as it ends.
    """
    pipeline_run = Run(Output(spark, out_dir), job="corpus", input=sf_dir)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        with tidying():
            docs = pipeline_run.step(name, partial(stage, spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    main(jobs={"run": run})
