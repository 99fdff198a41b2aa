"""Test the operators' scratch storage and their recovery from lost shuffle files."""

from functools import partial
from unittest.mock import patch

import pytest

from tests.llm.texts import EDGE_CASE_ROWS, documents, prose, text_of
from tests.settings import MANY_TASKS_CONF, NO_BROADCAST_CONF, configured
from tunewright.llm.packing import pack_documents
from tunewright.llm.passages import remove_repeated_passages
from tunewright.llm.queries import WORD_BPE, WORD_BPE_END, resolve_tokenizer_path
from tunewright.llm.scratch import Scratch, stored, tidying
from tunewright.llm.simhash import near_duplicate_groups
from tunewright.sources.files import Folder


def packed(docs):
    return pack_documents(
        docs, resolve_tokenizer_path(WORD_BPE), WORD_BPE_END, capacity=256
    )


def assert_recovers_from_shuffle_loss(df) -> int:
    """Drop one map output per shuffle, assert the rows are unchanged, and return the drop count."""
    sc = df.sparkSession._jsc.sc()
    tracker = sc.env().mapOutputTracker()
    server_id = sc.env().blockManager().shuffleServerId()
    first_shuffle_id = sc.newShuffleId()
    expected = sorted(map(repr, df.collect()))
    shuffle_ids = list(
        filter(
            tracker.getNumAvailableOutputs, range(first_shuffle_id, sc.newShuffleId())
        )
    )
    for shuffle_id in shuffle_ids:
        tracker.unregisterMapOutput(shuffle_id, 0, server_id)
    assert sorted(map(repr, df.collect())) == expected
    return len(shuffle_ids)


def exists(spark, file: str) -> bool:
    parent_dir, _, name = file.rpartition("/")
    return Folder(spark, parent_dir).exists(name)


@pytest.mark.parametrize(
    "operator", [near_duplicate_groups, remove_repeated_passages, packed]
)
def test_results_are_deterministic_after_shuffle_loss(spark, out_dir, operator):
    rows = [(i, text_of(prose(i % 40, 20), prose(i % 7, 70))) for i in range(100, 160)]
    documents(spark, EDGE_CASE_ROWS[:-1] + rows).repartition(3).write.parquet(out_dir)
    original_store, loss_counts = Scratch.store, []

    def store_after_shuffle_loss(scratch, df):
        loss_counts.append(assert_recovers_from_shuffle_loss(df))
        return original_store(scratch, df)

    with configured(spark, NO_BROADCAST_CONF | MANY_TASKS_CONF):
        with patch.object(Scratch, "store", store_after_shuffle_loss):
            result = operator(spark.read.parquet(out_dir))
        assert loss_counts and assert_recovers_from_shuffle_loss(result) > 0


def test_scratch_cleanup_deletes_only_files_in_scope_even_on_failure(spark):
    file_before = stored(spark.range(1)).inputFiles()[0]
    with pytest.raises(InterruptedError), tidying():
        file_inside = stored(spark.range(1)).inputFiles()[0]
        assert exists(spark, file_inside)
        raise InterruptedError
    file_after = stored(spark.range(1)).inputFiles()[0]
    assert list(
        map(partial(exists, spark), [file_before, file_inside, file_after])
    ) == [True, False, True]
