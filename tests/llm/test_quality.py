"""Test counts against plain Python, p-values against exact sums, and the false rejection bound."""

import math
import random
from collections import Counter
from fractions import Fraction
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.compare import to_multiset
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    labels,
    prose,
    text_of,
    split_words,
)
from tests.tables import make_df
from tunewright.llm.binomial import lower_tail_p_value
from tunewright.llm.quality import QualityPolicy, QualityScreen
from tunewright.llm.queries import quality_verdicts
from tunewright.llm.scratch import Scratch

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def reference_counts(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeat_starts = [
        i for i, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    n_repeat_words = len({start + i for start in repeat_starts for i in range(3)})
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    word_chars = sum(map(len, words))
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        word_chars,
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        base_failed,
    )


def exact_binomial_tail(events, trials, rate):
    terms = (
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(events + 1)
    )
    return float(sum(terms))


def make_text_with_symbols(seed, n_symbols):
    return text_of(
        [word + "#" * (i < n_symbols) for i, word in enumerate(prose(seed, 100))]
    )


def test_sample_corpus_matches_reference_without_python_udfs(spark, medium_sample):
    plans, original_store = [], Scratch.store

    def record_plan_and_store(scratch, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_store(scratch, df)

    with patch.object(Scratch, "store", record_plan_and_store):
        verdicts = record_plan_and_store(
            Scratch(spark), quality_verdicts(spark, medium_sample)
        ).collect()
    assert not any(
        keyword in plan
        for plan in plans
        for keyword in ("Python", "Arrow", "Pandas", "RDD")
    )

    docs = pq.read_table(f"{medium_sample}/documents.parquet").to_pylist()
    expected = [reference_counts(doc["doc_id"], doc["text"]) for doc in docs]
    assert to_multiset(row[:7] for row in verdicts) == to_multiset(expected)
    label_rows = pq.read_table(f"{medium_sample}/labels.parquet").to_pylist()
    is_high_quality = {label["doc_id"]: label["quality"] == 1 for label in label_rows}
    eval_rows = [
        row for row in verdicts if row.doc_id in is_high_quality and not row.base_failed
    ]
    assert sum(
        row.kept == is_high_quality[row.doc_id] for row in eval_rows
    ) >= 0.98 * len(eval_rows)


def test_edge_cases_without_usable_labels_apply_only_base_rules(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "a\n\na\r\na\n \n \n#b <c>\n#b <c>"),
        (21, text_of(prose(1, 13), prose(2, 26), prose(1, 13))),
        (22, text_of(prose(1, 13), prose(2, 25), prose(1, 13))),
        (23, "a b c a b c a"),
    ]
    docs = documents(spark, rows)
    screen = QualityScreen(docs, labels(spark, [(6, 1), (6, 0), (8, None), (None, 0)]))
    expected = [reference_counts(*row) for row in rows]
    assert to_multiset(
        screen.verdicts().select(*BASE_COLUMNS, ~col("kept"))
    ) == to_multiset((*r, r[-1]) for r in expected)
    passing_rows = [
        row for row in docs.collect() if not reference_counts(row.doc_id, row.text)[-1]
    ]
    assert screen.kept().columns == docs.columns and to_multiset(
        screen.kept()
    ) == to_multiset(passing_rows)
    assert screen.cutoffs().isEmpty()


def test_binomial_tail_matches_exact_sum(spark):
    cases = [
        (0, 1),
        (0, 59),
        (1, 20),
        (3, 100),
        (21, 450),
        (40, 1000),
        (170, 4000),
        (200, 4000),
    ]
    p_value = lower_tail_p_value(col("events"), col("trials"), 0.05)
    p_values_df = make_df(
        spark, "events trials", [*cases, (6, 100), (5 * 10**8, 10**10)]
    ).select(p_value)
    *p_values, p_above_mean, p_large_sample = (row[0] for row in p_values_df.collect())
    assert p_values == pytest.approx(
        [exact_binomial_tail(*case, Fraction(1, 20)) for case in cases], rel=1e-9
    )
    assert p_above_mean == 1 and p_large_sample == pytest.approx(0.5, abs=1e-3)


def test_per_stratum_cutoffs_bound_false_rejection_rate(spark):
    """Symbols indicate low quality in prose, but high-quality code also contains up to 80."""
    rng, doc_specs = random.Random(5), []
    doc_specs += (
        [("prose", 1, 0)] * 1200 + [("prose", 0, 40)] * 1500 + [(None, 1, 0)] * 30
    )
    doc_specs += [("code", 1, rng.randrange(80)) for _ in range(900)] + [
        (None, 0, 40)
    ] * 10
    rows = [
        (i, make_text_with_symbols(i, n_symbols))
        for i, (_, _, n_symbols) in enumerate(doc_specs)
    ]
    label_rows = [(i, label) for i, (_, label, _) in enumerate(doc_specs) if i % 2]
    docs = documents(spark, rows, [lang for lang, _, _ in doc_specs])
    screen = QualityScreen(
        docs, labels(spark, label_rows), QualityPolicy(min_holdout=100)
    )

    cutoffs = {row.stratum: row for row in screen.cutoffs().collect()}
    assert sorted(cutoffs) == ['["code"]', '["prose"]', "pooled"]
    assert cutoffs["pooled"].cutoffs is None
    for row in (cutoffs['["code"]'], cutoffs['["prose"]']):
        expected_p_value = exact_binomial_tail(
            row.false_rejections, row.holdout, Fraction(1, 20)
        )
        assert (
            row.p_value == pytest.approx(expected_p_value)
            and expected_p_value <= 0.05 / 3
        )

    unlabelled = [row for row in screen.verdicts().collect() if row.doc_id % 2 == 0]
    rejected = Counter(doc_specs[row.doc_id][:2] for row in unlabelled if not row.kept)
    assert (
        rejected["prose", 0] == 750 and rejected["prose", 1] == rejected[None, 0] == 0
    )
    assert rejected["code", 1] <= 0.05 * 450


def test_empty_input(spark, no_docs):
    screen = QualityScreen(no_docs, labels(spark, []))
    assert screen.verdicts().isEmpty() and screen.kept().isEmpty()
