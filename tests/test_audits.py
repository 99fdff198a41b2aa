import math
from collections import defaultdict

import pytest

from tests.compare import to_multiset, fetch_sql_rows
from tests.tables import read_table
from tunewright.audits import sql
from tunewright.audits.data_quality import (
    entry_ext_validation,
    reference_integrity_audit,
)
from tunewright.audits.sizing import (
    approx_migration_sizing,
    approx_source_quantiles,
    estimate_size,
)
from tunewright.migration.sql import select
from tunewright.sources.outputs import Output


def test_entries_with_invalid_ext_are_quarantined(spark, awkward, out_dir):
    invalid_df = entry_ext_validation(spark, awkward, out_dir).filter(
        "json_kind = 'invalid'"
    )
    stored_df = Output(spark, out_dir).latest("invalid_entries")
    assert (
        to_multiset(stored_df.groupBy("ext").count())
        == to_multiset(invalid_df.select("ext", "entries"))
        != {}
    )


def test_dangling_references_are_stored_for_repair(spark, catalog_of, out_dir):
    count_rows = [
        {"track_id": track_id} for track_id in ("gone", "gone", "", None, "t1")
    ]
    audit_df = reference_integrity_audit(
        spark, catalog_of(track_counts=count_rows, tracks=[{"id": "t1"}]), out_dir
    )
    assert to_multiset(audit_df.drop("relation")) == to_multiset(
        [(5, 2, 2, 1, 1)] + [(0, 0, 0, 0, 0)] * 6
    )
    stored_df = Output(spark, out_dir).latest("dangling_values")
    assert to_multiset(stored_df) == to_multiset([("track_counts.track_id", "gone", 2)])


@pytest.mark.parametrize("tables", ["awkward", "medium_sample"])
def test_monthly_and_range_size_estimates_are_within_tolerance(
    spark, request, tables, out_dir
):
    data_dir = request.getfixturevalue(tables)
    estimates = sorted(approx_migration_sizing(spark, data_dir, out_dir).collect())
    exact = sorted(fetch_sql_rows(data_dir, sql.EXACT_MIGRATION_SIZE))
    assert [row[:2] for row in estimates] == [row[:2] for row in exact]
    for estimate, expected in zip(estimates, exact):
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.03)

    first_year_df = (
        Output(spark, out_dir).latest("monthly_summaries").filter("period < '2020'")
    )
    pending_sql = "eligible WHERE NOT linked AND year(created_at) < 2020"
    [(url_count,)] = fetch_sql_rows(
        data_dir, select(f"SELECT count(DISTINCT youtube_url) FROM {pending_sql}")
    )
    overall = estimate_size(first_year_df).filter("period = 'all'").first()
    assert overall.urls == pytest.approx(url_count, rel=0.03)


@pytest.mark.parametrize("tables", ["awkward", "medium_sample"])
def test_quantiles_are_observed_values_within_one_percentile(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    groups = defaultdict(list)
    for source in read_table(data_dir, "datasources"):
        for measure in ("duration_ms", "integrated_loudness"):
            value = source[measure]
            if source["valid"] == 1 and value is not None and math.isfinite(value):
                groups[source["is_migrate"] or 0, measure].append(value)
    rows = approx_source_quantiles(spark, data_dir).collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        (*key, p) for key in groups for p in (1, 25, 50, 75, 99)
    )
    for batch, measure, pct, count, estimate in rows:
        values = groups[batch, measure]
        assert count == len(values) and estimate in values
        assert sum(value < estimate for value in values) <= (pct + 1) / 100 * count
        assert sum(value <= estimate for value in values) >= (pct - 1) / 100 * count
