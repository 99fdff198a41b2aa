"""Helpers for comparing a job's output with DuckDB query results over the same files."""

import json
import math
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tunewright.sources.schemas import SCHEMAS

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


def open_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    with open_duckdb(data_dir) as connection:
        return connection.execute(sql).fetchall()


def normalize_json(text: str | None) -> str | None:
    """Return canonical JSON, keeping 1 and 1.0 distinct. Non-JSON input is returned unchanged."""
    try:
        return json.dumps(json.loads(text), sort_keys=True)
    except (TypeError, ValueError):
        return text


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset, so that comparisons ignore order but count duplicates."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(map(_to_hashable, row)) for row in rows)


def assert_matches_sql(
    result: DataFrame, data_dir: str, sql: str, json_columns: Sequence[str] = ()
) -> None:
    """Assert that the schema and rows match the query's, comparing ``json_columns`` by value."""
    with open_duckdb(data_dir) as connection:
        expected_rows = connection.execute(sql).fetchall()
        columns = [
            (name, SPARK_TYPES[str(dtype)])
            for name, dtype, *_ in connection.description
        ]
    assert result.dtypes == columns
    is_json = [name in json_columns for name, _ in columns]

    def normalize_rows(rows: Iterable[Sequence]) -> Counter:
        return to_multiset(
            [normalize_json(v) if j else v for v, j in zip(row, is_json)]
            for row in rows
        )

    actual = normalize_rows(result.collect())
    expected = normalize_rows(expected_rows)
    assert (list(actual - expected)[:3], list(expected - actual)[:3]) == ([], [])


def _to_hashable(value: object) -> object:
    if isinstance(value, list):
        return tuple(value)
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else round(value, 12)
    return value
