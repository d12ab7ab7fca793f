"""Helpers for comparing Spark results with DuckDB reference results."""

import math
from importlib import import_module
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from wordtide.registry import Query
from wordtide.sources.tables import SCHEMAS


def get_expected_sql(query: Query) -> str | None:
    """Look up the query's reference SQL by name in its sibling ``sql`` module, returning None if absent."""
    module = import_module(query.__module__.removesuffix("queries") + "sql")
    return getattr(module, query.__name__.upper(), None)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Doubles are compared with a tolerance."""
    actual = _normalize_table(
        actual.toArrow() if isinstance(actual, DataFrame) else actual
    )
    expected = _normalize_table(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if not actual[name].equals(expected[name]):
            for index, pair in enumerate(
                zip(actual[name].to_pylist(), expected[name].to_pylist(), strict=True)
            ):
                assert _values_match(
                    *pair
                ), f"{actual.slice(index, 1).to_pylist()} != {expected.slice(index, 1).to_pylist()}"


def _normalize_table(table: pa.Table) -> pa.Table:
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type
        for field in table.schema
    ]
    table = table.cast(pa.schema(zip(table.column_names, types, strict=True)))
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-10) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
