"""Helpers for comparing Spark query results with the equivalent DuckDB SQL."""

import math
from collections.abc import Callable

import duckdb
import pyarrow as pa
from pyspark.sql import SparkSession

from pricetide.crosscheck import load_crosscheck_sql
from pricetide.sources.dataset import TABLES


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect(
        config={"memory_limit": "4GB", "temp_directory": ""}
    ) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(query: Callable, spark: SparkSession, data_dir: str) -> None:
    assert_same_rows(
        query(spark, data_dir).toArrow(), run_sql(load_crosscheck_sql(query), data_dir)
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order. Only doubles use a tolerance."""
    assert _columns(actual) == _columns(expected), (
        _columns(actual),
        _columns(expected),
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(map(_is_equal, actual_row, expected_row)), (actual_row, expected_row)


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_keys = [
        (field.name, "ascending")
        for field in table.schema
        if field.type != pa.float64()
    ]
    columns = table.sort_by(sort_keys).columns
    normalized = (
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c for c in columns
    )
    return list(zip(*(column.to_pylist() for column in normalized)))


def _is_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
