"""Helpers for comparing Spark results with DuckDB queries over the same files."""

import math

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tillvoice.catalog import standalone_sql
from tillvoice.sources.raw import SCHEMAS


def run_sql(sql: str, source_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{source_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()


def run_library_sql(name: str, source_dir: str) -> pd.DataFrame:
    """Run one of the library's SQL files to get input for a brute-force computation."""
    return run_sql(standalone_sql(name), source_dir).to_pandas()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def collect_as_dict(df: DataFrame, key_col: str, value_col: str) -> dict:
    """Collect a mapping from `key_col` to `value_col`, asserting that keys are unique."""
    pairs = collect_sorted_rows(df, key_col, value_col)
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan without executing the query."""
    return df._jdf.queryExecution().executedPlan().toString()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows in a deterministic order, selecting only `columns` if given."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def assert_same_rows(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and small floating-point errors."""
    actual_table = actual if isinstance(actual, pa.Table) else actual.toArrow()
    assert [(f.name, f.type) for f in actual_table.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual_table.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual_table), _sorted_rows(expected)
    ):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        floats_last = sorted(
            zip(table.schema.types, row), key=lambda pair: pair[0] == pa.float64()
        )
        return [(value is not None, value) for _, value in floats_last]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _is_close(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected
