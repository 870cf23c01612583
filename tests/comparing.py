"""Helpers for comparing query results against their reference SQL."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from bookwatch.registry import get_reference_sql
from bookwatch.sources.inputs import SCHEMAS


def run_sql(statement: str, input_dir: str | Path) -> pa.Table:
    """Run `statement` in DuckDB against the tables in `input_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(input_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"create view {name} as from read_parquet('{files}')"
                )
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(
    result: DataFrame, query_name: str, input_dir: str | Path
) -> None:
    """Assert that `result` has the same schema and rows as the reference SQL for `query_name`."""
    assert_same_table(
        result.toArrow(), run_sql(get_reference_sql(query_name), input_dir)
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same schema and rows, ignoring row order."""
    assert _normalize_schema(actual) == _normalize_schema(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        for column, a, b in zip(actual.column_names, actual_row, expected_row):
            assert a == b or _is_close(
                a, b
            ), f"{column}: {actual_row} != {expected_row}"


def _is_close(a: object, b: object) -> bool:
    are_floats = isinstance(a, float) and isinstance(b, float)
    return are_floats and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def _normalize_schema(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(dtype: pa.DataType) -> str:
        if pa.types.is_list(dtype):
            return f"list of {normalize_type(dtype.value_type)}"
        return "instant" if pa.types.is_timestamp(dtype) and dtype.tz else str(dtype)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    non_float_indices = [
        i
        for i, field in enumerate(table.schema)
        if not pa.types.is_floating(field.type)
    ]
    columns = [
        (
            column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        ).to_pylist()
        for column in table.columns
    ]
    return sorted(
        zip(*columns),
        key=lambda row: [(row[i] is None, row[i]) for i in non_float_indices],
    )
