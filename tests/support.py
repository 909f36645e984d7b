"""Test helpers for comparing results, running reference SQL and inspecting query plans."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame as ClassicFrame

from shelfcast.sources.schemas import SCHEMAS


def run_sql(query: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the source tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(table)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(
    result: DataFrame | pa.Table, query: str, data_dir: str | Path
) -> None:
    """Assert that the result matches the query's columns, types and rows, ignoring row order."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(query, data_dir)
    assert _get_column_types(actual) == _get_column_types(expected), set(
        _get_column_types(actual)
    ) ^ set(_get_column_types(expected))
    assert_same_rows(collect_tuples(actual), collect_tuples(expected))


def assert_same_rows(found: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert multiset equality, tolerating floating-point error caused by summation order."""
    found = sorted(found, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(found) == len(expected), f"{len(found)} rows instead of {len(expected)}"
    for row, expected_row in zip(found, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as plain tuples, with timezone-aware timestamps."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_dict(df: DataFrame, key_col: str, value_col: str) -> dict:
    """Collect a mapping from ``key_col`` to ``value_col``, asserting that keys are unique."""
    pairs = collect_tuples(df.select(key_col, value_col))
    assert len(pairs) == len(dict(pairs))
    return dict(pairs)


def column(df: DataFrame, name: str) -> list:
    """Collect a column's values into a list, preserving row order."""
    return [value for (value,) in collect_tuples(df.select(name))]


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action, this is the final adaptive (AQE) plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every Parquet write and checkpoint within the context."""
    plans = []
    original_parquet = DataFrameWriter.parquet
    original_checkpoint = ClassicFrame.checkpoint

    def parquet_spy(writer, *args, **kwargs):
        plans.append(physical_plan(writer._df))
        return original_parquet(writer, *args, **kwargs)

    def checkpoint_spy(df):
        plans.append(physical_plan(df))
        return original_checkpoint(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", parquet_spy)
        patch.setattr(ClassicFrame, "checkpoint", checkpoint_spy)
        yield plans


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(dtype: pa.DataType) -> str:
        if pa.types.is_list(dtype):
            return f"list<{format_type(dtype.value_type)}>"
        return "timestamp" if pa.types.is_timestamp(dtype) else str(dtype)

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        str(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return (
        exact_values,
        [value for value in row if isinstance(value, float)],
        [v is None for v in row],
    )


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        both_nan = math.isnan(found) and math.isnan(expected)
        return both_nan or math.isclose(found, expected, rel_tol=1e-11, abs_tol=1e-9)
    return found == expected
