"""Helpers for comparing a job's result with its reference SQL query."""

import math
import os
import re
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.builders import executed_plan


def sample_folder(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(sql: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, sql: str, folder: str) -> None:
    """Assert that column names, order and types match the SQL result, as do rows in any order."""
    actual = result_df.toArrow()
    expected = run_sql(sql, folder)
    assert _columns(actual) == _columns(
        expected
    ), f"{_columns(actual)} != {_columns(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected), strict=True):
        assert got == wanted or all(map(_is_close, got, wanted)), f"{got} != {wanted}"


def assert_scalable_plan(result_df: DataFrame) -> None:
    """Assert the plan has no Python UDFs, cross or nested loop joins, or unpartitioned windows."""
    plan = executed_plan(result_df)
    for operator in ("EvalPython", "InPandas", "CartesianProduct", "NestedLoopJoin"):
        assert operator not in plan, f"the plan has {operator}"
    unpartitioned_pattern = (
        r"windowspecdefinition\((specifiedwindowframe|[^ ,]+ (ASC|DESC))"
    )
    assert not re.search(
        unpartitioned_pattern, plan
    ), "the plan has a window without partitions"


def _columns(table: pa.Table) -> list[str]:
    return [f"{field.name} {field.type}" for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*sorted_table.to_pydict().values(), strict=True))


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return got == wanted
