"""Helpers for building small test inputs and inspecting results."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starload import Source
from starload.sources.frames import MONEY, TIME, create_small_df
from starload.sources.schemas import SOURCE_SCHEMAS

_PARSERS = {TIME: datetime.fromisoformat, MONEY: Decimal}


def make_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    return create_small_df(spark, rows, StructType.fromDDL(schema_ddl))


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with an operational table's schema.

    Omitted columns are null, except ``synced_at``, which has a default. Timestamps and amounts may
    be given as strings.
    """
    schema = SOURCE_SCHEMAS[name]

    def parse_value(column: str, value):
        parser = _PARSERS.get(schema[column].dataType)
        return parser(value) if parser and isinstance(value, (str, int)) else value

    rows_with_defaults = ({"synced_at": "2024-01-01", **row} for row in rows)
    records = [
        {column: parse_value(column, value) for column, value in row.items()}
        for row in rows_with_defaults
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_source(spark: SparkSession, **tables: list[dict]) -> Source:
    """Build a ``Source`` from the given rows. Unspecified tables are empty."""

    def read_table(name: str) -> DataFrame:
        return spark.createDataFrame(
            make_arrow_table(name, tables.get(name, [])), SOURCE_SCHEMAS[name]
        )

    return Source(spark, read_table)


def collect_multiset(rows: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Collect rows into a multiset for order-independent comparison."""
    if isinstance(rows, DataFrame):
        rows = rows.select(*columns or rows.columns).collect()
    return Counter(map(tuple, rows))


def collect_dict(df: DataFrame, key_column: str, value_column: str) -> dict:
    pairs = df.select(key_column, value_column).collect()
    assert len(dict(pairs)) == len(pairs), f"{key_column} repeats"
    return dict(pairs)


def files_under(folder: Path) -> set[Path]:
    return set(folder.rglob("*"))


def executed_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action, this is the final adaptive (AQE) plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


@contextmanager
def watching_writes(watch: Callable[[DataFrame], None]) -> Iterator[None]:
    """Within this context, call ``watch`` on each DataFrame before it is written as Parquet."""
    original_write = DataFrameWriter.parquet

    def patched_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        watch(writer._df)
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", patched_write)
        yield


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    sc, group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(group_id))


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an equivalent DataFrame and an accumulator that counts every row read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def corrupt_parquet_pages(path: Path) -> None:
    """Corrupt a Parquet file's pages but not its footer, so scans fail unless they skip it."""
    data = path.read_bytes()
    footer_size = 8 + int.from_bytes(data[-8:-4], "little")
    path.write_bytes(
        data[:4] + b"\xff" * (len(data) - 4 - footer_size) + data[-footer_size:]
    )
    path.with_name(f".{path.name}.crc").write_bytes(b"")
