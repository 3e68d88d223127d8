"""Helpers for defining schemas, enforcing them and creating DataFrames."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from starload.errors import SchemaMismatchError

BIGINT = LongType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
MONEY = DecimalType(19, 4)
MONEY_TOTAL = DecimalType(29, 4)
TEXT = StringType()
TIME = TimestampNTZType()


def schema_of(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def conform_to_schema(
    df: DataFrame, schema: StructType, dataset_name: str, *, allow_extra: bool = False
) -> DataFrame:
    """Validate ``df`` against ``schema`` and select the columns by name, in schema order.

    Spark would fill a missing column with nulls; this raises instead, listing every mismatch.
    Column names are matched case-insensitively, and values are never cast.
    """
    actual = {field.name.lower(): field.dataType.simpleString() for field in df.schema}
    expected = {field.name.lower(): field.dataType.simpleString() for field in schema}
    mismatches = [
        (
            f"{name} is {actual[name]}, not {data_type}"
            if name in actual
            else f"{name} is missing"
        )
        for name, data_type in expected.items()
        if actual.get(name) != data_type
    ]
    if not allow_extra:
        mismatches += [
            f"{name} is not expected" for name in actual if name not in expected
        ]
    if mismatches:
        raise SchemaMismatchError(f"{dataset_name}: {'; '.join(mismatches)}")
    return df if df.columns == schema.names else df.select(*schema.names)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimiser knows is empty, so joins against it are eliminated."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(1).where("false").selectExpr(*null_exprs)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame, such as a run report, via Arrow so it needs no Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
