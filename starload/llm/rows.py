"""Helpers for keying an operator's input rows and joining results back to them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.columns import ColumnOrName, as_column
from starload.sources.scratch import materialize

# Composite key: rows that match on both columns have the same id and text.
ROW_KEY = ["id", "version"]
MAX_ID = 2**63 - 1
BROADCAST_ROWS = 1_000_000
# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE_CHARS = r"\x20\x09-\x0D"

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def wrap_rows(
    df: DataFrame, id_column: str, text_column: str, **extra_columns: ColumnOrName
) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add the operator's working columns.

    The working columns are the input ``doc_id``, the ``ROW_KEY``, a non-null ``text`` and any
    ``extra_columns``. Also caps the session's Arrow batches at 4 MiB unless a limit is already set,
    because Spark's default suits narrow rows rather than documents.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, str(_BATCH_BYTES))
    doc_id = F.col(id_column).cast("long")
    text = empty_if_null(text_column)
    return df.select(
        F.struct("*").alias("row"),
        doc_id.alias("doc_id"),
        F.coalesce(doc_id, F.lit(MAX_ID)).alias("id"),
        F.xxhash64(doc_id, text).alias("version"),
        text.alias("text"),
        *[as_column(column).alias(name) for name, column in extra_columns.items()],
    )


def unwrap_rows(df: DataFrame, /, *kept: str, **added: Column) -> DataFrame:
    """Undo ``wrap_rows``: return the input columns, followed by the ``kept`` and ``added`` ones."""
    result_columns = {name: F.col(name) for name in kept} | added
    replaced_names = {name.lower() for name in result_columns}
    input_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in replaced_names
    ]
    return df.select(
        *[F.col("row").getField(name).alias(name) for name in input_names],
        *[column.alias(name) for name, column in result_columns.items()],
    )


def empty_if_null(text: ColumnOrName) -> Column:
    return F.coalesce(as_column(text).cast("string"), F.lit(""))


def materialize_for_join(df: DataFrame) -> DataFrame:
    """Materialize and count a narrow DataFrame for a join to texts, broadcasting it if small."""
    materialized = materialize(df)
    return broadcast_if_small(materialized, materialized.count())


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint for up to ``BROADCAST_ROWS`` rows. Larger joins shuffle both sides."""
    return F.broadcast(df) if row_count <= BROADCAST_ROWS else df


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def bucket_count(spark: SparkSession, num_items: int, items_per_bucket: int) -> int:
    """Return a bucket count that keeps each bucket within task memory and uses the full cluster."""
    return max(get_shuffle_partitions(spark), -(-num_items // items_per_bucket))
