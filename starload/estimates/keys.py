"""Lightweight pre-load checks on join keys: hot key detection and Bloom filtering for new ids."""

from datetime import date
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.functions.dates import timestamp_literal
from starload.functions.text import normalise
from starload.operators.bloom import build_bloom_filter, might_contain
from starload.plans.replay import FIRST_LOAD_CUTOFF
from starload.sources.operational import SourceLike, open_source
from starload.sources.outputs import publish

TEXT_JOIN_KEYS = (
    ("shop_order_transactions", "delivery_qr_code"),
    ("app_users", "qr_code"),
    ("app_users", "national_id"),
    ("shops", "national_id"),
    ("shops", "shop_code"),
)


def approx_hot_join_keys(
    spark: SparkSession, source: SourceLike, percent: float = 1
) -> DataFrame:
    """Find values that account for at least ``percent`` of a text join key's non-null rows.

    The first pass counts rows per hash bucket. A hot key always falls in a hot bucket, so the
    second pass counts values in hot buckets only. This avoids shuffling the long tail of rare keys.
    """
    source = open_source(spark, source)
    num_buckets = ceil(4_000 / percent)
    key_dfs = [
        source[table]
        .filter(F.isnotnull(column))
        .select(normalise(column).alias("key_value"))
        .withColumn("source_column", F.lit(f"{table}.{column}"))
        for table, column in TEXT_JOIN_KEYS
    ]
    join_keys = reduce(DataFrame.union, key_dfs)
    join_keys = join_keys.withColumn(
        "bucket", F.pmod(F.xxhash64("key_value"), F.lit(num_buckets))
    )
    is_hot = F.col("count") * 100 >= F.col("total_rows") * percent
    hot_buckets = (
        join_keys.groupBy("source_column", "bucket")
        .count()
        .withColumn(
            "total_rows", F.sum("count").over(Window.partitionBy("source_column"))
        )
        .filter(is_hot)
        .drop("count")
    )
    # Safe to broadcast: each column has at most 100 / percent hot buckets.
    return (
        join_keys.join(F.broadcast(hot_buckets), ["source_column", "bucket"])
        .groupBy("source_column", "key_value", "total_rows")
        .count()
        .filter(is_hot)
        .withColumnRenamed("count", "estimated_rows")
    )


def approx_loaded_order_screen(
    spark: SparkSession,
    source: SourceLike,
    loaded_at: date = FIRST_LOAD_CUTOFF,
    summary_table: str | None = None,
) -> DataFrame:
    """Persist a Bloom filter of ids loaded as of ``loaded_at`` and test each order against it.

    If ``maybe_loaded`` is false, the order is definitely new and needs no fact table lookup.
    ``is_loaded`` is the ground truth for evaluating the filter.
    """
    orders = open_source(spark, source)["shop_orders"].select(
        F.col("id").alias("shop_order_id"),
        (F.col("synced_at") < timestamp_literal(loaded_at)).alias("is_loaded"),
    )
    bloom = publish(
        build_bloom_filter(orders.filter("is_loaded"), "shop_order_id"), summary_table
    )
    return might_contain(orders, bloom, "shop_order_id", "maybe_loaded")
