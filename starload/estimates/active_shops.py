"""Approximate distinct shop counts using mergeable HyperLogLog sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.dates import truncate_to_month
from starload.sources.operational import SourceLike, open_source
from starload.sources.outputs import publish

# 2**14 buckets: at most 16 KiB per sketch, with a standard error of about 0.8%.
SKETCH_BITS = 14
TRAILING_MONTHS = 3


def build_shop_sketches(orders: DataFrame) -> DataFrame:
    """Compute the exact order count and a HyperLogLog sketch of shop ids per centre and month."""
    return (
        orders.dropna(subset=["dist_center_id", "shop_id", "order_date"])
        .groupBy("dist_center_id", truncate_to_month("order_date").alias("order_month"))
        .agg(
            F.count("*").alias("orders"),
            F.hll_sketch_agg("shop_id", SKETCH_BITS).alias("shops"),
        )
    )


def estimate_active_shops_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and trailing active shops per centre and overall (null centre id)."""
    is_current_month = F.col("age") == 0
    return (
        sketches.withColumn("age", F.explode(F.lit(list(range(TRAILING_MONTHS)))))
        .withColumn("scope", F.explode(F.array("dist_center_id", F.lit(None))))
        .groupBy(
            F.col("scope").alias("dist_center_id"),
            F.add_months("order_month", "age").alias("order_month"),
        )
        .agg(
            F.sum(F.when(is_current_month, F.col("orders"))).alias("order_count"),
            F.hll_union_agg(F.when(is_current_month, F.col("shops"))).alias(
                "active_shops"
            ),
            F.hll_union_agg("shops").alias("active_shops_3m"),
        )
        .filter(F.isnotnull("order_count"))
        .withColumn("active_shops", F.hll_sketch_estimate("active_shops"))
        .withColumn("active_shops_3m", F.hll_sketch_estimate("active_shops_3m"))
    )


def approx_active_shops(
    spark: SparkSession, source: SourceLike, sketch_table: str | None = None
) -> DataFrame:
    """Persist sketches of all orders and estimate active shops from the sketches alone."""
    sketches = build_shop_sketches(open_source(spark, source)["shop_orders"])
    return estimate_active_shops_from_sketches(publish(sketches, sketch_table))
