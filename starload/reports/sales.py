"""Sales and delivery performance reports per distribution centre."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.functions.dates import (
    MINUTE,
    truncate_to_day,
    truncate_to_month,
    truncate_to_quarter,
    seconds_between,
)
from starload.functions.money import as_total, share, total
from starload.functions.text import normalise
from starload.operators.joins import attach, having, lookup
from starload.operators.series import fill_missing_days
from starload.plans.dimensions import build_center_rows
from starload.plans.rules import DEFAULT_RULES, Rules
from starload.sources.operational import SourceLike, open_source
from starload.sources.scratch import materialize

HIERARCHY = ["principal_name", "distributor_name", "dist_center_id", "order_month"]


def sales_rollup(
    spark: SparkSession, source: SourceLike, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Roll up orders, shops and sales by principal, distributor, centre and month.

    ``depth`` is the number of hierarchy columns that a row is grouped by. Orders whose centre is
    not in the dimension are kept under null keys, so that every depth has the same total.
    """
    source = open_source(spark, source)
    centers = build_center_rows(source, rules).select(
        F.col("dist_center_id").alias("ordered_at"),
        "dist_center_id",
        normalise("principal_name").alias("principal_name"),
        normalise("distributor_name").alias("distributor_name"),
    )
    # The rollup copies each row once per depth, so pre-aggregate orders by shop and month.
    per_shop = (
        source["shop_orders"]
        .groupBy(
            F.col("dist_center_id").alias("ordered_at"),
            truncate_to_month("order_date").alias("order_month"),
            "shop_id",
        )
        .agg(
            F.count("*").alias("orders"),
            F.sum("net_sales").alias("net"),
            F.sum("original_net_sales").alias("original"),
        )
    )
    return (
        lookup(per_shop, centers, "ordered_at")
        .rollup(*HIERARCHY)
        .agg(
            (len(HIERARCHY) - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("orders").alias("order_count"),
            F.count_distinct("shop_id").alias("shop_count"),
            total("net").alias("net_sales"),
            total("original").alias("original_net_sales"),
        )
        .select(
            "depth",
            *HIERARCHY,
            "order_count",
            "shop_count",
            "net_sales",
            "original_net_sales",
        )
    )


def aggregate_daily_center_sales(orders: DataFrame) -> DataFrame:
    """Aggregate orders and sales per centre and ``sales_date``, omitting days without orders."""
    return (
        orders.filter("dist_center_id IS NOT NULL AND order_date IS NOT NULL")
        .groupBy("dist_center_id", truncate_to_day("order_date").alias("sales_date"))
        .agg(F.count("*").alias("order_count"), total("net_sales").alias("net_sales"))
    )


def center_daily_sales_trend(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return daily sales per centre with rolling 7-day, previous 7-day and month-to-date totals."""
    daily = aggregate_daily_center_sales(open_source(spark, source)["shop_orders"])
    # These windows run over one row per centre and day, regardless of order volume.
    center_window = Window.partitionBy("dist_center_id").orderBy("sales_date")
    month_window = Window.partitionBy(
        "dist_center_id", truncate_to_month("sales_date")
    ).orderBy("sales_date")
    windows = {
        "sales_7d": center_window.rowsBetween(-6, 0),
        "sales_previous_7d": center_window.rowsBetween(-13, -7),
        "month_to_date": month_window,
    }
    return fill_missing_days(daily, "sales_date", ["dist_center_id"]).withColumns(
        {
            name: as_total(F.sum("net_sales").over(window))
            for name, window in windows.items()
        }
    )


def top_shops_per_center(
    spark: SparkSession, source: SourceLike, top: int = 10
) -> DataFrame:
    """Return the ``top`` shops by net sales per centre and quarter, with their share of sales."""
    orders, distributor_shops = open_source(spark, source).require(
        "shop_orders", "distributor_shops"
    )
    group_keys = ["dist_center_id", "order_quarter"]
    per_shop = (
        orders.filter("dist_center_id IS NOT NULL AND order_date IS NOT NULL")
        .withColumn("order_quarter", truncate_to_quarter("order_date"))
        .groupBy(*group_keys, "distributor_shop_id")
        .agg(F.count("*").alias("order_count"), total("net_sales").alias("net_sales"))
    )
    matched = materialize(
        having(per_shop, distributor_shops, "id", by="distributor_shop_id")
    )
    # The row_number limit is also applied before the shuffle, so each task sends only its top rows.
    rank_window = Window.partitionBy(*group_keys).orderBy(
        F.desc("net_sales"), "distributor_shop_id"
    )
    ranked = matched.withColumn("sales_rank", F.row_number().over(rank_window))
    top_shops = ranked.filter(F.col("sales_rank") <= top)
    top_shops = attach(
        top_shops,
        distributor_shops.select("id", "shop_name"),
        "id",
        by="distributor_shop_id",
    )
    totals = matched.groupBy(*group_keys).agg(F.sum("net_sales").alias("all_sales"))
    return top_shops.join(totals, group_keys).select(
        *group_keys,
        "sales_rank",
        "distributor_shop_id",
        "shop_name",
        "order_count",
        "net_sales",
        share("net_sales", "all_sales").alias("sales_share"),
    )


def delivery_lead_times(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return delivery counts, exact median and p90 lead times, and fill rate per centre and month.

    The percentiles come from a per-minute histogram, so a busy centre's orders are never sorted.
    """
    orders = open_source(spark, source)["shop_orders"].filter(F.isnotnull("order_date"))
    lead_seconds = seconds_between("order_date", "order_delivery_date")
    has_amounts = F.isnotnull("net_sales") & F.isnotnull("original_net_sales")
    group_keys = ["dist_center_id", "order_month"]
    histogram = orders.groupBy(
        "dist_center_id",
        truncate_to_month("order_date").alias("order_month"),
        F.when(lead_seconds >= 0, F.floor(lead_seconds.cast("long") / MINUTE)).alias(
            "minutes"
        ),
    ).agg(
        F.count("*").alias("orders"),
        F.count_if(F.isnull("order_delivery_date")).alias("open"),
        F.count_if(lead_seconds >= 0).alias("done"),
        total("net_sales", has_amounts).alias("kept"),
        total("original_net_sales", has_amounts).alias("ordered"),
    )
    group_window = Window.partitionBy(*group_keys)
    delivery_counts = {
        "done_so_far": F.sum("done").over(group_window.orderBy("minutes")),
        "done_in_all": F.sum("done").over(group_window),
    }

    def percentile(percent: int) -> Column:
        meets_threshold = F.col("done_so_far") * 100 >= F.col("done_in_all") * percent
        return F.min(F.when(meets_threshold, F.col("minutes")))

    return (
        histogram.withColumns(delivery_counts)
        .groupBy(*group_keys)
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum("open").alias("undelivered"),
            F.sum(F.col("orders") - F.col("open") - F.col("done")).alias("misdated"),
            F.sum("done").alias("delivered"),
            percentile(50).alias("median_minutes"),
            percentile(90).alias("p90_minutes"),
            share(F.sum("kept"), F.sum("ordered")).alias("fill_rate"),
        )
    )
