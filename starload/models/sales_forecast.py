"""Forecast daily sales per distribution centre."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.money import as_total, zero_if_null, share
from starload.reports.sales import aggregate_daily_center_sales
from starload.sources.operational import SourceLike, open_source
from starload.sources.scratch import materialize

HALF_LIFE_DAYS = 180
# At this decay-weighted order count, a centre's own and the global weekly seasonality weigh equally.
PRIOR_ORDERS = 20


def forecast_sales(history: DataFrame, start: date, days: int) -> DataFrame:
    """Forecast each centre's sales for ``days`` days from ``start``, using its earlier daily sales.

    The forecast distributes the centre's exponentially weighted average weekly sales across
    weekdays by their smoothed historical share. Days without orders count as 0.
    """
    decay = 0.5 ** (1 / HALF_LIFE_DAYS)
    age_days = F.datediff(F.lit(start), "sales_date")
    weight = F.pow(F.lit(decay), age_days - 1)
    by_weekday = history.groupBy(
        "dist_center_id", F.weekday("sales_date").alias("weekday")
    ).agg(
        F.greatest(F.sum(weight * F.col("net_sales")), F.lit(0.0)).alias("on_weekday"),
        F.sum(weight * F.col("order_count")).alias("orders"),
        F.max(age_days).alias("age"),
    )
    # Geometric sum of the daily weights since the centre's first sale, covering at least 7 days.
    total_weight = (1 - F.pow(F.lit(decay), F.greatest(F.max("age"), F.lit(7)))) / (
        1 - decay
    )
    centers = by_weekday.groupBy("dist_center_id").agg(
        F.sum("on_weekday").alias("on_all_days"),
        (7 * F.sum("on_weekday") / total_weight).alias("per_week"),
        (F.sum("orders") / (F.sum("orders") + PRIOR_ORDERS)).alias("trust"),
    )
    global_total = by_weekday.agg(F.sum("on_weekday")).scalar()
    global_by_weekday = by_weekday.groupBy("weekday").agg(
        F.sum("on_weekday").alias("common")
    )

    center_share = zero_if_null(share("on_weekday", "on_all_days"))
    global_share = zero_if_null(share("common", global_total))
    blended_share = F.col("trust") * center_share + (1 - F.col("trust")) * global_share
    horizon = F.lit([start + timedelta(offset) for offset in range(days)])
    return (
        centers.withColumn("sales_date", F.explode(horizon))
        .withColumn("weekday", F.weekday("sales_date"))
        .join(by_weekday, ["dist_center_id", "weekday"], "left")
        .join(global_by_weekday, "weekday", "left")
        .withColumn("forecast_sales", F.col("per_week") * blended_share)
        .select("dist_center_id", "sales_date", "forecast_sales")
    )


def center_sales_forecast(
    spark: SparkSession,
    source: SourceLike,
    start: date = date(2025, 12, 1),
    days: int = 28,
) -> DataFrame:
    """Return a forecast based only on sales before ``start``, alongside actual sales to date."""
    daily_sales = materialize(
        aggregate_daily_center_sales(open_source(spark, source)["shop_orders"])
    )
    forecast = forecast_sales(
        daily_sales.filter(F.col("sales_date") < start), start, days
    )
    return forecast.join(daily_sales, ["dist_center_id", "sales_date"], "left").select(
        "dist_center_id",
        "sales_date",
        as_total("net_sales").alias("actual_sales"),
        "forecast_sales",
    )
