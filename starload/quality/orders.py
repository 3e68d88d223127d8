"""Validate incoming orders and measure drift between loaded orders and their latest updates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.dates import truncate_to_month
from starload.functions.money import zero_if_null, total
from starload.functions.text import normalise_or_null, normalise
from starload.operators.history import latest
from starload.operators.joins import flag_matches, lookup
from starload.plans.entities import EDITABLE_ORDER_COLUMNS
from starload.sources.operational import Source, SourceLike, open_source
from starload.sources.outputs import publish

ACCEPTED = "accepted"
QUARANTINE = "quarantine"


def with_problems(source: Source) -> DataFrame:
    """Return all orders, adding comma-separated ``problems`` and a boolean ``accepted`` flag."""
    orders = source["shop_orders"]
    invoice = normalise_or_null("invoice_number")
    duplicate_invoices = (
        orders.groupBy("dist_center_id", invoice.alias("invoice"))
        .agg(F.min("id").alias("first_use"), F.count("*").alias("uses"))
        .filter(F.col("uses") > 1)
    )
    df = lookup(
        orders,
        duplicate_invoices,
        ["dist_center_id", "invoice"],
        by=["dist_center_id", invoice],
        skewed=True,
    )
    df = flag_matches(
        df, source["dist_centers"], "id", by="dist_center_id", name="has_center"
    )
    df = flag_matches(
        df, source["distributor_shops"], "id", by="distributor_shop_id", name="has_shop"
    )
    checks = {
        "missing_date": F.isnull("order_date"),
        "missing_amount": F.isnull("net_sales") | F.isnull("order_amount_to_pay"),
        "delivered_before_ordered": F.col("order_delivery_date") < F.col("order_date"),
        "unknown_center": ~F.col("has_center"),
        "unknown_distributor_shop": ~F.col("has_shop"),
        "repeated_invoice": F.col("id") > F.col("first_use"),
    }
    problems = F.concat_ws(
        ",", *[F.when(failed, name) for name, failed in checks.items()]
    )
    validated = df.select(*orders.columns, problems.alias("problems"))
    return validated.withColumn("accepted", F.col("problems") == "")


def validate_orders(
    spark: SparkSession, source: SourceLike, output: str | None = None
) -> DataFrame:
    """Partition orders into accepted and quarantined, and return each order's validation result.

    Full rows are written to ``<output>/verdict=accepted`` and ``<output>/verdict=quarantine``.
    Both partitions are published together, so every order appears in exactly one.
    """
    verdict = F.when(F.col("accepted"), ACCEPTED).otherwise(QUARANTINE)
    validated = with_problems(open_source(spark, source)).withColumn("verdict", verdict)
    published = publish(validated, output, partition_by="verdict")
    return published.select(F.col("id").alias("shop_order_id"), "problems", "accepted")


def stale_order_drift(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Measure drift between orders as loaded and their latest updates, by center and month."""
    orders, changes = open_source(spark, source).require(
        "shop_orders", "shop_order_changes"
    )
    latest_changes = latest(
        changes, "shop_order_id", ["is_deleted", *EDITABLE_ORDER_COLUMNS]
    ).select(
        F.col("shop_order_id").alias("id"),
        "is_deleted",
        F.struct(*EDITABLE_ORDER_COLUMNS).alias("now"),
    )
    has_change = F.isnotnull("is_deleted")
    is_update = ~F.col("is_deleted")

    def count_stale(stored: Column | str, current: Column | str) -> Column:
        return F.count_if(is_update & ~F.equal_null(stored, current))

    def sum_drift(column: str) -> Column:
        return total(
            zero_if_null(F.when(is_update, F.col("now")[column]))
            - zero_if_null(column),
            has_change,
        )

    return (
        orders.join(latest_changes, "id", "left")
        .groupBy("dist_center_id", truncate_to_month("order_date").alias("order_month"))
        .agg(
            F.count("*").alias("order_count"),
            F.count_if("is_deleted").alias("deleted_orders"),
            count_stale(normalise("order_status"), normalise("now.order_status")).alias(
                "stale_status"
            ),
            count_stale("order_delivery_date", "now.order_delivery_date").alias(
                "stale_delivery"
            ),
            sum_drift("net_sales").alias("net_sales_drift"),
            sum_drift("amount_paid").alias("amount_paid_drift"),
        )
    )
