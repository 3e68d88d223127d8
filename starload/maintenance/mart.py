"""A denormalized payment data mart for reporting tools."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.columns import any_of
from starload.functions.dates import truncate_to_month
from starload.operators.joins import attach, lookup
from starload.plans.dimensions import build_center_rows
from starload.plans.entities import summarize_badges, get_paid_payments
from starload.plans.rules import DEFAULT_RULES, Rules
from starload.sources.operational import Source, SourceLike, open_source
from starload.sources.outputs import publish

CENTER_DETAILS = ["dist_center_name", "distributor_name", "principal_name"]


def build_payment_mart(source: Source, rules: Rules) -> DataFrame:
    """Join each loadable payment to its order, shop and centre.

    Unlike the payment fact, the mart has one row per payment even if agents share a badge, so
    amounts can be summed without double counting.
    """
    payment_columns = ["shop_order_id", "amount", "created_date", "delivery_qr_code"]
    payments = get_paid_payments(source, rules, *payment_columns)
    orders = source["shop_orders"].select(
        "id", "order_date", "shop_id", "dist_center_id"
    )
    shops = source["shops"].select("id", "shop_name", "area")
    centers = build_center_rows(source, rules).select("dist_center_id", *CENTER_DETAILS)

    enriched = attach(
        payments,
        summarize_badges(source, rules),
        "badge",
        by=rules.key("delivery_qr_code"),
        skewed=True,
    )
    enriched = attach(enriched, orders, "id", by="shop_order_id")
    enriched = lookup(enriched, shops, "id", by="shop_id")
    return lookup(enriched, centers, "dist_center_id").select(
        F.col("id").alias("shop_transaction_id"),
        truncate_to_month("created_date").alias("payment_month"),
        F.col("amount").alias("amount_paid"),
        "agent_id",
        F.col("agent_count").alias("matching_agents"),
        "shop_order_id",
        "order_date",
        "shop_name",
        "area",
        *CENTER_DETAILS,
    )


def export_payment_mart(
    spark: SparkSession,
    source: SourceLike,
    output: str | None = None,
    months: Collection[date | None] | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write the mart as plain Parquet with a ``payment_month=`` folder per month, and read it back.

    Undated payments have a folder too. With ``months``, in which None stands for those, only the
    named months are computed and replaced. The folders of all others stay as they are.
    """
    source = open_source(spark, source)
    if months is not None:
        months = [month and date(month.year, month.month, 1) for month in months]
        month_filter = any_of(
            truncate_to_month("created_date").eqNullSafe(month) for month in months
        )
        payments = source["shop_order_transactions"].filter(month_filter)
        source = source.replacing(shop_order_transactions=payments)
    # Rebalance to avoid small files while still splitting large months across tasks.
    mart = build_payment_mart(source, rules).hint("rebalance", "payment_month")
    return publish(mart, output, partition_by="payment_month", only=months)
