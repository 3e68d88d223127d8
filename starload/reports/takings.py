"""Payment reports: daily collections per agent and monthly payment mix."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.functions.dates import truncate_to_day, truncate_to_month
from starload.functions.money import share, total
from starload.functions.text import normalise
from starload.operators.joins import attach, lookup
from starload.plans.entities import (
    summarize_badges,
    get_paid_payments,
    deduplicate_payments,
)
from starload.plans.rules import DEFAULT_RULES, Rules
from starload.sources.operational import SourceLike, open_source
from starload.sources.scratch import materialize


def agent_daily_collections(
    spark: SparkSession, source: SourceLike, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each agent's daily collections, for cash reconciliation.

    A payment on a shared badge is counted once and attributed to the holder with the smallest id.
    """
    source = open_source(spark, source)
    payment_cols = [
        "shop_order_id",
        "amount",
        "created_date",
        "payment_type",
        "delivery_qr_code",
    ]
    paid = get_paid_payments(source, rules, *payment_cols)
    paid = attach(
        paid,
        summarize_badges(source, rules),
        "badge",
        by=rules.key("delivery_qr_code"),
        skewed=True,
    )
    orders = source["shop_orders"].select("id", "delivery_agent_id")
    return (
        attach(paid, orders, "id", by="shop_order_id")
        .groupBy("agent_id", truncate_to_day("created_date").alias("collection_date"))
        .agg(
            F.count("*").alias("payment_count"),
            F.count_distinct("shop_order_id").alias("order_count"),
            total("amount").alias("collected"),
            total("amount", rules.text_mode.equals("payment_type", "Cash")).alias(
                "cash_collected"
            ),
            F.count_if(F.col("delivery_agent_id") != F.col("agent_id")).alias(
                "stand_in_payments"
            ),
        )
    )


def payment_mix_monthly(
    spark: SparkSession, source: SourceLike, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return attempts, success rate and paid amount share per month, payment type and provider."""
    payments = open_source(spark, source)["shop_order_transactions"]
    payment_cols = [
        "created_date",
        "payment_type",
        "mfi_type",
        "order_status",
        "amount",
    ]
    payment_mix = materialize(
        deduplicate_payments(payments, *payment_cols)
        .groupBy(
            truncate_to_month("created_date").alias("payment_month"),
            normalise("payment_type").alias("payment_type"),
            normalise("mfi_type").alias("mfi_type"),
        )
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(rules.is_paid()).alias("paid_count"),
            total("amount", rules.is_paid()).alias("paid_amount"),
        )
    )
    # Wrap the month in a struct to make the join key null-safe.
    month_key = F.struct("payment_month")
    totals = payment_mix.groupBy(month_key.alias("month")).agg(
        F.sum("paid_amount").alias("month_amount")
    )
    method_window = Window.partitionBy("payment_type", "mfi_type").orderBy(
        "payment_month"
    )
    has_previous_month = F.lag("payment_month").over(method_window) == F.add_months(
        "payment_month", -1
    )
    return lookup(payment_mix, totals, "month", by=month_key).select(
        *payment_mix.columns,
        share("paid_count", "attempts").alias("success_rate"),
        share("paid_amount", "month_amount").alias("amount_share"),
        F.when(has_previous_month, F.lag("paid_amount").over(method_window)).alias(
            "previous_paid_amount"
        ),
    )
