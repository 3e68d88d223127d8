"""Accounts receivable reports: order settlement, month-end aging and running balances."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.functions.columns import first_matching_label
from starload.functions.dates import truncate_to_day, month_index
from starload.functions.money import TOTAL_TYPE, as_total, zero_if_null, total
from starload.operators.joins import attach
from starload.operators.running import (
    add_running_aggregates,
    running_count,
    running_sum,
)
from starload.plans.entities import get_paid_payments
from starload.plans.rules import DEFAULT_RULES, Rules
from starload.sources.operational import SourceLike, open_source
from starload.sources.scratch import materialize

# Maximum age in days (inclusive) of each aging bucket. Anything older is "91+".
AGING_BUCKETS = {"0-30": 30, "31-60": 60, "61-90": 90}


def order_settlement(
    spark: SparkSession, source: SourceLike, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Each order with what was collected for it, what is left, and how its own booking differs."""
    source = open_source(spark, source)
    collections = (
        get_paid_payments(source, rules, "shop_order_id", "amount", "created_date")
        .groupBy(F.col("shop_order_id").alias("id"))
        .agg(
            F.count("*").alias("payments"),
            F.sum("amount").alias("amount"),
            F.max("created_date").alias("last_payment_date"),
        )
    )
    collected = as_total("amount")
    balance = (F.col("order_amount_to_pay") - collected).cast(TOTAL_TYPE)
    status_conditions = {
        "unknown": balance.isNull(),
        "settled": balance == 0,
        "overpaid": balance < 0,
        "partial": collected > 0,
    }
    return (
        source["shop_orders"]
        .join(collections, "id", "left")
        .select(
            F.col("id").alias("shop_order_id"),
            zero_if_null("payments").alias("payment_count"),
            collected.alias("collected"),
            "last_payment_date",
            balance.alias("balance"),
            first_matching_label(status_conditions, "unpaid").alias("settlement"),
            as_total(collected - zero_if_null("amount_paid")).alias("booking_gap"),
        )
    )


def receivables_aging(
    spark: SparkSession,
    source: SourceLike,
    first_month: date = date(2024, 1, 1),
    months: int = 24,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return open order counts and balances per month end, centre and aging bucket.

    An order's balance is computed only for the months in which it changes, and is exploded to
    month ends only while it is positive. An order paid within its month needs one intermediate row.
    """
    source = open_source(spark, source)

    def get_snapshot_index(time_col: str) -> Column:
        """Return the zero-based index of the first month end on or after ``time_col``."""
        return F.greatest(
            month_index(time_col) - month_index(F.lit(first_month)), F.lit(0)
        )

    debits = (
        source["shop_orders"]
        .filter("order_date IS NOT NULL AND order_amount_to_pay IS NOT NULL")
        .select(
            F.col("id").alias("shop_order_id"),
            get_snapshot_index("order_date").alias("since"),
            F.col("order_amount_to_pay").alias("change"),
            "dist_center_id",
            truncate_to_day("order_date").alias("ordered_on"),
        )
    )
    credits = (
        get_paid_payments(source, rules, "shop_order_id", "amount", "created_date")
        .filter(
            "shop_order_id IS NOT NULL AND amount IS NOT NULL AND created_date IS NOT NULL"
        )
        .withColumns(
            {"since": get_snapshot_index("created_date"), "change": -F.col("amount")}
        )
        .select("shop_order_id", "since", "change")
    )
    balance_changes = (
        debits.unionByName(credits, allowMissingColumns=True)
        .filter(F.col("since") < months)
        .groupBy("shop_order_id", "since")
        .agg(
            F.sum("change").alias("change"),
            F.max("dist_center_id").alias("dist_center_id"),
            F.max("ordered_on").alias("ordered_on"),
        )
    )
    # An order has at most one row per month here, however many payments it has.
    order_window = Window.partitionBy("shop_order_id").orderBy("since")
    open_intervals = balance_changes.select(
        "since",
        F.lead("since", default=months).over(order_window).alias("until"),
        F.sum("change").over(order_window).alias("balance"),
        F.max("dist_center_id").over(order_window).alias("dist_center_id"),
        F.max("ordered_on").over(order_window).alias("ordered_on"),
    ).filter("balance > 0 AND ordered_on IS NOT NULL")

    as_of = F.last_day(F.add_months(F.lit(first_month), "month"))
    age_days = F.datediff(as_of, "ordered_on")
    bucket = first_matching_label(
        {name: age_days <= max_days for name, max_days in AGING_BUCKETS.items()}, "91+"
    )
    return (
        open_intervals.withColumn(
            "month", F.explode(F.sequence("since", F.col("until") - 1))
        )
        .groupBy(as_of.alias("as_of_date"), "dist_center_id", bucket.alias("age_band"))
        .agg(F.count("*").alias("open_orders"), total("balance").alias("open_amount"))
    )


def shop_running_balance(
    spark: SparkSession, source: SourceLike, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each distributor shop's orders and payments with a chronological running balance."""
    source = open_source(spark, source)
    orders = source["shop_orders"].filter(F.isnotnull("distributor_shop_id"))
    paid = get_paid_payments(source, rules, "shop_order_id", "amount", "created_date")
    paid = attach(
        paid, orders.select("id", "distributor_shop_id"), "id", by="shop_order_id"
    )

    def build_ledger_entries(
        df: DataFrame, entry_type: str, time_col: str, amount: Column
    ) -> DataFrame:
        return df.filter(F.isnotnull(time_col)).select(
            F.lit(entry_type).alias("entry_type"),
            F.col("id").alias("entry_id"),
            "distributor_shop_id",
            F.col(time_col).alias("entry_time"),
            zero_if_null(amount).alias("amount"),
        )

    debits = build_ledger_entries(
        orders, "order", "order_date", F.col("order_amount_to_pay")
    )
    credits = build_ledger_entries(paid, "payment", "created_date", -F.col("amount"))
    ledger = add_running_aggregates(
        materialize(debits.union(credits)),
        {"entry_number": running_count(), "balance": running_sum("amount")},
        order_by=["entry_time", "entry_type", "entry_id"],
        group_by=["distributor_shop_id"],
    )
    return ledger.select(
        "entry_type",
        "entry_id",
        "distributor_shop_id",
        "entry_time",
        "entry_number",
        "amount",
        as_total("balance").alias("balance"),
    )
