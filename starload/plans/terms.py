"""Payment terms: order due dates and amounts paid on time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.dates import DAY, add_seconds
from starload.functions.money import as_total
from starload.operators.joins import attach
from starload.plans.entities import get_paid_payments
from starload.plans.rules import Rules
from starload.sources.operational import Source


def get_orders_with_due_dates(source: Source, rules: Rules) -> DataFrame:
    """Return dated orders with a positive amount due, keyed by ``shop_order_id``, with ``due_at``."""
    return (
        source["shop_orders"]
        .filter("order_date IS NOT NULL AND order_amount_to_pay > 0")
        .withColumnRenamed("id", "shop_order_id")
        .withColumn("due_at", add_seconds("order_date", rules.credit_days * DAY))
    )


def get_dated_payments(source: Source, rules: Rules) -> DataFrame:
    """Return paid payments with a non-null order ID, amount and date, including refunds."""
    payments = get_paid_payments(
        source, rules, "shop_order_id", "amount", "created_date"
    )
    return payments.dropna()


def with_paid_in_time(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Add ``paid_in_time``: the sum of an order's payments made on or before its ``due_at``."""
    on_time_totals = (
        attach(payments, orders.select("shop_order_id", "due_at"), "shop_order_id")
        .filter(F.col("created_date") <= F.col("due_at"))
        .groupBy("shop_order_id")
        .agg(F.sum("amount").alias("paid_in_time"))
    )
    orders_with_totals = orders.join(on_time_totals, "shop_order_id", "left")
    return orders_with_totals.withColumn("paid_in_time", as_total("paid_in_time"))
