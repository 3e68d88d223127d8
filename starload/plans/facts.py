"""Read-only transformations that build the rows of each fact table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.operators.joins import attach
from starload.plans.entities import get_badge_agent_names
from starload.plans.rules import Rules
from starload.plans.star import (
    DIM_DELIVERY_AGENT,
    FACT_SHOP_ORDERS,
    FACT_SHOP_TRANSACTIONS,
    Warehouse,
)

# Source-to-fact column name mappings.
ORDER_COLUMN_NAMES = {
    "id": "shop_order_id",
    "platform_invoice_number": "distributor_invoice_number",
}
PAYMENT_COLUMN_NAMES = {
    "id": "shop_transaction_id",
    "amount": "amount_paid",
    "order_status": "transaction_status",
    "created_date": "payment_date",
}

# Default values for payment fact columns that do not exist in the source.
PAYMENT_DEFAULTS = {"modified_or_actual_status": "Paid", "wallet_transaction_id": 0}


def build_order_rows(orders: DataFrame) -> DataFrame:
    """Rename order columns to match the fact table."""
    return orders.withColumnsRenamed(ORDER_COLUMN_NAMES)


def resolve_orders(orders: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Look up centre, shop and distributor shop keys by the order's own ids; null if unmatched."""
    return warehouse.with_keys(orders, *FACT_SHOP_ORDERS.points_to)


def is_loadable_payment(rules: Rules) -> Column:
    """Return true for paid payments with an order id and a badge, even if these are not loaded yet."""
    return (
        rules.is_paid() & F.isnotnull("shop_order_id") & F.isnotnull("delivery_qr_code")
    )


def build_payment_rows(payments: DataFrame) -> DataFrame:
    """Rename payment columns to match the fact table and add its default values."""
    defaults = {name: F.lit(value) for name, value in PAYMENT_DEFAULTS.items()}
    return payments.withColumnsRenamed(PAYMENT_COLUMN_NAMES).withColumns(defaults)


def join_agent_names(payments: DataFrame, agents: DataFrame, rules: Rules) -> DataFrame:
    """Join agents on badge, returning one row per payment and distinct ``delivery_agent_name``."""
    return attach(
        payments,
        get_badge_agent_names(agents, rules),
        "badge",
        by=rules.key("delivery_qr_code"),
        skewed=True,
    )


def resolve_payments(
    payments: DataFrame, warehouse: Warehouse, rules: Rules
) -> DataFrame:
    """Return deduplicated fact rows for payments whose order and agent are already loaded.

    Duplicates share an order id, so orders are joined last and deduplication reuses that shuffle.
    """
    join_key = FACT_SHOP_ORDERS.business_id
    payments_with_agent = join_agent_names(
        payments, warehouse.read(DIM_DELIVERY_AGENT), rules
    )
    payments_with_order = attach(
        payments_with_agent, warehouse.keys(FACT_SHOP_ORDERS), join_key
    )
    return (
        payments_with_order.select(join_key, *FACT_SHOP_TRANSACTIONS.columns)
        .distinct()
        .drop(join_key)
    )
