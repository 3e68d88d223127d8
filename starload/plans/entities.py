"""Canonical business entity definitions shared by loads and reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.text import full_name
from starload.operators.history import apply_latest_edits
from starload.operators.joins import flag_matches, having
from starload.plans.rules import Rules
from starload.sources.operational import Source

# Order columns that a change record overwrites.
EDITABLE_ORDER_COLUMNS = [
    "order_status",
    "net_sales",
    "amount_paid",
    "order_delivery_date",
]


def officer_grants(source: Source, rules: Rules) -> DataFrame:
    return source["user_roles"].filter(F.col("role_id") == rules.officer_role)


def get_officer_ids(source: Source, rules: Rules) -> DataFrame:
    """Return the distinct ``user_id`` values of users granted the sales officer role."""
    return officer_grants(source, rules).select("user_id").distinct()


def get_officers(source: Source, rules: Rules) -> DataFrame:
    """Return the user accounts of sales officers, who onboard shops."""
    return having(
        source["app_users"], get_officer_ids(source, rules), "user_id", by="id"
    )


def get_agents(source: Source) -> DataFrame:
    """Return users who can collect payments: anyone at an existing centre, regardless of role."""
    return having(
        source["app_users"], source["dist_centers"], "id", by="dist_center_id"
    )


def summarize_badges(source: Source, rules: Rules) -> DataFrame:
    """Return the minimum ``agent_id`` and the ``agent_count`` for each assigned QR ``badge``."""
    agents_with_badge = get_agents(source).filter(F.isnotnull("qr_code"))
    return agents_with_badge.groupBy(rules.key("qr_code").alias("badge")).agg(
        F.min("id").alias("agent_id"), F.count("*").alias("agent_count")
    )


def get_badge_agent_names(agents: DataFrame, rules: Rules) -> DataFrame:
    """Return the distinct pairs of ``badge`` and ``delivery_agent_name``.

    Names that compare as equal are deduplicated to their minimum. Null counts as a distinct name.
    """
    return (
        agents.filter(F.isnotnull("qr_code"))
        .groupBy(
            rules.key("qr_code").alias("badge"),
            rules.key(full_name()).alias("compared"),
        )
        .agg(F.min(full_name()).alias("delivery_agent_name"))
        .drop("compared")
    )


def deduplicate_payments(payments: DataFrame, *columns: str) -> DataFrame:
    """Select ``id`` and ``columns`` from payments, dropping duplicates caused by redelivery."""
    return payments.select("id", *columns).distinct()


def get_paid_payments(source: Source, rules: Rules, *columns: str) -> DataFrame:
    """Return ``id`` and ``columns`` of paid payments, deduplicated."""
    return deduplicate_payments(
        source["shop_order_transactions"].filter(rules.is_paid()), *columns
    )


def filter_payments_with_order(payments: DataFrame, source: Source) -> DataFrame:
    return having(payments, source["shop_orders"], "id", by="shop_order_id")


def get_shops_with_owner_account(source: Source, rules: Rules) -> DataFrame:
    """Return shops whose owner has a user account, matched on national id.

    Placeholder ids are shared by many shops and many users, so this uses a semi join to avoid a
    many-to-many fan-out.
    """
    user_national_ids = (
        source["app_users"]
        .select(rules.key("national_id").alias("national_id"))
        .distinct()
    )
    return having(
        source["shops"],
        user_national_ids,
        "national_id",
        by=rules.key("national_id"),
        skewed=True,
    )


def get_signed_up_shop_codes(source: Source, rules: Rules) -> DataFrame:
    """Return each ``shop_code`` with at least one registration whose owner has an account."""
    shop_code = rules.key("shop_code").alias("shop_code")
    return get_shops_with_owner_account(source, rules).select(shop_code).distinct()


def with_signed_up_flag(shops: DataFrame, source: Source, rules: Rules) -> DataFrame:
    """Add the boolean ``signed_up``, shared by all registrations with the same shop code."""
    codes = get_signed_up_shop_codes(source, rules)
    return flag_matches(
        shops,
        codes,
        "shop_code",
        by=rules.key("shop_code"),
        name="signed_up",
        skewed=True,
    )


def with_current_links(source: Source) -> Source:
    """Return the source with the latest link change applied to each distributor shop."""
    distributor_shops, changes = source.require(
        "distributor_shops", "shop_link_changes"
    )
    updated_shops = apply_latest_edits(
        distributor_shops, changes, "distributor_shop_id", ["shop_id"]
    )
    return source.replacing(distributor_shops=updated_shops)


def with_current_statuses(source: Source) -> Source:
    """Return the source with the latest status change applied to each payment."""
    payments, changes = source.require(
        "shop_order_transactions", "payment_status_changes"
    )
    updated_payments = apply_latest_edits(
        payments, changes, "shop_transaction_id", ["order_status"]
    )
    return source.replacing(shop_order_transactions=updated_payments)


def apply_order_changes(source: Source) -> DataFrame:
    """Return all orders with their latest change applied and an ``is_deleted`` flag."""
    orders = source["shop_orders"].withColumn("is_deleted", F.lit(False))
    changes = source["shop_order_changes"]
    return apply_latest_edits(
        orders, changes, "shop_order_id", ["is_deleted", *EDITABLE_ORDER_COLUMNS]
    )


def apply_change_feeds(source: Source) -> Source:
    """Return the source with all three change feeds applied and deleted orders removed."""
    active_orders = apply_order_changes(source).filter(~F.col("is_deleted"))
    return with_current_statuses(with_current_links(source)).replacing(
        shop_orders=active_orders
    )
