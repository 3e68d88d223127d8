"""Paid payments excluded from the fact load because their order or agent cannot be resolved."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.columns import first_matching_label
from starload.functions.dates import truncate_to_day
from starload.functions.money import as_total, total
from starload.operators.joins import attach, flag_matches, lookup
from starload.operators.running import add_running_aggregates, running_sum
from starload.plans.entities import get_paid_payments
from starload.plans.rules import DEFAULT_RULES, Rules
from starload.sources.operational import Source, SourceLike, open_source
from starload.sources.outputs import publish
from starload.sources.scratch import materialize


def held_back_payments(
    spark: SparkSession,
    source: SourceLike,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Overwrite the output with held-back payments and their hold reasons, and return them."""
    source = open_source(spark, source)
    users, centers = source.require("app_users", "dist_centers")
    qr_codes = (
        flag_matches(users, centers, "id", by="dist_center_id", name="is_agent")
        .groupBy(rules.key("qr_code").alias("badge"))
        .agg(F.bool_or("is_agent").alias("has_agent"))
    )

    detail_columns = ["shop_order_id", "delivery_qr_code", "amount", "created_date"]
    paid = source["shop_order_transactions"].filter(rules.is_paid())
    paid = lookup(
        paid, qr_codes, "badge", by=rules.key("delivery_qr_code"), skewed=True
    )
    paid = flag_matches(
        paid, source["shop_orders"], "id", by="shop_order_id", name="has_order"
    )
    order_problems = {
        "missing": F.isnull("shop_order_id"),
        "unknown": ~F.col("has_order"),
    }
    agent_problems = {
        "missing": F.isnull("delivery_qr_code"),
        "unknown": F.isnull("has_agent"),
        "holder_without_center": ~F.col("has_agent"),
    }
    validated = paid.select(
        F.col("id").alias("shop_transaction_id"),
        *detail_columns,
        first_matching_label(order_problems).alias("order_problem"),
        first_matching_label(agent_problems).alias("agent_problem"),
    )
    held_back = validated.dropna(how="all", subset=["order_problem", "agent_problem"])
    return publish(held_back.distinct(), output)


def held_back_backlog_daily(
    spark: SparkSession, source: SourceLike, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return daily counts of paid payments that arrived or became loadable, and the backlog."""
    events = (
        _get_payment_hold_periods(open_source(spark, source), rules)
        .unpivot("amount", ["arrived", "released"], "movement", "time")
        .filter(F.isnotnull("time"))
    )
    is_arrival = F.col("movement") == "arrived"
    daily_totals = events.groupBy(truncate_to_day("time").alias("report_date")).agg(
        F.count_if(is_arrival).alias("arrived"),
        F.count_if(~is_arrival).alias("released"),
        total(F.when(is_arrival, F.col("amount")).otherwise(-F.col("amount"))).alias(
            "growth"
        ),
    )
    backlog_aggs = {
        "backlog": running_sum(F.col("arrived") - F.col("released")),
        "backlog_amount": running_sum("growth"),
    }
    daily_backlog = add_running_aggregates(
        materialize(daily_totals), backlog_aggs, ["report_date"]
    )
    return daily_backlog.drop("growth").withColumn(
        "backlog_amount", as_total("backlog_amount")
    )


def _get_payment_hold_periods(source: Source, rules: Rules) -> DataFrame:
    """Return each paid payment's amount, ``arrived`` time and ``released`` time (null if held)."""
    centers = source["dist_centers"].selectExpr("id", "synced_at AS center_at")
    qr_codes = (
        attach(source["app_users"], centers, "id", by="dist_center_id")
        .groupBy(rules.key("qr_code").alias("badge"))
        .agg(F.min(F.greatest("synced_at", "center_at")).alias("badge_at"))
    )
    orders = source["shop_orders"].selectExpr("id", "synced_at AS order_at")
    paid = get_paid_payments(
        source, rules, "shop_order_id", "delivery_qr_code", "amount", "synced_at"
    )
    paid = lookup(
        paid, qr_codes, "badge", by=rules.key("delivery_qr_code"), skewed=True
    )
    is_loadable = F.isnotnull("order_at") & F.isnotnull("badge_at")
    return lookup(paid, orders, "id", by="shop_order_id").select(
        "amount",
        F.col("synced_at").alias("arrived"),
        F.when(is_loadable, F.greatest("synced_at", "order_at", "badge_at")).alias(
            "released"
        ),
    )
