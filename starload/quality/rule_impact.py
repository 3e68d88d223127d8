"""Impact analysis of the load rules: centre exclusions and text matching modes."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.columns import first_matching_label
from starload.functions.money import zero_if_null, total
from starload.functions.text import TextMode
from starload.operators.joins import flag_matches, lookup
from starload.plans.dimensions import build_center_rows
from starload.plans.entities import (
    get_agents,
    get_badge_agent_names,
    get_paid_payments,
    with_signed_up_flag,
)
from starload.plans.rules import DEFAULT_RULES, Rules
from starload.sources.operational import Source, SourceLike, open_source

MODE_METRICS = (
    "centers",
    "signed_up_shops",
    "paid_payments",
    "loaded_payments",
    "fact_rows",
)


def excluded_center_impact(
    spark: SparkSession, source: SourceLike, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the centres excluded from the dimension, each with its first matching reason.

    Includes each centre's agent, distributor shop and order counts and its net sales.
    """
    source = open_source(spark, source)
    distributors = source["distributors"].selectExpr(
        "id", "distributor_name", "id AS found"
    )
    centers = lookup(source["dist_centers"], distributors, "id", by="distributor_id")
    centers = flag_matches(
        centers, source["brand_principals"], "id", by="principal_id", name="branded"
    )
    reasons = {
        "no_distributor": F.isnull("found"),
        "no_principal": ~F.col("branded"),
        "no_name": F.isnull("distributor_name"),
    }
    for pattern in rules.excluded_distributors:
        label = pattern.strip("%").lower()
        matches = rules.text_mode.like("distributor_name", pattern)
        reasons[label] = reasons[label] | matches if label in reasons else matches
    excluded = centers.select(
        F.col("id").alias("dist_center_id"),
        "distributor_name",
        first_matching_label(reasons).alias("reason"),
    ).filter(F.isnotnull("reason"))

    aggregates_by_table = {
        "app_users": [F.count("*").alias("agent_count")],
        "distributor_shops": [F.count("*").alias("distributor_shop_count")],
        "shop_orders": [
            F.count("*").alias("order_count"),
            total("net_sales").alias("net_sales"),
        ],
    }
    for table, aggregates in aggregates_by_table.items():
        per_center = source[table].groupBy("dist_center_id").agg(*aggregates)
        excluded = excluded.join(per_center, "dist_center_id", "left")
    return excluded.fillna(0)


def text_match_mode_impact(
    spark: SparkSession, source: SourceLike, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare the row counts that the loads would produce under each text matching mode."""
    source = open_source(spark, source)
    metric_dfs = [
        metric_df.withColumn("text_mode", F.lit(mode.value))
        for mode in TextMode
        for metric_df in _compute_metrics(source, replace(rules, text_mode=mode))
    ]
    unioned = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), metric_dfs
    )
    totals = [zero_if_null(F.sum(name)).alias(name) for name in MODE_METRICS]
    return unioned.groupBy("text_mode").agg(*totals)


def _compute_metrics(source: Source, rules: Rules) -> list[DataFrame]:
    """Return three single-row DataFrames that together cover ``MODE_METRICS``."""
    name_counts = (
        get_badge_agent_names(get_agents(source), rules)
        .groupBy("badge")
        .agg(F.count("*").alias("names"))
    )
    paid = get_paid_payments(source, rules, "shop_order_id", "delivery_qr_code")
    paid = lookup(
        paid, name_counts, "badge", by=rules.key("delivery_qr_code"), skewed=True
    )
    paid = flag_matches(
        paid, source["shop_orders"], "id", by="shop_order_id", name="has_order"
    )
    fact_row_count = F.when(F.col("has_order"), F.col("names"))
    shops = with_signed_up_flag(source["shops"], source, rules)
    return [
        build_center_rows(source, rules).agg(F.count("*").alias("centers")),
        shops.agg(F.count_if("signed_up").alias("signed_up_shops")),
        paid.agg(
            F.count("*").alias("paid_payments"),
            F.count(fact_row_count).alias("loaded_payments"),
            F.sum(fact_row_count).alias("fact_rows"),
        ),
    ]
