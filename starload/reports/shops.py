"""Shop reports: officer scorecards, signup rates, retention, ABC classes and principal overlap."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.functions.columns import first_matching_label
from starload.functions.dates import month_index, truncate_to_month
from starload.functions.money import as_total, share, total
from starload.functions.text import full_name, normalise
from starload.operators.joins import attach, having, lookup
from starload.operators.running import (
    add_running_aggregates,
    running_count,
    running_sum,
)
from starload.plans.dimensions import build_center_rows
from starload.plans.entities import get_officers, get_shops_with_owner_account
from starload.plans.rules import DEFAULT_RULES, Rules
from starload.sources.operational import SourceLike, open_source
from starload.sources.scratch import materialize

# A shop gets the first class whose percentage exceeds the sales share of all higher-ranked shops.
ABC_CLASS_THRESHOLDS = {"A": 80, "B": 95}


def rso_scorecard(
    spark: SparkSession, source: SourceLike, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarise assigned shops, inducted shops and the inducted shops' orders per sales officer."""
    source = open_source(spark, source)
    assigned = source["shops"].groupBy(F.col("rso_id").alias("user_id"))
    assigned = assigned.agg(F.count("*").alias("assigned_shops"))
    per_distributor_shop = (
        source["shop_orders"]
        .groupBy(F.col("distributor_shop_id").alias("id"))
        .agg(
            F.count("*").alias("orders"),
            F.sum("net_sales").alias("sales"),
            F.max("order_date").alias("last_order"),
        )
    )
    inducted = (
        source["distributor_shops"]
        .join(per_distributor_shop, "id", "left")
        .groupBy(F.col("induction_rso_id").alias("user_id"))
        .agg(
            F.count("*").alias("inducted_shops"),
            F.count("orders").alias("ordering_shops"),
            F.sum("orders").alias("order_count"),
            total("sales").alias("net_sales"),
            F.max("last_order").alias("last_order_date"),
        )
    )
    return (
        get_officers(source, rules)
        .select(F.col("id").alias("user_id"), full_name().alias("rso_name"))
        .join(assigned, "user_id", "left")
        .join(inducted, "user_id", "left")
        .fillna(0)
    )


def shop_signup_rates(
    spark: SparkSession, source: SourceLike, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return shop signup counts and rates by area and category.

    ``placeholder_only`` counts shops flagged as signed up only through a placeholder national id.
    """
    source = open_source(spark, source)
    signed_up_codes = (
        get_shops_with_owner_account(source, rules)
        .groupBy(rules.key("shop_code").alias("shop_code"))
        .agg(F.bool_or(rules.is_real_national_id()).alias("genuine"))
    )
    breakdowns = F.lit(["area_category", "area", "category", "total"])
    count_cols = ["shop_count", "signed_up", "placeholder_only"]
    return (
        lookup(
            source["shops"],
            signed_up_codes,
            "shop_code",
            by=rules.key("shop_code"),
            skewed=True,
        )
        .withColumns(
            {"area": normalise("area"), "shop_category": normalise("shop_category")}
        )
        .cube("area", "shop_category")
        .agg(
            F.get(breakdowns, F.grouping_id().cast("int")).alias("breakdown"),
            F.count("*").alias("shop_count"),
            F.count("genuine").alias("signed_up"),
            F.count_if(~F.col("genuine")).alias("placeholder_only"),
        )
        .select("breakdown", "area", "shop_category", *count_cols)
        .withColumn("signup_rate", share("signed_up", "shop_count"))
    )


def shop_retention_cohorts(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return monthly retention of distributor shops, in cohorts by month of first order."""
    monthly = (
        open_source(spark, source)["shop_orders"]
        .filter("distributor_shop_id IS NOT NULL AND order_date IS NOT NULL")
        .groupBy("distributor_shop_id", truncate_to_month("order_date").alias("month"))
        .agg(F.sum("net_sales").alias("sales"))
    )
    # Both windows run over one row per month of a shop or cohort, not over individual orders.
    first_month = F.min("month").over(Window.partitionBy("distributor_shop_id"))
    cohort_size = F.max("active_shops").over(Window.partitionBy("cohort_month"))
    months_since = month_index("month") - month_index("cohort_month")
    return (
        monthly.withColumn("cohort_month", first_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_shops"), total("sales").alias("net_sales"))
        .withColumn("cohort_shops", cohort_size)
        .select(
            "cohort_month", "months_since", "cohort_shops", "active_shops", "net_sales"
        )
        .withColumn("retention", share("active_shops", "cohort_shops"))
    )


def shop_value_classes(
    spark: SparkSession, source: SourceLike, today: date = date(2026, 1, 1)
) -> DataFrame:
    """Return each master shop's sales rank, ABC class by cumulative sales share, and idle days."""
    shops, orders = open_source(spark, source).require("shops", "shop_orders")
    per_shop = orders.groupBy("shop_id").agg(
        F.count("*").alias("order_count"),
        total("net_sales").alias("net_sales"),
        F.datediff(F.lit(today), F.max("order_date")).alias("idle_days"),
    )
    shop_sales = materialize(
        shops.select(F.col("id").alias("shop_id"))
        .join(per_shop, "shop_id", "left")
        .fillna(0, ["order_count", "net_sales"])
    )
    sales = F.col("net_sales")
    aggregates = {"sales_rank": running_count(), "cumulative_sales": running_sum(sales)}
    ranked = add_running_aggregates(
        shop_sales.withColumn("negated", -sales), aggregates, ["negated", "shop_id"]
    )
    ranked = ranked.drop("negated").withColumn(
        "cumulative_sales", as_total("cumulative_sales")
    )

    total_positive_sales = shop_sales.filter(sales > 0).agg(total(sales)).scalar()
    preceding_sales = F.col("cumulative_sales") - sales
    class_conditions = {
        name: preceding_sales * 100 < total_positive_sales * threshold
        for name, threshold in ABC_CLASS_THRESHOLDS.items()
    }
    return ranked.withColumn(
        "value_class",
        first_matching_label({"none": sales <= 0, **class_conditions}, "C"),
    )


def principal_shop_overlap(
    spark: SparkSession, source: SourceLike, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """For each pair of principals, count the master shops that buy from both.

    Shops are pre-aggregated by the set of principals they buy from. There are few principals, and
    pairs are generated once per distinct set rather than per shop or order.
    """
    source = open_source(spark, source)
    centers = build_center_rows(source, rules).select("dist_center_id", "principal_id")
    shop_principals = (
        attach(source["shop_orders"], centers, "dist_center_id")
        .select("shop_id", "principal_id")
        .distinct()
        .groupBy("shop_id")
        .agg(F.sort_array(F.collect_list("principal_id")).alias("principals"))
    )
    principal_set_counts = (
        having(shop_principals, source["shops"], "id", by="shop_id")
        .groupBy("principals")
        .count()
    )
    pair_counts = (
        principal_set_counts.withColumn("principal_a", F.explode("principals"))
        .withColumn("principal_b", F.explode("principals"))
        .filter(F.col("principal_a") <= F.col("principal_b"))
        .groupBy("principal_a", "principal_b")
        .agg(F.sum("count").alias("shared_shops"))
    )
    # A principal's self-pair includes all of its shops, so the maximum is its total shop count.
    shop_counts = {
        f"shops_{side}": F.max("shared_shops").over(
            Window.partitionBy(f"principal_{side}")
        )
        for side in "ab"
    }
    union_size = F.col("shops_a") + F.col("shops_b") - F.col("shared_shops")
    return (
        pair_counts.withColumns(shop_counts)
        .filter(F.col("principal_a") < F.col("principal_b"))
        .select("principal_a", "principal_b", "shops_a", "shops_b", "shared_shops")
        .withColumn("overlap", share("shared_shops", union_size))
    )
