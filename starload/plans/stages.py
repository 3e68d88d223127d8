"""Intermediate load stages, exposed individually for debugging.

Use these to inspect the output of each filter, join and derived column when a warehouse row is
missing or incorrect. They call the same transformations as the loads.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.text import full_name
from starload.operators.append import append_new, unstored_rows
from starload.operators.joins import attach
from starload.operators.update import missing_or_different
from starload.plans import dimensions, entities, facts
from starload.plans.loads import Run
from starload.plans.replay import FIRST_LOAD_CUTOFF, ReplayConfig
from starload.plans.rules import DEFAULT_RULES, Rules
from starload.plans.star import DIM_SHOP, FACT_SHOP_ORDERS
from starload.sources.frames import BIGINT, BOOLEAN, TEXT, schema_of, create_small_df
from starload.sources.operational import SourceLike, open_source
from starload.sources.schemas import OPERATIONAL_TABLES
from starload.sources.table import open_output_table


def records_of_real_distributors(
    spark: SparkSession, source: SourceLike, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return distributor shops whose distributor name passes all exclusion filters."""
    source = open_source(spark, source)
    centers = source["dist_centers"].select("id", "distributor_id")
    distributors = source["distributors"].select("id", "distributor_name")
    shops = attach(source["distributor_shops"], centers, "id", by="dist_center_id")
    shops = attach(shops, distributors, "id", by="distributor_id")
    return shops.filter(rules.is_real_distributor()).select(
        "id", "shop_name", "distributor_name"
    )


def users_with_center(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return users joined to their distribution center. Only these users can collect payments."""
    agents = dimensions.build_agent_rows(open_source(spark, source))
    return agents.select("agent_id", "dist_center_id", "dist_center_name")


def officer_grants(
    spark: SparkSession, source: SourceLike, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return all sales officer role grants, including duplicates and grants to unknown users."""
    return entities.officer_grants(open_source(spark, source), rules)


def officer_accounts(
    spark: SparkSession, source: SourceLike, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the distinct users that have the sales officer role."""
    return entities.get_officers(open_source(spark, source), rules).select(
        "id", "user_name"
    )


def signup_date_keys(
    spark: SparkSession, source: SourceLike, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each officer's signup timestamp and the date key derived from it."""
    officers = dimensions.build_officer_rows(open_source(spark, source), rules)
    return officers.select("user_id", "signup_date", "signup_date_key")


def user_names(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each user's full name as an officer or agent, or null if either part is missing."""
    return open_source(spark, source)["app_users"].select(
        "id", full_name().alias("full_name")
    )


def shop_officers(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return every shop with its officer's name, if that user exists."""
    source = open_source(spark, source)
    return dimensions.with_officer_name(source["shops"], source).select(
        "id", "rso_id", "rso_name"
    )


def signed_up_codes(
    spark: SparkSession, source: SourceLike, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the distinct shop codes, as join keys, of shops whose owner has an account."""
    return entities.get_signed_up_shop_codes(open_source(spark, source), rules)


def shop_code_matches(
    spark: SparkSession, source: SourceLike, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Flag whether each shop's code matches that of a shop whose owner has an account."""
    source = open_source(spark, source)
    shops = entities.with_signed_up_flag(source["shops"], source, rules)
    return shops.select("id", "shop_code", "signed_up")


def sign_up_flags(
    spark: SparkSession, source: SourceLike, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the ``sign_up`` value ('Yes' or 'No') a load would currently write for each shop."""
    source = open_source(spark, source)
    shops = dimensions.with_shop_attributes(
        dimensions.build_shop_rows(source), source, rules
    )
    return shops.select("shop_id", "sign_up")


def unlinked_records(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return distributor shops with no master shop ID, which load with a null shop key."""
    distributor_shops = open_source(spark, source)["distributor_shops"]
    return distributor_shops.filter(F.isnull("shop_id")).select(
        "id", "dist_center_id", "shop_name"
    )


def moved_links(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return distributor shops whose latest update sets or changes their master shop ID."""
    source = open_source(spark, source)
    extracted = source["distributor_shops"].withColumn("old_shop_id", F.col("shop_id"))
    current = entities.with_current_links(source)["distributor_shops"].select(
        "id", "shop_id"
    )
    links = extracted.select("id", "old_shop_id").join(current.dropna(), "id")
    return links.filter(missing_or_different(F.col("old_shop_id"), F.col("shop_id")))


def order_measures(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the source columns copied to the order fact table, using the target column names."""
    orders = facts.build_order_rows(open_source(spark, source)["shop_orders"])
    return orders.select(
        *[name for name in FACT_SHOP_ORDERS.columns if name in orders.columns]
    )


def order_shop_keys(
    spark: SparkSession, source: SourceLike, loaded_at: date = FIRST_LOAD_CUTOFF
) -> DataFrame:
    """Look up each order's shop key, if any, in a shop dimension loaded at ``loaded_at``."""
    source = open_source(spark, source)
    warehouse = ReplayConfig([loaded_at]).perform(spark, source, Run.load_shops)
    return warehouse.with_keys(source["shop_orders"].select("id", "shop_id"), DIM_SHOP)


def unloaded_orders(
    spark: SparkSession, source: SourceLike, loaded_at: date = FIRST_LOAD_CUTOFF
) -> DataFrame:
    """Return the orders the next run would append to a fact table loaded at ``loaded_at``."""
    source = open_source(spark, source)
    fact = (
        ReplayConfig([loaded_at])
        .perform(spark, source, Run.load_orders)
        .open(FACT_SHOP_ORDERS)
    )
    new_orders = unstored_rows(
        fact, facts.build_order_rows(source["shop_orders"]), "shop_order_id"
    )
    return new_orders.selectExpr("shop_order_id AS id", "order_date", "synced_at")


def distinct_payments(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return all payment attempts, deduplicating redelivered rows."""
    payments = open_source(spark, source)["shop_order_transactions"]
    return entities.deduplicate_payments(payments, *payments.columns[1:])


def paid_attempts(
    spark: SparkSession, source: SourceLike, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return payment rows with any accepted spelling of the paid status."""
    payments = open_source(spark, source)["shop_order_transactions"]
    return payments.filter(rules.is_paid()).select("id", "order_status", "amount")


def complete_payments(
    spark: SparkSession, source: SourceLike, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return payment rows eligible for loading: paid, with both an order ID and a QR code."""
    payments = open_source(spark, source)["shop_order_transactions"]
    return payments.filter(facts.is_loadable_payment(rules)).select(
        "id", "shop_order_id", "delivery_qr_code"
    )


def payment_defaults(
    spark: SparkSession, source: SourceLike, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each paid payment's source status with the constant columns the fact load adds."""
    paid = entities.get_paid_payments(open_source(spark, source), rules, "order_status")
    return facts.build_payment_rows(paid)


def payment_collectors(
    spark: SparkSession, source: SourceLike, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Join each paid payment to the distinct names of the agents assigned its QR code."""
    source = open_source(spark, source)
    paid = entities.get_paid_payments(source, rules, "delivery_qr_code")
    return facts.join_agent_names(paid, entities.get_agents(source), rules)


def payment_order_keys(
    spark: SparkSession,
    source: SourceLike,
    loaded_at: date = FIRST_LOAD_CUTOFF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Inner join paid payments to the keys of an order fact table loaded at ``loaded_at``."""
    source = open_source(spark, source)
    warehouse = ReplayConfig([loaded_at]).perform(spark, source, Run.load_orders)
    paid = entities.get_paid_payments(source, rules, "shop_order_id")
    return attach(paid, warehouse.keys(FACT_SHOP_ORDERS), "shop_order_id")


def rows_arrived_since(
    spark: SparkSession, source: SourceLike, loaded_at: date = FIRST_LOAD_CUTOFF
) -> DataFrame:
    """Count the new rows in each operational table since a snapshot taken at ``loaded_at``.

    Snapshots store only IDs, or row hashes for tables without an ID column.
    """
    source, counts = open_source(spark, source), []
    for name in OPERATIONAL_TABLES:
        snapshot = open_output_table(spark, None)
        id_expr = "id" if "id" in source[name].columns else "xxhash64(*) AS id"
        append_new(snapshot, source.as_of(loaded_at)[name].selectExpr(id_expr), "id")
        new_row_count = append_new(snapshot, source[name].selectExpr(id_expr), "id")
        counts.append((name, new_row_count, new_row_count == 0))
    return create_small_df(
        spark, counts, schema_of(table_name=TEXT, new_rows=BIGINT, is_empty=BOOLEAN)
    )


STAGES = (
    records_of_real_distributors,
    users_with_center,
    officer_grants,
    officer_accounts,
    signup_date_keys,
    user_names,
    shop_officers,
    signed_up_codes,
    shop_code_matches,
    sign_up_flags,
    unlinked_records,
    moved_links,
    order_measures,
    order_shop_keys,
    unloaded_orders,
    distinct_payments,
    paid_attempts,
    complete_payments,
    payment_defaults,
    payment_collectors,
    payment_order_keys,
    rows_arrived_since,
)
