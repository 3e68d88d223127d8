"""Read-only transformations that build the rows of each dimension table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.columns import yes_no_flag
from starload.functions.dates import date_key
from starload.functions.text import full_name
from starload.operators.joins import attach, lookup
from starload.plans.entities import get_officers, with_signed_up_flag
from starload.plans.rules import Rules
from starload.plans.star import DIM_DISTRIBUTOR_SHOP, DIM_SHOP, DIM_USER, Warehouse
from starload.sources.operational import Source


def build_center_rows(source: Source, rules: Rules) -> DataFrame:
    """Return the centres of non-excluded distributors, with distributor and principal attributes."""
    valid_distributors = source["distributors"].filter(rules.is_real_distributor())
    distributors = valid_distributors.select("id", "distributor_name", "city")
    principals = source["brand_principals"].select("id", "principal_name")
    centers = attach(source["dist_centers"], distributors, "id", by="distributor_id")
    centers = attach(centers, principals, "id", by="principal_id")
    return centers.withColumnRenamed("id", "dist_center_id")


def build_officer_rows(source: Source, rules: Rules) -> DataFrame:
    """Return sales officers with the dimension's column names and a signup date key."""
    column_mapping = {
        "id": "user_id",
        "created_date": "signup_date",
        "last_login": "last_login_date",
    }
    officers = get_officers(source, rules).withColumnsRenamed(column_mapping)
    return officers.withColumn("signup_date_key", date_key("signup_date"))


def build_agent_rows(source: Source) -> DataFrame:
    """Return all users assigned to a centre, including centres excluded from the centre dimension."""
    centers = source["dist_centers"].select("id", "dist_center_name")
    agents = attach(source["app_users"], centers, "id", by="dist_center_id")
    return agents.withColumnRenamed("id", "agent_id")


def build_shop_rows(source: Source) -> DataFrame:
    """Return all shops with the dimension's column names. The source has no sector, so it is set to 0."""
    shops = source["shops"].withColumnsRenamed(
        {"id": "shop_id", "created_date": "induction_date"}
    )
    return shops.withColumn("sector_number", F.lit(0))


def with_officer_name(shops: DataFrame, source: Source) -> DataFrame:
    """Add ``rso_name``, looked up from all current user accounts regardless of role."""
    user_names = source["app_users"].select("id", full_name().alias("rso_name"))
    return lookup(shops, user_names, "id", by="rso_id")


def with_shop_attributes(shops: DataFrame, source: Source, rules: Rules) -> DataFrame:
    """Add ``rso_name`` and ``sign_up``, which depend on the source's full user and shop tables."""
    flagged_shops = with_signed_up_flag(shops, source, rules).withColumn(
        "sign_up", yes_no_flag("signed_up")
    )
    return with_officer_name(flagged_shops, source)


def build_distributor_shop_rows(source: Source) -> DataFrame:
    """Return all distributor shops, which are the centres' customer records."""
    return source["distributor_shops"].withColumnRenamed("id", "distributor_shop_id")


def resolve_records(records: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Look up the centre key, shop key and officer name in the loaded dimensions; null if unmatched."""
    officer_names = warehouse.read(DIM_USER).select(
        "user_id", full_name().alias("rso_name")
    )
    records_with_keys = warehouse.with_keys(records, *DIM_DISTRIBUTOR_SHOP.points_to)
    return lookup(records_with_keys, officer_names, "user_id", by="induction_rso_id")


def get_current_shop_keys(source: Source, warehouse: Warehouse) -> DataFrame:
    """Return the expected ``shop_key`` for each distributor shop whose linked shop is loaded."""
    linked_shops = attach(
        build_distributor_shop_rows(source), warehouse.keys(DIM_SHOP), "shop_id"
    )
    return linked_shops.select("distributor_shop_id", "shop_key")
