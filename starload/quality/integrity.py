"""Checks for uniqueness and foreign key constraints, which Parquet does not enforce."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.money import zero_if_null
from starload.operators.joins import flag_matches
from starload.plans.replay import PAYMENT_STEPS, ReplayConfig
from starload.plans.star import FACT_SHOP_TRANSACTIONS, STAR_TABLES, Warehouse
from starload.sources.operational import SourceLike

# Composite unique keys for tables whose grain is finer than their business ID.
GRAINS = {FACT_SHOP_TRANSACTIONS: ("shop_transaction_id", "delivery_agent_name")}


def check_integrity(warehouse: Warehouse) -> DataFrame:
    """Return the number of rows checked and violations found for each table and constraint."""
    results = []
    for table in STAR_TABLES:
        df = warehouse.read(table)
        checks = {
            "unique rows": _count_duplicates(
                df, *GRAINS.get(table, [table.business_id])
            )
        }
        if table.surrogate_key:
            checks[f"unique {table.surrogate_key}"] = _count_duplicates(
                df, table.surrogate_key
            )
        for parent in table.points_to:
            key = parent.surrogate_key
            checks[f"known {key}"] = _count_orphan_keys(df, warehouse.read(parent), key)
        results += [
            counts.select(
                F.lit(table.name).alias("table_name"), F.lit(rule).alias("rule"), "*"
            )
            for rule, counts in checks.items()
        ]
    return reduce(DataFrame.unionByName, results)


def trial_load_integrity(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Dry-run a load into a scratch warehouse and check its integrity before a real load."""
    return check_integrity(
        ReplayConfig(cutoffs=(None,)).perform(spark, source, *PAYMENT_STEPS)
    )


def _count_duplicates(df: DataFrame, *key_columns: str) -> DataFrame:
    counts = df.groupBy(*key_columns).count()
    row_count = zero_if_null(F.sum("count"))
    return counts.agg(
        row_count.alias("rows_checked"), (row_count - F.count("*")).alias("violations")
    )


def _count_orphan_keys(
    child_df: DataFrame, parent_df: DataFrame, key: str
) -> DataFrame:
    non_null_df = child_df.filter(F.isnotnull(key))
    return flag_matches(
        non_null_df, parent_df.select(key).distinct(), key, name="found", skewed=True
    ).agg(
        F.count("*").alias("rows_checked"),
        F.count_if(~F.col("found")).alias("violations"),
    )
