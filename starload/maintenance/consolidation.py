"""Deduplicate shop registrations in the warehouse's star schema."""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.money import as_total, zero_if_null
from starload.operators.append import append_new
from starload.operators.joins import attach, lookup
from starload.operators.merge import merge
from starload.plans.loads import Run
from starload.plans.refresh import refresh
from starload.plans.replay import DEFAULT_REPLAY, ReplayConfig, make_parallel_step
from starload.plans.star import (
    DIM_DISTRIBUTOR_SHOP,
    DIM_SHOP,
    FACT_SHOP_ORDERS,
    StarTable,
    Warehouse,
    open_warehouse,
)
from starload.sources.operational import SourceLike, open_source
from starload.sources.scratch import materialize
from starload.sources.target import CHANGED

log = logging.getLogger(__name__)

# If null on the surviving shop, these are filled from the first duplicate with a non-null value.
INHERITED_COLUMNS = ["shop_name", "national_id", "shop_category"]


def consolidate_shops(run: Run) -> int:
    """Merge shops with the same code into the one loaded first and return the number deleted.

    Distributor shops and orders are remapped to the survivor. Later loads do not reinsert a retired
    shop, and resolve references to it to the survivor's key. Shops without a code are never merged.

    Retirements are recorded first and duplicates are deleted last, so referential integrity holds
    if the job fails at any point, and a rerun completes the merge.
    """
    retired_shops = run.warehouse.retired_shops()
    dim_shop = run.warehouse.open(DIM_SHOP)
    dedup_key = F.when(F.rtrim("shop_code") != "", run.rules.key("shop_code"))
    duplicates = materialize(_find_duplicate_shops(dim_shop.read(), dedup_key))
    should_retire = F.col("shop_key") != F.col("survivor_key")
    to_retire = duplicates.filter(should_retire)
    retirements = to_retire.selectExpr(
        "shop_id", "survivor_id", "survivor_key AS shop_key"
    )
    append_new(retired_shops, retirements, "shop_id")

    def remap_to_survivors(df: DataFrame) -> DataFrame:
        key_mapping = to_retire.selectExpr(
            "shop_key", "struct(survivor_key AS shop_key, survivor_id) heir"
        )
        foreign_keys = [
            name for name in ("shop_key", "survivor_id") if name in df.columns
        ]
        remapped = {name: F.coalesce(f"heir.{name}", name) for name in foreign_keys}
        return lookup(df, key_mapping, "shop_key").withColumns(
            {**remapped, CHANGED: F.isnotnull("heir")}
        )

    def remap_table(table: StarTable, run: Run) -> int:
        updated_count = run.warehouse.open(table).update(
            remap_to_survivors, ["shop_key"]
        )
        log.info(
            "run %d: moved %d rows of %s to surviving shops",
            run.number,
            updated_count,
            table.name,
        )
        return updated_count

    # A previous survivor can itself be retired if code matching has become less strict.
    if retired_shops.exists:
        retired_shops.update(remap_to_survivors, ["shop_key", "survivor_id"])
    make_parallel_step(
        partial(remap_table, DIM_DISTRIBUTOR_SHOP),
        partial(remap_table, FACT_SHOP_ORDERS),
    )(run)
    return merge(
        dim_shop,
        duplicates,
        ["shop_id"],
        update=INHERITED_COLUMNS,
        delete_where=should_retire,
    ).deleted


def consolidated_shops(warehouse: Warehouse) -> DataFrame:
    """Return each shop with its registration, distributor shop and order counts and net sales."""
    aggregates = [
        warehouse.retired_shops()
        .read()
        .groupBy("shop_key")
        .agg(F.count("*").alias("retired")),
        warehouse.read(DIM_DISTRIBUTOR_SHOP)
        .groupBy("shop_key")
        .agg(F.count("*").alias("records")),
        warehouse.read(FACT_SHOP_ORDERS)
        .groupBy("shop_key")
        .agg(F.count("*").alias("orders"), F.sum("net_sales").alias("sales")),
    ]
    shops = warehouse.read(DIM_SHOP)
    for aggregate in aggregates:
        shops = lookup(shops, aggregate, "shop_key")
    return shops.select(
        "shop_id",
        *INHERITED_COLUMNS,
        (zero_if_null("retired") + 1).alias("registrations"),
        zero_if_null("records").alias("distributor_shop_count"),
        zero_if_null("orders").alias("order_count"),
        as_total("sales").alias("net_sales"),
    )


def replay_consolidation(
    spark: SparkSession, source: SourceLike, replay: ReplayConfig = DEFAULT_REPLAY
) -> DataFrame:
    """Refresh the warehouse and deduplicate shops at each cutoff, then summarize the survivors."""
    source = open_source(spark, source)
    warehouse = open_warehouse(spark, replay.warehouse)
    for run_number, cutoff in enumerate(replay.cutoffs, start=1):
        refresh(source.as_of(cutoff), warehouse, replay.rules, run_number)
        consolidate_shops(Run(source, warehouse, run_number, replay.rules))
    return consolidated_shops(warehouse)


def _find_duplicate_shops(shops: DataFrame, dedup_key: Column) -> DataFrame:
    """Return shops that share a ``dedup_key``, with their group's survivor and inherited values.

    Surrogate keys are assigned by run and then by id, so the shop loaded first has the lowest key.
    """
    first_non_null_values = [
        F.min_by(name, F.when(F.isnotnull(name), F.col("shop_key"))).alias(name)
        for name in INHERITED_COLUMNS
    ]
    groups = shops.groupBy(dedup_key.alias("code")).agg(
        F.count("*").alias("size"),
        F.min("shop_key").alias("survivor_key"),
        F.min_by("shop_id", "shop_key").alias("survivor_id"),
        *first_non_null_values,
    )
    shop_codes = shops.select("shop_id", "shop_key", dedup_key.alias("code"))
    return attach(shop_codes, groups.filter("size > 1"), "code", skewed=True)
