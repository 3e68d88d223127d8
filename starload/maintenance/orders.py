"""Apply late-arriving rows and changes to orders that are already loaded."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.columns import any_of
from starload.functions.text import full_name
from starload.operators.joins import lacking
from starload.operators.merge import MergeCounts, describe_merge, merge, replace_rows
from starload.operators.update import update_from
from starload.plans.entities import EDITABLE_ORDER_COLUMNS, apply_order_changes
from starload.plans.facts import build_order_rows, resolve_orders
from starload.plans.loads import Run
from starload.plans.replay import (
    FIRST_LOAD_CUTOFF,
    ORDER_STEPS,
    DEFAULT_REPLAY,
    ReplayConfig,
)
from starload.plans.star import FACT_SHOP_ORDERS, FACT_SHOP_TRANSACTIONS, LOAD_RUN
from starload.sources.operational import Source, SourceLike, open_source
from starload.sources.table import open_output_table

log = logging.getLogger(__name__)

DIMENSION_KEYS = [dimension.surrogate_key for dimension in FACT_SHOP_ORDERS.points_to]


def backfill_keys(run: Run) -> int:
    """Backfill null dimension keys in the order fact from late-arriving dimension rows.

    Returns the number of orders updated. Non-null keys are never overwritten.
    """
    fact = run.warehouse.open(FACT_SHOP_ORDERS)
    null_flags = F.struct(*[F.isnull(key).alias(key) for key in DIMENSION_KEYS])
    incomplete = fact.read().filter(any_of(map(F.isnull, DIMENSION_KEYS)))
    incomplete = incomplete.select("shop_order_id", null_flags.alias("gap"))
    orders = build_order_rows(run.source["shop_orders"]).join(
        incomplete, "shop_order_id"
    )
    resolved_keys = resolve_orders(orders, run.warehouse).select(
        "shop_order_id",
        *[F.when(F.col("gap")[key], F.col(key)).alias(key) for key in DIMENSION_KEYS],
    )
    updated_count = update_from(fact, resolved_keys, "shop_order_id", DIMENSION_KEYS)
    log.info("run %d: filled keys of %d orders", run.number, updated_count)
    return updated_count


def agent_names(source: Source) -> DataFrame:
    """Return a lookup table from ``delivery_agent_id`` to ``delivery_agent_name``."""
    agent_id = F.col("id").alias("delivery_agent_id")
    return source["app_users"].select(
        agent_id, full_name().alias("delivery_agent_name")
    )


def update_agent_names(run: Run) -> int:
    """Replace manually entered agent names in the order fact with the agents' account names."""
    fact = run.warehouse.open(FACT_SHOP_ORDERS)
    names = agent_names(run.source)
    columns = ["delivery_agent_name"]
    updated_count = update_from(
        fact, names, "delivery_agent_id", columns, run.rules.text_mode
    )
    log.info("run %d: updated the agent name of %d orders", run.number, updated_count)
    return updated_count


def merge_edits(run: Run) -> MergeCounts:
    """Merge inserts, updates and deletes into the order fact.

    Orphaned payments are then deleted from the payment fact and deferred like any other payment
    without an order. Later refreshes must use a source with the order changes applied, or deleted
    orders will be reloaded.
    """

    def prepare_inserts(new_orders: DataFrame) -> DataFrame:
        return resolve_orders(new_orders, run.warehouse).withColumn(
            LOAD_RUN, F.lit(run.number)
        )

    counts = merge(
        run.warehouse.open(FACT_SHOP_ORDERS),
        build_order_rows(apply_order_changes(run.source)),
        ["shop_order_id"],
        update=EDITABLE_ORDER_COLUMNS,
        delete_where=F.col("is_deleted"),
        complete=prepare_inserts,
        surrogate_key=FACT_SHOP_ORDERS.surrogate_key,
        marks={LOAD_RUN: run.number},
    )
    payments = run.warehouse.open(FACT_SHOP_TRANSACTIONS)
    order_keys = run.warehouse.keys(FACT_SHOP_ORDERS)
    orphans = lacking(payments.read_tagged(), order_keys, "shop_order_key")
    replace_rows(
        payments,
        ["shop_transaction_id"],
        orphans,
        replacements=payments.read().limit(0),
    )
    return counts


def replay_key_backfill(
    spark: SparkSession, source: SourceLike, replay: ReplayConfig = DEFAULT_REPLAY
) -> DataFrame:
    """Replay order loads and backfill; return each order's dimension ids and filled key count."""
    source = open_source(spark, source)
    warehouse = replay.perform(spark, source, *ORDER_STEPS)
    key_count = F.size(F.array_compact(F.array(*DIMENSION_KEYS)))
    before = warehouse.read(FACT_SHOP_ORDERS).select(
        "shop_order_id", key_count.alias("loaded")
    )
    backfill_keys(Run(source, warehouse, len(replay.cutoffs) + 1, replay.rules))
    return (
        warehouse.read_resolved(FACT_SHOP_ORDERS)
        .join(before, "shop_order_id")
        .select(
            "shop_order_id",
            "distributor_shop_id",
            "dist_center_id",
            "shop_id",
            "net_sales",
            (key_count - F.col("loaded")).alias("keys_filled"),
        )
    )


def replay_order_merge(
    spark: SparkSession,
    source: SourceLike,
    loaded_at: date = FIRST_LOAD_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Load orders as of ``loaded_at``, merge all later orders and changes, and return the diff.

    Only the id, date and editable columns are stored, so no dimension has to be loaded.
    """
    source = open_source(spark, source)
    columns = [
        F.col("id").alias("shop_order_id"),
        "order_date",
        *EDITABLE_ORDER_COLUMNS,
    ]
    table = open_output_table(spark, output)
    table.replace(source.as_of(loaded_at)["shop_orders"].select(*columns))
    before = table.read()
    changes = apply_order_changes(source).select(*columns, "is_deleted")
    merge(
        table,
        changes,
        ["shop_order_id"],
        update=EDITABLE_ORDER_COLUMNS,
        delete_where=F.col("is_deleted"),
    )
    return describe_merge(
        before, table.read(), "shop_order_id", EDITABLE_ORDER_COLUMNS
    ).drop("old")
