"""Rebuild warehouse tables by replaying historical load runs.

Loads are insert-only, so a table's contents depend on when they ran: an order loaded before its
shop arrived keeps a null shop key permanently. Every source row has an arrival timestamp, so runs
can be replayed to rebuild a lost table or to evaluate how a load schedule affects the data.
"""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.append import append_new
from starload.plans import star
from starload.plans.entities import with_current_links, with_current_statuses
from starload.plans.loads import Run
from starload.plans.refresh import refresh, report_frame
from starload.plans.rules import DEFAULT_RULES, Rules
from starload.plans.star import LOAD_RUN, Warehouse, WarehouseLike, open_warehouse
from starload.sources.frames import BIGINT, INT, schema_of
from starload.sources.operational import Source, SourceLike, open_source
from starload.sources.table import open_output_table

# Default cutoff date for the initial warehouse load.
FIRST_LOAD_CUTOFF = date(2025, 7, 1)

Step = Callable[[Run], int]


def make_parallel_step(*steps: Step) -> Step:
    """Return a step that runs ``steps`` concurrently. They must not read each other's tables."""

    def run_in_parallel(run: Run) -> int:
        steps_in_job_group = [
            inheritable_thread_target(run.source.spark)(step) for step in steps
        ]
        with ThreadPoolExecutor(len(steps)) as pool:
            futures = [pool.submit(step, run) for step in steps_in_job_group]
        return sum(future.result() for future in futures)

    return run_in_parallel


DISTRIBUTOR_SHOP_STEPS = (
    make_parallel_step(Run.load_centers, Run.load_officers, Run.load_shops),
    Run.load_distributor_shops,
)
ORDER_STEPS = (*DISTRIBUTOR_SHOP_STEPS, Run.load_orders)
PAYMENT_STEPS = (
    *DISTRIBUTOR_SHOP_STEPS,
    make_parallel_step(Run.load_orders, Run.load_agents),
    Run.load_payments,
)


@dataclass(frozen=True)
class ReplayConfig:
    """The runs to replay and their target warehouse.

    Attributes:
        cutoffs: one per run, which reads the rows that arrived before it. None means now.
        warehouse: an empty warehouse to load into; defaults to a temporary one.
    """

    cutoffs: Sequence[date | None] = (FIRST_LOAD_CUTOFF, None)
    warehouse: WarehouseLike = None
    rules: Rules = DEFAULT_RULES

    def states(self, source: Source) -> list[Source]:
        """Return a source snapshot per cutoff, then one with the latest links and payment statuses."""
        return [
            *map(source.as_of, self.cutoffs),
            with_current_statuses(with_current_links(source)),
        ]

    def perform(
        self, spark: SparkSession, source: SourceLike, *steps: Step
    ) -> Warehouse:
        source = open_source(spark, source)
        warehouse = open_warehouse(spark, self.warehouse)
        for run_number, cutoff in enumerate(self.cutoffs, start=1):
            run = Run(source.as_of(cutoff), warehouse, run_number, self.rules)
            for step in steps:
                step(run)
        return warehouse


DEFAULT_REPLAY = ReplayConfig()


def centers(
    spark: SparkSession, source: SourceLike, replay: ReplayConfig = DEFAULT_REPLAY
) -> DataFrame:
    """Rebuild the centre dimension for non-excluded distributors, with distributor and principal."""
    return replay.perform(spark, source, Run.load_centers).read(star.DIM_DIST_CENTER)


def officers(
    spark: SparkSession, source: SourceLike, replay: ReplayConfig = DEFAULT_REPLAY
) -> DataFrame:
    """Rebuild the sales officer dimension. A user loads in the first run that sees the role grant."""
    return replay.perform(spark, source, Run.load_officers).read(star.DIM_USER)


def agents(
    spark: SparkSession, source: SourceLike, replay: ReplayConfig = DEFAULT_REPLAY
) -> DataFrame:
    """Rebuild the delivery agent dimension. A user loads in the first run that sees their centre."""
    return replay.perform(spark, source, Run.load_agents).read(star.DIM_DELIVERY_AGENT)


def shops(
    spark: SparkSession, source: SourceLike, replay: ReplayConfig = DEFAULT_REPLAY
) -> DataFrame:
    """Rebuild the shop dimension, with officer names and signed-up flags as of each shop's load."""
    return replay.perform(spark, source, Run.load_shops).read(star.DIM_SHOP)


def distributor_shops(
    spark: SparkSession, source: SourceLike, replay: ReplayConfig = DEFAULT_REPLAY
) -> DataFrame:
    """Rebuild the distributor shop dimension without key repair, resolving keys to business ids."""
    warehouse = replay.perform(spark, source, *DISTRIBUTOR_SHOP_STEPS)
    return warehouse.read_resolved(star.DIM_DISTRIBUTOR_SHOP)


def orders(
    spark: SparkSession, source: SourceLike, replay: ReplayConfig = DEFAULT_REPLAY
) -> DataFrame:
    """Rebuild the order fact, resolving its three dimension keys to business ids."""
    return replay.perform(spark, source, *ORDER_STEPS).read_resolved(
        star.FACT_SHOP_ORDERS
    )


def payments(
    spark: SparkSession, source: SourceLike, replay: ReplayConfig = DEFAULT_REPLAY
) -> DataFrame:
    """Rebuild the payment fact. A paid payment loads in the first run that has its order and agent."""
    return replay.perform(spark, source, *PAYMENT_STEPS).read_resolved(
        star.FACT_SHOP_TRANSACTIONS
    )


def shop_key_repair(
    spark: SparkSession, source: SourceLike, replay: ReplayConfig = DEFAULT_REPLAY
) -> DataFrame:
    """Return each distributor shop's master shop before and after repairing keys from link changes."""
    source = open_source(spark, source)
    warehouse = replay.perform(spark, source, *DISTRIBUTOR_SHOP_STEPS)
    loaded_df = warehouse.read_resolved(star.DIM_DISTRIBUTOR_SHOP)
    before_df = loaded_df.select(
        "distributor_shop_id", F.col("shop_id").alias("old_shop_id")
    )
    updated_source = with_current_links(source)
    Run(
        updated_source, warehouse, len(replay.cutoffs) + 1, replay.rules
    ).repair_shop_keys()
    after_df = warehouse.read_resolved(star.DIM_DISTRIBUTOR_SHOP)
    return after_df.join(before_df, "distributor_shop_id").select(
        "distributor_shop_key",
        "distributor_shop_id",
        "shop_code",
        "shop_name",
        "rso_name",
        "dist_center_id",
        "shop_key",
        "old_shop_id",
        "shop_id",
        (~F.equal_null("old_shop_id", "shop_id")).alias("repaired"),
    )


def refreshes(
    spark: SparkSession, source: SourceLike, replay: ReplayConfig = DEFAULT_REPLAY
) -> DataFrame:
    """Run one refresh per cutoff, then two with the change feeds applied, and return their reports.

    The first of those two repairs changed links and loads newly confirmed payments. The second
    shows that a further refresh is a no-op.
    """
    snapshots = replay.states(open_source(spark, source))
    warehouse = open_warehouse(spark, replay.warehouse)
    reports = []
    for run_number, snapshot in enumerate([*snapshots, snapshots[-1]], start=1):
        report = report_frame(
            spark, refresh(snapshot, warehouse, replay.rules, run_number)
        )
        reports.append(report.select(F.lit(run_number).alias(LOAD_RUN), "*"))
    return reduce(DataFrame.unionByName, reports)


def order_keys(
    spark: SparkSession,
    source: SourceLike,
    cutoffs: Sequence[date | None] = (date(2025, 1, 1), FIRST_LOAD_CUTOFF, None),
    output: str | None = None,
) -> DataFrame:
    """Return the order surrogate keys that runs at ``cutoffs`` assign, without loading the star schema.

    Key assignment is deterministic, so a key exported to another system can be traced back to its
    order.
    """
    source = open_source(spark, source)
    schema = schema_of(shop_order_id=BIGINT, load_run=INT, shop_order_key=BIGINT)
    table = open_output_table(spark, output, schema)
    for run_number, cutoff in enumerate(cutoffs, start=1):
        orders_snapshot = source.as_of(cutoff)["shop_orders"]
        batch = orders_snapshot.select(
            F.col("id").alias("shop_order_id"), F.lit(run_number).alias(LOAD_RUN)
        )
        append_new(table, batch, "shop_order_id", surrogate_key="shop_order_key")
    return table.read()
