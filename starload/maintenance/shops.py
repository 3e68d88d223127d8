"""Refresh the derived shop attributes that regular loads set only on insert."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.merge import MergeCounts, describe_merge, merge
from starload.plans.dimensions import with_shop_attributes
from starload.plans.loads import Run
from starload.plans.replay import FIRST_LOAD_CUTOFF, ReplayConfig
from starload.plans.star import DIM_SHOP, LOAD_RUN
from starload.sources.operational import SourceLike, open_source

DERIVED_ATTRIBUTES = ["sign_up", "rso_name"]
SINGLE_RUN_REPLAY = ReplayConfig(cutoffs=(FIRST_LOAD_CUTOFF,))


def upsert_shops(run: Run) -> MergeCounts:
    """Upsert shops, updating the signup flag and officer name while preserving surrogate keys."""
    shops = with_shop_attributes(run.offered(DIM_SHOP), run.source, run.rules)
    return merge(
        run.warehouse.open(DIM_SHOP),
        shops.withColumn(LOAD_RUN, F.lit(run.number)),
        ["shop_id"],
        update=DERIVED_ATTRIBUTES,
        surrogate_key=DIM_SHOP.surrogate_key,
        marks={LOAD_RUN: run.number},
    )


def replay_shop_upsert(
    spark: SparkSession, source: SourceLike, replay: ReplayConfig = SINGLE_RUN_REPLAY
) -> DataFrame:
    """Replay shop loads, upsert from the full source, and return old and new attributes per shop."""
    source = open_source(spark, source)
    warehouse = replay.perform(spark, source, Run.load_shops)
    before = warehouse.read(DIM_SHOP)
    upsert_shops(Run(source, warehouse, len(replay.cutoffs) + 1, replay.rules))
    return describe_merge(
        before, warehouse.read(DIM_SHOP), "shop_id", DERIVED_ATTRIBUTES
    ).select(
        "shop_id",
        *DERIVED_ATTRIBUTES,
        *[F.col("old")[name].alias(f"old_{name}") for name in DERIVED_ATTRIBUTES],
        "merge_action",
    )
