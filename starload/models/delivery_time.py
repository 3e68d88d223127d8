"""Predict order delivery times."""

import json
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.dates import HOUR, timestamp_literal, seconds_between
from starload.functions.money import zero_if_null
from starload.operators.joins import lookup
from starload.sources.folder import Folder
from starload.sources.operational import SourceLike, open_source
from starload.sources.scratch import new_scratch_path, store

# Categorical factors known at order time, mapped to the SQL expressions for their levels.
FACTORS = {
    "center": "dist_center_id",
    "weekday": "weekday(order_date)",
    "hour": "hour(order_date)",
    "size": "floor(log2(original_net_sales))",
}
# (factors, prior order count) per stage. Each stage fits the residuals of the previous stages.
# Effects are shrunk toward zero, by half when a level's order count equals the prior count.
STAGES = ((("center",), 2), (("weekday", "hour", "size"), 20))

TYPICAL_HOURS_FILE = "typical_hours.json"


@dataclass(frozen=True)
class DeliveryTimeModel:
    """An additive model of baseline hours plus one effect per factor, fitted with medians.

    Medians minimize absolute error, which is what planners care about, and are robust to outliers
    such as deliveries recorded years late. Unseen or null levels have no effect.
    """

    typical_hours: float
    effects: DataFrame

    @classmethod
    def fit(cls, orders: DataFrame, path: str) -> Self:
        """Train on orders labelled with ``actual_hours`` and save the model to a new ``path``."""
        typical_hours = orders.agg(_median(F.col("actual_hours"))).first()[0] or 0.0
        orders = orders.withColumn("predicted_hours", F.lit(typical_hours))
        residual = (F.col("actual_hours") - F.col("predicted_hours")).alias("residual")
        for stage, (factors, prior_orders) in enumerate(STAGES):
            weight = F.count("*") / (F.count("*") + prior_orders)
            effects = (
                orders.select(
                    residual, *[_factor_level(name).alias(name) for name in factors]
                )
                .unpivot("residual", list(factors), "factor", "level")
                .dropna()
                .groupBy("factor", "level")
                .agg((_median(F.col("residual")) * weight).alias("effect"))
            )
            orders = _add_effects(
                orders, store(effects, f"{path}/effects/stage={stage}"), factors
            )
        folder = Folder(orders.sparkSession, path)
        folder.publish_text(TYPICAL_HOURS_FILE, json.dumps(typical_hours))
        return cls.load(orders.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        typical_hours = json.loads(Folder(spark, path).read_text(TYPICAL_HOURS_FILE))
        return cls(typical_hours, spark.read.parquet(f"{path}/effects"))

    def score(self, orders: DataFrame) -> DataFrame:
        """Add ``predicted_hours``, which is never null or negative."""
        baseline = orders.withColumn("predicted_hours", F.lit(self.typical_hours))
        predictions = _add_effects(baseline, self.effects, FACTORS)
        return predictions.withColumn(
            "predicted_hours", F.greatest("predicted_hours", F.lit(0.0))
        )


def delivery_time_estimate(
    spark: SparkSession,
    source: SourceLike,
    trained_at: date = date(2025, 7, 1),
    model_path: str | None = None,
) -> DataFrame:
    """Train on deliveries before ``trained_at``; return later orders' actual and predicted hours."""
    hours = seconds_between("order_date", "order_delivery_date").cast("double") / HOUR
    orders = open_source(spark, source)["shop_orders"]
    orders = orders.withColumn("actual_hours", F.when(hours >= 0, hours))
    is_training_row = F.isnotnull("actual_hours") & (
        F.col("order_delivery_date") < timestamp_literal(trained_at)
    )
    path = model_path or new_scratch_path(spark, "delivery-time")
    model = DeliveryTimeModel.fit(orders.filter(is_training_row), path)
    scored = model.score(
        orders.filter(F.col("order_date") >= timestamp_literal(trained_at))
    )
    return scored.select(
        F.col("id").alias("shop_order_id"), "actual_hours", "predicted_hours"
    )


def _median(hours: Column) -> Column:
    """Return the median of binned values, which bounds memory use and is independent of row order.

    Values are rounded to 0.1 hours, or to four significant digits from 1,000 hours upward.
    """
    bin_width = F.pow(10.0, F.greatest(F.floor(F.log10(F.abs(hours))) - 3, F.lit(-1)))
    return F.median(F.rint(hours / bin_width) * bin_width)


def _factor_level(factor: str) -> Column:
    return F.expr(FACTORS[factor]).cast("long")


def _add_effects(
    orders: DataFrame, effects: DataFrame, factors: Iterable[str]
) -> DataFrame:
    adjusted_hours = F.col("predicted_hours") + zero_if_null("effect")
    for name in factors:
        factor_effects = effects.filter(F.col("factor") == name).select(
            "level", "effect"
        )
        orders = lookup(
            orders, factor_effects, "level", by=_factor_level(name), skewed=True
        )
        orders = orders.withColumn("predicted_hours", adjusted_hours).drop("effect")
    return orders
