"""Predict the probability that a new order will not be paid in full by its due date."""

from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.dates import timestamp_literal
from starload.functions.money import zero_if_null
from starload.models.logistic import Logistic
from starload.operators.joins import lookup
from starload.plans.rules import DEFAULT_RULES, Rules
from starload.plans.terms import (
    get_dated_payments,
    get_orders_with_due_dates,
    with_paid_in_time,
)
from starload.sources.operational import SourceLike, open_source
from starload.sources.scratch import cached, materialize, new_scratch_path, store

ENTITY_COLUMNS = ("distributor_shop_id", "shop_id", "dist_center_id")
FEATURES = (
    "log_amount",
    *(
        f"{entity}_{suffix}"
        for entity in ENTITY_COLUMNS
        for suffix in ("late", "weight")
    ),
)
# Smoothing strength: at this many orders, an entity's history and the global prior weigh equally.
PRIOR_ORDERS = 5


@dataclass(frozen=True)
class LatePaymentModel:
    """A logistic regression on an order's amount and the payment history of its shop and centre.

    It uses only features available at order time.
    """

    records: DataFrame
    regression: Logistic

    @classmethod
    def fit(cls, orders: DataFrame, path: str) -> Self:
        """Train on orders with a boolean ``was_late`` label and save the model to a new ``path``."""
        entity_counts = (
            orders.unpivot("was_late", list(ENTITY_COLUMNS), "party", "party_id")
            .dropna()
            .groupBy("party", "party_id")
            .agg(F.count("*").alias("orders"), F.count_if("was_late").alias("late"))
        )
        payment_history = store(entity_counts, f"{path}/records")
        examples = _with_features(
            orders, payment_history, own_outcome=F.col("was_late").cast("int")
        )
        with cached(examples.select("was_late", *FEATURES)) as training_data:
            regression = Logistic.fit(training_data, FEATURES, "was_late")
        regression.save(orders.sparkSession, path)
        return cls(payment_history, regression)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(spark.read.parquet(f"{path}/records"), Logistic.load(spark, path))

    def score(self, orders: DataFrame) -> DataFrame:
        """Add ``risk``, the predicted probability of late payment."""
        risk = self.regression.probability().alias("risk")
        return _with_features(orders, self.records).select(*orders.columns, risk)


def late_payment_risk(
    spark: SparkSession,
    source: SourceLike,
    trained_at: date = date(2025, 7, 1),
    model_path: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Train as of ``trained_at`` and return the predicted risk and actual outcome of later orders.

    Training uses only orders due before that date, since the others could still be paid on time.
    """
    source = open_source(spark, source)
    orders = with_paid_in_time(
        get_orders_with_due_dates(source, rules), get_dated_payments(source, rules)
    )
    was_late = (F.col("paid_in_time") < F.col("order_amount_to_pay")).alias("was_late")
    order_time_columns = [
        "order_date",
        "due_at",
        "order_amount_to_pay",
        *ENTITY_COLUMNS,
    ]
    orders = materialize(orders.select("shop_order_id", *order_time_columns, was_late))

    training_orders = orders.filter(F.col("due_at") < timestamp_literal(trained_at))
    model = LatePaymentModel.fit(
        training_orders, model_path or new_scratch_path(spark, "late-payment")
    )
    scored = model.score(
        orders.filter(F.col("order_date") >= timestamp_literal(trained_at))
    )
    return scored.select("shop_order_id", "was_late", "risk")


def _with_features(
    orders: DataFrame, payment_history: DataFrame, own_outcome: Column | None = None
) -> DataFrame:
    """Add features. Pass ``own_outcome`` in training to exclude each row's label and avoid leakage."""
    orders = orders.withColumn(
        "log_amount", zero_if_null(F.log1p("order_amount_to_pay"))
    )
    for entity in ENTITY_COLUMNS:
        order_count = F.col("orders")
        late_count = F.col("late")
        if own_outcome is not None:
            order_count = order_count - 1
            late_count = late_count - own_outcome
        features = {
            f"{entity}_late": zero_if_null(late_count / (order_count + PRIOR_ORDERS)),
            f"{entity}_weight": zero_if_null(
                order_count / (order_count + PRIOR_ORDERS)
            ),
        }
        entity_history = payment_history.filter(F.col("party") == entity)
        orders = lookup(
            orders, entity_history, "party_id", by=entity, skewed=True
        ).withColumns(features)
        orders = orders.drop("party", "orders", "late")
    return orders
