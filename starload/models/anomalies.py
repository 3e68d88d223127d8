"""Score and rank anomalous payments for fraud review."""

import math

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starload.functions.money import zero_if_null
from starload.functions.text import normalise_or_null
from starload.operators.joins import lookup
from starload.operators.running import add_running_aggregates, running_count
from starload.plans.entities import get_paid_payments
from starload.plans.rules import DEFAULT_RULES, Rules
from starload.sources.operational import Source, SourceLike, open_source
from starload.sources.scratch import materialize

# Entity types to profile, mapped to their id columns.
ENTITY_COLUMNS = {"agent": "agent_id", "till": "till_id", "shop": "distributor_shop_id"}
_CLOCK_ANGLE = "radians(15 * hour(created_date) + minute(created_date) / 4)"
# Features profiled per entity, as SQL expressions. Time of day is cyclically encoded so that
# times on either side of midnight are close.
FEATURE_GROUPS = {
    "amount": {"magnitude": "log1p(abs(amount))"},
    "hour": {"clock_x": f"cos({_CLOCK_ANGLE})", "clock_y": f"sin({_CLOCK_ANGLE})"},
}
FEATURE_EXPRESSIONS = {
    feature: sql for group in FEATURE_GROUPS.values() for feature, sql in group.items()
}
# Rule-based flags. The rarer a flag is, the more it adds to the anomaly score.
ANOMALY_RULES = {
    "unknown_badge": "delivery_qr_code IS NOT NULL AND agent_id IS NULL",
    "unknown_order": "order_found IS NULL",
    "paid_before_ordered": "created_date < order_date",
    "more_than_due": "amount > abs(order_amount_to_pay)",
    "refund": "amount < 0",
}
# Entity statistics are smoothed toward a global prior, weighted as this many payments.
PRIOR_PAYMENTS = 5


def payment_anomaly_scores(
    spark: SparkSession, source: SourceLike, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each paid payment with its ``anomaly_score``, ``main_reason`` and ``review_rank``.

    The score is a sum of negative log-likelihoods: one each for amount and hour (the maximum across
    agent, till and shop), plus one per triggered rule. Entity baselines are leave-one-out, so an
    outlier cannot mask itself.
    """
    payments = materialize(_build_payment_features(open_source(spark, source), rules))
    global_stats = payments.agg(
        *[F.avg(feature).alias(f"{feature}_sum") for feature in FEATURE_EXPRESSIONS],
        *[
            F.avg(F.pow(feature, 2)).alias(f"{feature}_squares")
            for feature in FEATURE_EXPRESSIONS
        ],
        *[F.avg(F.col(name).cast("int")).alias(name) for name in ANOMALY_RULES],
    ).first()

    with_moments = payments
    for entity, id_column in ENTITY_COLUMNS.items():
        with_moments = lookup(
            with_moments,
            _compute_entity_moments(payments, entity, id_column),
            id_column,
            skewed=True,
        )
    reasons = [
        F.greatest(
            *[
                _deviation_reason(group, entity, global_stats)
                for entity in ENTITY_COLUMNS
            ]
        )
        for group in FEATURE_GROUPS
    ]
    for name in ANOMALY_RULES:
        reasons.append(
            _reason_struct(
                name, F.when(F.col(name), -math.log(global_stats[name] or 1))
            )
        )

    top_reason = F.array_max("reasons")
    scored = with_moments.withColumn("reasons", F.array(*reasons)).select(
        F.col("id").alias("shop_transaction_id"),
        *ENTITY_COLUMNS.values(),
        "amount",
        F.aggregate("reasons.surprise", F.lit(0.0), lambda acc, x: acc + x).alias(
            "anomaly_score"
        ),
        F.when(top_reason["surprise"] > 0, top_reason["reason"]).alias("main_reason"),
    )
    with_sort_key = materialize(scored).withColumn("negated", -F.col("anomaly_score"))
    ranked = add_running_aggregates(
        with_sort_key,
        {"review_rank": running_count()},
        ["negated", "shop_transaction_id"],
    )
    return ranked.drop("negated")


def _build_payment_features(source: Source, rules: Rules) -> DataFrame:
    """Return each paid payment with its entity ids, features and anomaly rule flags."""
    users_by_badge = source["app_users"].groupBy(
        normalise_or_null("qr_code").alias("badge")
    )
    orders = source["shop_orders"].selectExpr(
        "id",
        "true AS order_found",
        "distributor_shop_id",
        "order_date",
        "order_amount_to_pay",
    )
    payment_columns = [
        "shop_order_id",
        "amount",
        "created_date",
        "till_id",
        "delivery_qr_code",
    ]
    payments = get_paid_payments(source, rules, *payment_columns).withColumn(
        "till_id", normalise_or_null("till_id")
    )
    agents = users_by_badge.agg(F.min("id").alias("agent_id"))
    payments = lookup(
        payments, agents, "badge", by=normalise_or_null("delivery_qr_code"), skewed=True
    )
    return lookup(payments, orders, "id", by="shop_order_id").selectExpr(
        "id",
        *ENTITY_COLUMNS.values(),
        "amount",
        *[f"{sql} AS {feature}" for feature, sql in FEATURE_EXPRESSIONS.items()],
        *[
            f"({condition}) IS TRUE AS {name}"
            for name, condition in ANOMALY_RULES.items()
        ],
    )


def _compute_entity_moments(
    payments: DataFrame, entity: str, id_column: str
) -> DataFrame:
    """Aggregate each feature's moments by ``id_column`` into a struct named after ``entity``."""
    moments = ", ".join(
        f"count({feature}) AS {feature}_count, sum({feature}) AS {feature}_sum, "
        f"sum(pow({feature}, 2)) AS {feature}_squares"
        for feature in FEATURE_EXPRESSIONS
    )
    return payments.groupBy(id_column).agg(F.expr(f"struct({moments}) AS {entity}"))


def _deviation_reason(feature_group: str, entity: str, global_stats: Row) -> Column:
    """Build a reason scored as half the squared z-score against the entity's other payments."""

    def leave_one_out_mean(feature: str, moment: str, row_value: Column) -> Column:
        prior = PRIOR_PAYMENTS * (global_stats[f"{feature}_{moment}"] or 0.0)
        effective_count = F.col(f"{entity}.{feature}_count") - 1 + PRIOR_PAYMENTS
        return (
            F.col(f"{entity}.{feature}_{moment}") - row_value + prior
        ) / effective_count

    squared_distance = variance = F.lit(0.0)
    for feature in FEATURE_GROUPS[feature_group]:
        value = F.col(feature)
        mean = leave_one_out_mean(feature, "sum", value)
        squared_distance += F.pow(value - mean, 2)
        variance += leave_one_out_mean(feature, "squares", value * value) - mean * mean
    return _reason_struct(
        f"{feature_group}_for_{entity}",
        squared_distance / (2 * F.greatest(variance, F.lit(0.01))),
    )


def _reason_struct(name: str, score: Column) -> Column:
    return F.struct(zero_if_null(score).alias("surprise"), F.lit(name).alias("reason"))
