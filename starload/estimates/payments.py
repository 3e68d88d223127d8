"""Approximate quantiles of paid amounts and audit sampling of payments."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.functions.dates import truncate_to_month
from starload.functions.money import as_total
from starload.functions.text import normalise
from starload.operators.joins import attach
from starload.operators.running import add_running_aggregates, running_sum
from starload.plans.entities import get_paid_payments
from starload.plans.rules import DEFAULT_RULES, Rules
from starload.sources.operational import SourceLike, open_source
from starload.sources.scratch import materialize

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# An estimate's rank error is at most the group size divided by this value.
RANK_ACCURACY = 5_000


def approx_payment_quantiles(
    spark: SparkSession, source: SourceLike, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate quantiles of paid amounts per month and payment type, for setting limits.

    Spark's quantile sketch uses doubles, which lose precision on very large amounts. Amounts that
    cast to the same double as an estimate are therefore counted exactly, and the one at the target
    rank is selected. Payments are shuffled only for deduplication.
    """
    group_key = F.struct(
        truncate_to_month("created_date").alias("payment_month"),
        normalise("payment_type").alias("payment_type"),
    )
    columns = ["created_date", "payment_type", "amount"]
    paid = get_paid_payments(open_source(spark, source), rules, *columns)
    paid = paid.dropna(subset=["created_date", "amount"]).select(
        group_key.alias("group"), "amount"
    )
    paid = materialize(paid).withColumn("rough", F.col("amount").cast("double"))
    approx_quantiles = F.percentile_approx(
        "rough", list(QUANTILES.values()), RANK_ACCURACY
    )
    estimates = materialize(
        paid.groupBy("group").agg(approx_quantiles.alias("estimates"))
    )

    # Each bin holds one exact amount matching an estimate, or all amounts between two estimates.
    bin_index = F.size(
        F.filter("estimates", lambda estimate: estimate < F.col("rough"))
    )
    candidate = F.when(F.array_contains("estimates", F.col("rough")), F.col("amount"))
    histogram = (
        attach(paid, estimates, "group")
        .groupBy("group", "estimates", bin_index, candidate.alias("candidate"))
        .agg(
            F.count("*").alias("n"),
            F.min("amount").alias("low"),
            F.max("amount").alias("high"),
        )
    )
    window = Window.partitionBy("group")
    ranked = histogram.withColumns(
        {
            "rank": F.sum("n").over(window.orderBy("low")),
            "payments": F.sum("n").over(window),
        }
    )

    def resolve_quantile(index: int, quantile: float) -> Column:
        amount = F.col("candidate")
        matches_estimate = amount.cast("double") == F.col("estimates")[index]
        meets_target_rank = F.col("rank") >= quantile * F.col("payments")
        first_match = F.min(F.when(matches_estimate & meets_target_rank, amount))
        return F.coalesce(first_match, F.max(F.when(matches_estimate, amount)))

    return ranked.groupBy("group.payment_month", "group.payment_type").agg(
        F.max("payments").alias("payment_count"),
        F.min("low").alias("min_amount"),
        F.max("high").alias("max_amount"),
        *[
            resolve_quantile(i, QUANTILES[name]).alias(name)
            for i, name in enumerate(QUANTILES)
        ],
    )


def payment_audit_sample(
    spark: SparkSession,
    source: SourceLike,
    interval: int = 100_000,
    first_point: int = 50_000,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Draw a deterministic monetary-unit sample of paid payments.

    Sampling points start at ``first_point`` and repeat every ``interval`` along each month's
    chronological running total. A payment is selected if its range of that total contains a point,
    so selection is proportional to size and amounts of ``interval`` or more are always selected.
    """
    if not 0 < first_point <= interval:
        raise ValueError("the first point must lie within the first interval")
    paid = (
        get_paid_payments(open_source(spark, source), rules, "created_date", "amount")
        .filter("amount > 0 AND created_date IS NOT NULL")
        .withColumn("payment_month", truncate_to_month("created_date"))
    )
    running_totals = add_running_aggregates(
        materialize(paid),
        {"end": running_sum("amount")},
        ["created_date", "id"],
        ["payment_month"],
    )

    def count_points_up_to(total_expr: str) -> Column:
        return F.expr(f"({total_expr} + {interval - first_point}) DIV {interval}")

    return running_totals.select(
        F.col("id").alias("shop_transaction_id"),
        "payment_month",
        "amount",
        as_total("end").alias("cumulative_amount"),
        (count_points_up_to("end") - count_points_up_to("end - amount")).alias("hits"),
    ).filter("hits > 0")
