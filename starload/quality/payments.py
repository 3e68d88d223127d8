"""Audit the payment fact table for double counting and reconcile it with the source."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.errors import ReconciliationError
from starload.functions.dates import truncate_to_month, seconds_between
from starload.functions.money import as_total, zero_if_null, total
from starload.functions.text import full_name, normalise_or_null
from starload.operators.joins import attach, having
from starload.plans.entities import (
    get_agents,
    get_paid_payments,
    deduplicate_payments,
    filter_payments_with_order,
)
from starload.plans.loads import Run
from starload.plans.replay import ReplayConfig, make_parallel_step
from starload.plans.rules import DEFAULT_RULES, Rules
from starload.plans.star import FACT_SHOP_TRANSACTIONS, WarehouseLike, open_warehouse
from starload.sources.operational import SourceLike, open_source
from starload.sources.scratch import materialize


def payment_fanout_audit(
    spark: SparkSession, source: SourceLike, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report QR codes shared by multiple agents and the amount overcounted by the join fan-out."""
    source = open_source(spark, source)
    # Wrap the name in a struct so that count_distinct also counts null.
    agent_name = F.struct(rules.key(full_name()))
    shared_codes = (
        get_agents(source)
        .filter(F.isnotnull("qr_code"))
        .groupBy(rules.key("qr_code").alias("qr_code"))
        .agg(
            F.count("*").alias("agent_count"),
            F.count_distinct(agent_name).alias("name_count"),
        )
        .filter(F.col("agent_count") > 1)
    )
    paid = source["shop_order_transactions"].filter(rules.is_paid())
    affected_payments = having(
        paid.withColumn("qr_code", rules.key("delivery_qr_code")),
        shared_codes,
        "qr_code",
        skewed=True,
    )
    payment_totals = (
        filter_payments_with_order(
            deduplicate_payments(
                affected_payments, "qr_code", "shop_order_id", "amount"
            ),
            source,
        )
        .groupBy("qr_code")
        .agg(F.count("*").alias("payment_count"), total("amount").alias("paid_amount"))
    )
    name_count = F.col("name_count")
    return (
        shared_codes.join(payment_totals, "qr_code", "left")
        .fillna(0)
        .withColumn("fact_rows", F.col("payment_count") * name_count)
        .withColumn(
            "overcounted_amount", as_total(F.col("paid_amount") * (name_count - 1))
        )
    )


def duplicate_payments(
    spark: SparkSession, source: SourceLike, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find paid payments that duplicate an earlier one's order, amount and receipt under a new ID."""
    source = open_source(spark, source)
    dedup_keys = ["shop_order_id", "amount", "receipt"]
    paid = source["shop_order_transactions"].filter(rules.is_paid())
    paid = paid.withColumn("receipt", normalise_or_null("transaction_id")).dropna(
        subset=dedup_keys
    )
    sort_key = F.struct(F.isnull("created_date"), "created_date", "id")
    originals = (
        paid.groupBy(*dedup_keys)
        .agg(
            F.min(sort_key).alias("original"),
            (F.min("id") < F.max("id")).alias("rebooked"),
        )
        .filter("rebooked")
    )
    gap_seconds = F.floor(
        seconds_between("original.created_date", "created_date")
    ).cast("long")
    # Redelivered rows don't affect the originals, so deduplicate last, on far fewer rows.
    return (
        attach(paid, originals, dedup_keys, skewed=True)
        .filter(F.col("id") != F.col("original.id"))
        .select(
            F.col("id").alias("shop_transaction_id"),
            F.col("original.id").alias("original_id"),
            "shop_order_id",
            "amount",
            gap_seconds.alias("gap_seconds"),
        )
        .distinct()
    )


def reconcile(source_payments: DataFrame, fact_payments: DataFrame) -> DataFrame:
    """Reconcile the source's paid payments with the payment fact table, by month.

    For both row counts and amounts, the source minus held-back payments plus fan-out rows from
    shared QR codes must equal the fact table.

    Raises:
        ReconciliationError: the fact table has a payment, date or amount that the source does not.
    """
    expected = source_payments.select(
        "id",
        truncate_to_month("created_date").alias("payment_month"),
        F.col("amount").alias("sent"),
    )
    actual = fact_payments.select(
        F.col("shop_transaction_id").alias("id"),
        truncate_to_month("payment_date").alias("payment_month"),
        "amount_paid",
        F.lit(True).alias("in_fact"),
    )
    payments = (
        expected.unionByName(actual, allowMissingColumns=True)
        .groupBy("payment_month", "id")
        .agg(
            F.count_if(F.isnull("in_fact")).alias("in_source"),
            F.sum("sent").alias("sent"),
            F.count("in_fact").alias("copies"),
            F.sum("amount_paid").alias("all_copies"),
            F.max("amount_paid").alias("one_copy"),
        )
    )
    is_held_back = F.col("copies") == 0
    monthly_totals = materialize(
        payments.groupBy("payment_month").agg(
            F.sum("in_source").alias("source_rows"),
            total("sent").alias("source_amount"),
            F.count_if(is_held_back).alias("held_rows"),
            total("sent", is_held_back).alias("held_amount"),
            zero_if_null(F.sum(F.when(~is_held_back, F.col("copies") - 1))).alias(
                "extra_rows"
            ),
            total(F.col("all_copies") - F.col("one_copy")).alias("extra_amount"),
            F.sum("copies").alias("fact_rows"),
            total("all_copies").alias("fact_amount"),
        )
    )
    mismatch = monthly_totals.filter(
        ~(_is_balanced("rows") & _is_balanced("amount"))
    ).first()
    if mismatch:
        raise ReconciliationError(
            f"the payment fact does not balance: {mismatch.asDict()}"
        )
    return monthly_totals


def _is_balanced(measure: str) -> Column:
    return F.expr(
        f"source_{measure} - held_{measure} + extra_{measure} = fact_{measure}"
    )


def source_warehouse_reconciliation(
    spark: SparkSession,
    source: SourceLike,
    warehouse: WarehouseLike = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Reconcile the payment fact with the source, using a trial load if ``warehouse`` is None."""
    source = open_source(spark, source)
    if warehouse is None:
        steps = (
            make_parallel_step(Run.load_agents, Run.load_orders),
            Run.load_payments,
        )
        warehouse = ReplayConfig(cutoffs=(None,), rules=rules).perform(
            spark, source, *steps
        )
    fact_payments = open_warehouse(spark, warehouse).read(FACT_SHOP_TRANSACTIONS)
    return reconcile(
        get_paid_payments(source, rules, "created_date", "amount"), fact_payments
    )
