"""Incrementally load payments whose status can change after they arrive."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.append import append_new
from starload.operators.history import latest
from starload.operators.joins import having
from starload.plans.entities import (
    summarize_badges,
    get_paid_payments,
    with_current_statuses,
    filter_payments_with_order,
)
from starload.plans.facts import PAYMENT_COLUMN_NAMES
from starload.plans.rules import DEFAULT_RULES, Rules
from starload.plans.star import LOAD_RUN
from starload.sources.frames import BIGINT, INT, MONEY, TEXT, schema_of
from starload.sources.operational import Source, SourceLike, open_source
from starload.sources.scratch import cached
from starload.sources.table import open_output_table
from starload.sources.target import Target

HALF_YEARLY_CUTOFFS = (date(2024, 7, 1), date(2025, 1, 1), date(2025, 7, 1), None)

CONFIRMED_PAYMENTS_SCHEMA = schema_of(
    shop_transaction_id=BIGINT,
    shop_order_id=BIGINT,
    amount_paid=MONEY,
    load_run=INT,
    transaction_status=TEXT,
)


def load_confirmed_payments(
    source: Source, target: Target, run_number: int, rules: Rules = DEFAULT_RULES
) -> int:
    """Idempotently append loadable payments whose latest status is paid.

    Every payment missing from the target is re-evaluated, as it may have been confirmed since.
    """
    columns = ["shop_order_id", "amount", "order_status", "delivery_qr_code"]
    payments = filter_payments_with_order(
        get_paid_payments(with_current_statuses(source), rules, *columns), source
    )
    loadable = having(
        payments,
        summarize_badges(source, rules),
        "badge",
        by=rules.key("delivery_qr_code"),
        skewed=True,
    )
    batch = loadable.drop("delivery_qr_code").withColumnsRenamed(PAYMENT_COLUMN_NAMES)
    with cached(batch.withColumn(LOAD_RUN, F.lit(run_number))) as confirmed:
        return append_new(target, confirmed, "shop_transaction_id")


def replay_confirmations(
    spark: SparkSession,
    source: SourceLike,
    cutoffs: Sequence[date | None] = HALF_YEARLY_CUTOFFS,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Load payments in one run per cutoff; ``still_paid`` is false if reversed after loading."""
    source = open_source(spark, source)
    table = open_output_table(spark, output, CONFIRMED_PAYMENTS_SCHEMA)
    for run_number, cutoff in enumerate(cutoffs, start=1):
        load_confirmed_payments(source.as_of(cutoff), table, run_number, rules)

    latest_statuses = latest(
        source["payment_status_changes"], "shop_transaction_id", ["order_status"]
    )
    still_paid = rules.is_paid().eqNullSafe(True).alias("still_paid")
    paid_flags = latest_statuses.select("shop_transaction_id", still_paid)
    # A payment with no status changes was loaded as paid, so it is still paid.
    return (
        table.read()
        .join(paid_flags, "shop_transaction_id", "left")
        .fillna({"still_paid": True})
    )
