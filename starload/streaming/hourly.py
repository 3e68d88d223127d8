"""Hourly totals of paid payments by payment type.

A payment is counted if it was synced to the database within 72 hours of its creation date. Its
file can arrive arbitrarily late, so hourly windows are never finalized.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starload.functions.dates import HOUR, epoch_days, truncate_to_hour, seconds_between
from starload.functions.money import total
from starload.functions.text import normalise
from starload.operators.append import append_new
from starload.operators.joins import having
from starload.operators.merge import replace_rows
from starload.operators.ranges import occupied_ranges, overlaps
from starload.plans.rules import DEFAULT_RULES, Rules
from starload.sources.frames import (
    BIGINT,
    INT,
    MONEY,
    MONEY_TOTAL,
    TEXT,
    TIME,
    schema_of,
)
from starload.sources.schemas import SOURCE_SCHEMAS
from starload.sources.scratch import cached
from starload.sources.table import FILE_TAG, Table
from starload.streaming.folding import merge_exactly_once
from starload.streaming.runner import StreamJob, WrittenTables

MAX_ARRIVAL_OFFSET_HOURS = 72

COUNTED_PAYMENTS_SCHEMA = schema_of(
    id=BIGINT, window_start=TIME, payment_type=TEXT, amount=MONEY, version=INT
)
HOURLY_TOTALS_SCHEMA = schema_of(
    day=INT,
    window_start=TIME,
    payment_type=TEXT,
    payment_count=BIGINT,
    collected=MONEY_TOTAL,
    largest_amount=MONEY,
)


def total_by_hour(
    job: StreamJob, payments: DataFrame, rules: Rules = DEFAULT_RULES
) -> StreamingQuery:
    """Aggregate paid payments by hour and payment type, counting each on-time payment once.

    All other paid payments go to :func:`get_quarantine_table`. Files may arrive in any order.
    """

    def process_batch(batch_df: DataFrame) -> WrittenTables:
        counted = job.table("counted", COUNTED_PAYMENTS_SCHEMA)
        totals = _get_totals_table(job)
        quarantine = get_quarantine_table(job)
        append_new(
            quarantine,
            batch_df.filter(~_is_within_arrival_window()).distinct(),
            "id",
            small_batch=True,
        )
        on_time_df = batch_df.filter(_is_within_arrival_window()).select(
            "id",
            truncate_to_hour("created_date").alias("window_start"),
            normalise("payment_type").alias("payment_type"),
            "amount",
        )
        merge_exactly_once(on_time_df, counted, totals, partial(_upsert_totals, totals))
        return [counted, totals, quarantine]

    return job.start("hourly_totals", payments.filter(rules.is_paid()), process_batch)


def hourly_totals(job: StreamJob) -> DataFrame:
    """Return the current hourly totals."""
    return _get_totals_table(job).read().drop("day")


def get_quarantine_table(job: StreamJob) -> Table:
    """Return the table of paid payments that have no date or fall outside the arrival window."""
    return job.table("set_aside_payments", SOURCE_SCHEMAS["shop_order_transactions"])


def _get_totals_table(job: StreamJob) -> Table:
    return job.table("hourly_totals", HOURLY_TOTALS_SCHEMA)


def _is_within_arrival_window() -> Column:
    offset_seconds = F.abs(seconds_between("created_date", "synced_at"))
    return (offset_seconds <= MAX_ARRIVAL_OFFSET_HOURS * HOUR).eqNullSafe(True)


def _upsert_totals(
    totals: Table, payments: DataFrame, marks: Mapping[str, int]
) -> None:
    group_keys = ["day", "window_start", "payment_type"]
    payments = payments.withColumn("day", epoch_days("window_start"))
    hours_df = payments.select("window_start").distinct()
    day_filter = overlaps(occupied_ranges(payments.select("day")), "day")
    with cached(
        having(totals.read_tagged().filter(day_filter), hours_df, "window_start")
    ) as existing_df:
        partial_totals_df = existing_df.drop(FILE_TAG).union(
            payments.selectExpr(*group_keys, "1L", "amount", "amount")
        )
        updated_df = partial_totals_df.groupBy(group_keys).agg(
            F.sum("payment_count").alias("payment_count"),
            total("collected").alias("collected"),
            F.max("largest_amount").alias("largest_amount"),
        )
        replace_rows(totals, group_keys, existing_df, updated_df, marks)
