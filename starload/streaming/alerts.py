"""Alerts for orders that were not paid in full on time."""

from contextlib import AbstractContextManager
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starload.functions.dates import timestamp_literal
from starload.functions.money import as_total
from starload.operators.append import append_new
from starload.operators.id_sets import IdSet
from starload.operators.merge import replace_rows
from starload.plans.rules import DEFAULT_RULES, Rules
from starload.plans.terms import (
    get_dated_payments,
    get_orders_with_due_dates,
    with_paid_in_time,
)
from starload.sources.frames import BIGINT, MONEY, MONEY_TOTAL, TIME, schema_of
from starload.sources.operational import Source
from starload.sources.scratch import cached
from starload.streaming.runner import StreamJob, WrittenTables

ORDER_ID_COLUMN = "shop_order_id"
USED_COLUMNS = {
    "shop_orders": ["id", "distributor_shop_id", "order_date", "order_amount_to_pay"],
    "shop_order_transactions": [
        "id",
        ORDER_ID_COLUMN,
        "amount",
        "created_date",
        "order_status",
    ],
}

DUE_ORDERS_SCHEMA = schema_of(
    shop_order_id=BIGINT,
    distributor_shop_id=BIGINT,
    due_at=TIME,
    order_amount_to_pay=MONEY,
)
PAYMENTS_SCHEMA = schema_of(
    id=BIGINT, shop_order_id=BIGINT, amount=MONEY, created_date=TIME
)
SHORTFALLS_SCHEMA = schema_of(
    shop_order_id=BIGINT,
    distributor_shop_id=BIGINT,
    due_at=TIME,
    paid_in_time=MONEY_TOTAL,
    shortfall=MONEY_TOTAL,
)


def watch_unpaid_orders(
    job: StreamJob, orders: DataFrame, payments: DataFrame, rules: Rules = DEFAULT_RULES
) -> StreamingQuery:
    """Maintain a table of orders whose on-time payments total less than the amount due.

    Read it with :func:`read_unpaid_alerts`. Each micro-batch recomputes only the affected orders,
    so a late-arriving on-time payment corrects or clears an alert, and a refund can trigger one.
    All three tables are clustered by order ID, so only the affected ID ranges are scanned.
    """

    def process_batch(batch: Source) -> WrittenTables:
        orders_table = job.table("dues", DUE_ORDERS_SCHEMA)
        payments_table = job.table(
            "receipts", PAYMENTS_SCHEMA, sorted_by=ORDER_ID_COLUMN
        )
        shortfalls_table = job.table("shortfalls", SHORTFALLS_SCHEMA)
        orders_df = get_orders_with_due_dates(batch, rules).select(
            *DUE_ORDERS_SCHEMA.names
        )
        payments_df = get_dated_payments(batch, rules)
        with cached(payments_df), _get_affected_order_ids(
            orders_df, payments_df
        ) as affected_ids:
            # A duplicate payment has the same order ID, so deduplication only scans those ranges.
            appends = [
                (orders_df, ORDER_ID_COLUMN, orders_table),
                (payments_df, "id", payments_table),
            ]
            lookups = [
                (df, key, table.read().filter(affected_ids.is_near))
                for df, key, table in appends
            ]
            with IdSet.kept_together(lookups) as new_id_sets:
                for (df, key, table), new_ids in zip(appends, new_id_sets, strict=True):
                    append_new(table, df, key, small_batch=True, unstored=new_ids)
            shortfalls_df = _compute_shortfalls(
                affected_ids.pick(orders_table.read()),
                affected_ids.pick(payments_table.read()),
            )
            with cached(shortfalls_df):
                replace_rows(
                    shortfalls_table,
                    [ORDER_ID_COLUMN],
                    affected_ids.pick(shortfalls_table.read_tagged()),
                    shortfalls_df,
                )
        return [orders_table, payments_table, shortfalls_table]

    streams = {
        "shop_orders": orders,
        "shop_order_transactions": payments.filter(rules.is_paid()),
    }
    return job.start_on_tables("unpaid_orders", streams, process_batch, USED_COLUMNS)


def read_unpaid_alerts(job: StreamJob, now: date) -> DataFrame:
    """Return shortfalls due before ``now``. Orders become overdue without a new micro-batch."""
    return (
        job.table("shortfalls", SHORTFALLS_SCHEMA)
        .read()
        .filter(F.col("due_at") < timestamp_literal(now))
    )


def _get_affected_order_ids(
    orders_df: DataFrame, payments_df: DataFrame
) -> AbstractContextManager[IdSet]:
    return IdSet.kept(
        orders_df.select(ORDER_ID_COLUMN).union(payments_df.select(ORDER_ID_COLUMN)),
        ORDER_ID_COLUMN,
    )


def _compute_shortfalls(orders_df: DataFrame, payments_df: DataFrame) -> DataFrame:
    return (
        with_paid_in_time(orders_df, payments_df)
        .withColumn(
            "shortfall", as_total(F.col("order_amount_to_pay") - F.col("paid_in_time"))
        )
        .filter(F.col("shortfall") > 0)
        .select(*SHORTFALLS_SCHEMA.names)
    )
