"""Month-end close into an append-only journal, in which closed months are immutable."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from starload.functions.dates import month_index, truncate_to_month
from starload.functions.money import as_total, zero_if_null
from starload.plans.rules import DEFAULT_RULES, Rules
from starload.sources.frames import BIGINT, MONEY, MONEY_TOTAL, TEXT, TIME, schema_of
from starload.sources.operational import Source, SourceLike, open_source
from starload.sources.table import open_output_table

JOURNAL_SCHEMA = schema_of(
    ledger=TEXT,
    source_id=BIGINT,
    posting_month=DateType(),
    business_month=DateType(),
    posted_amount=MONEY_TOTAL,
    booked_amount=MONEY,
)

_CLOSED_MONTH = "closed_month"
_ITEM_KEY = ["ledger", "source_id"]


def month_end_close(
    spark: SparkSession,
    source: SourceLike,
    last_month: date | None = None,
    journal_table: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Close all open months through ``last_month`` and return the full journal.

    Each close covers the orders, payments and changes that had arrived by month end. It posts a
    delta wherever an order's sales or a payment's collected amount differs from the amount already
    booked. Late-arriving orders, deletions and reversals are therefore posted in their arrival
    month, with their original ``business_month``. A new row whose arrival time falls in a closed
    month is posted to the first open month.

    ``last_month`` defaults to the month of the latest arrival. All months in a call are committed
    atomically, and nothing is written if they are all already closed.
    """
    journal = open_output_table(spark, journal_table, JOURNAL_SCHEMA)
    events = _build_events(open_source(spark, source), rules)
    last_closed_month = journal.marks.get(_CLOSED_MONTH, 0)
    if last_month is None:
        target_month = events.agg(F.max("month")).first()[0] or 0
    else:
        target_month = last_month.year * 12 + last_month.month
    if target_month > last_closed_month:
        events_to_date = events.filter(F.col("month") <= target_month)
        journal.append(
            _build_postings(events_to_date, journal.read(), last_closed_month),
            {_CLOSED_MONTH: target_month},
        )
    return journal.read()


def _build_events(source: Source, rules: Rules) -> DataFrame:
    """Return one event per new ``item`` (order or payment) or change, with the resulting ``state``.

    The state records whether the item counts toward its ledger. For orders it also holds the
    amount; payment amounts are immutable, so they are stored in ``item``.
    """
    null_amount = F.lit(None).cast(MONEY)
    net_sales = F.col("net_sales")

    def read_events(
        table: str, ledger: str, id_column: str, is_counted: Column, amount: Column
    ) -> DataFrame:
        changed_at = (
            F.lit(None).cast(TIME) if id_column == "id" else F.col("changed_at")
        )
        state_fields = [
            changed_at.alias("at"),
            "id",
            is_counted.alias("counts"),
            amount.alias("amount"),
        ]
        return source[table].withColumns(
            {
                "ledger": F.lit(ledger),
                "source_id": F.col(id_column),
                "month": month_index("synced_at"),
                "state": F.struct(*state_fields),
            }
        )

    def item_struct(date_column: str, amount: Column) -> Column:
        return F.struct(
            truncate_to_month(date_column).alias("business_month"),
            amount.alias("amount"),
        )

    is_paid = rules.is_paid()
    is_active = ~F.col("is_deleted").eqNullSafe(True)
    orders = read_events("shop_orders", "sales", "id", F.lit(True), net_sales)
    payments = read_events(
        "shop_order_transactions", "collections", "id", is_paid, null_amount
    )
    order_changes = read_events(
        "shop_order_changes", "sales", "shop_order_id", is_active, net_sales
    )
    status_changes = read_events(
        "payment_status_changes",
        "collections",
        "shop_transaction_id",
        is_paid,
        null_amount,
    )
    columns = [*_ITEM_KEY, "month", "state"]
    return (
        orders.select(*columns, item_struct("order_date", null_amount).alias("item"))
        .union(payments.select(*columns, item_struct("created_date", F.col("amount"))))
        .union(order_changes.select(*columns, F.lit(None)))
        .union(status_changes.select(*columns, F.lit(None)))
    )


def _build_postings(
    events: DataFrame, journal: DataFrame, last_closed_month: int
) -> DataFrame:
    """Build postings for the open months, first aggregating events to one row per item and month."""
    first_open_month = F.lit(last_closed_month + 1)
    item_window = Window.partitionBy(_ITEM_KEY).orderBy("month")
    booked = F.struct("posting_month", "booked_amount").alias("booked")
    bookings = journal.select(*_ITEM_KEY, first_open_month.alias("month"), booked)
    struct_columns = ["state", "item", "booked"]
    current_amount = F.when(
        F.col("state.counts"), F.coalesce("state.amount", "item.amount")
    )
    monthly_balances = (
        events.withColumn("month", F.greatest("month", first_open_month))
        .unionByName(bookings, allowMissingColumns=True)
        .groupBy(*_ITEM_KEY, "month")
        .agg(*[F.max(name).alias(name) for name in struct_columns])
        .withColumns({name: F.max(name).over(item_window) for name in struct_columns})
        .filter(F.isnotnull("item"))
        .withColumn("worth", zero_if_null(current_amount))
    )
    previous_amount = zero_if_null(
        F.coalesce(F.lag("worth").over(item_window), "booked.booked_amount")
    )
    return monthly_balances.select(
        *_ITEM_KEY,
        F.expr(
            "make_date(int((month - 1) DIV 12), (month - 1) % 12 + 1, 1) AS posting_month"
        ),
        "item.business_month",
        as_total(F.col("worth") - previous_amount).alias("posted_amount"),
        F.col("worth").alias("booked_amount"),
    ).filter("posted_amount != 0")
