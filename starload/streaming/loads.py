"""Streaming loads for the order and payment fact tables."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starload.operators.id_sets import IdSet
from starload.operators.joins import having, lacking
from starload.operators.merge import replace_rows
from starload.plans.facts import is_loadable_payment
from starload.plans.loads import Run
from starload.plans.rules import DEFAULT_RULES, Rules
from starload.plans.star import FACT_SHOP_ORDERS, FACT_SHOP_TRANSACTIONS, Warehouse
from starload.sources.operational import Source
from starload.sources.schemas import SOURCE_SCHEMAS
from starload.sources.scratch import cached
from starload.sources.table import FILE_TAG, Table
from starload.streaming.runner import StreamJob, WrittenTables

ORDERS = "shop_orders"
PAYMENTS = "shop_order_transactions"


def load_orders(
    job: StreamJob, orders: DataFrame, warehouse: Warehouse
) -> StreamingQuery:
    """Append incoming orders to the order fact table, looking up dimension keys at load time."""
    run = warehouse.next_run()

    def process_batch(batch: Source) -> WrittenTables:
        Run(batch, warehouse, run, small_batch=True).load_orders()
        return [warehouse.open(FACT_SHOP_ORDERS)]

    return job.start_on_tables("orders", {ORDERS: orders}, process_batch)


def load_payments(
    job: StreamJob,
    orders: DataFrame,
    payments: DataFrame,
    warehouse: Warehouse,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Load both fact tables, buffering paid payments until their order arrives, with no timeout.

    This also does the work of :func:`load_orders`, so run only one of the two. Payments whose agent
    is missing from the warehouse are deferred to the next refresh.
    """
    run = warehouse.next_run()

    def process_batch(batch: Source) -> WrittenTables:
        # Load orders first: a query over both tables would fill the batch cache twice concurrently.
        Run(batch, warehouse, run, rules, small_batch=True).load_orders()

        pending = waiting_payments(job)
        incoming_df = batch[PAYMENTS]
        order_ids_df = incoming_df.select("shop_order_id").union(
            batch[ORDERS].select("id")
        )
        candidates_df = pending.read_tagged().filter(
            IdSet.of(order_ids_df, "shop_order_id").is_near
        )
        with cached(
            having(candidates_df, batch[ORDERS], "id", by="shop_order_id")
        ) as matched_df:
            combined_batch = batch.replacing(
                **{PAYMENTS: incoming_df.unionByName(matched_df.drop(FILE_TAG))}
            )
            with warehouse.keeping_keys(
                FACT_SHOP_ORDERS, combined_batch[PAYMENTS]
            ) as scoped_warehouse:
                Run(
                    combined_batch, scoped_warehouse, run, rules, small_batch=True
                ).load_payments()

                # To avoid data loss, remove pending payments only after they are in the fact table.
                order_keys_df = scoped_warehouse.keys(FACT_SHOP_ORDERS)
                with IdSet.kept(
                    incoming_df, "shop_order_id", without=order_keys_df
                ) as missing_order_ids:
                    new_pending_df = lacking(
                        missing_order_ids.pick(incoming_df), candidates_df, "id"
                    )
                    replace_rows(pending, ["id"], matched_df, new_pending_df.distinct())
        return [
            pending,
            warehouse.open(FACT_SHOP_ORDERS),
            warehouse.open(FACT_SHOP_TRANSACTIONS),
        ]

    paid_df = payments.filter(is_loadable_payment(rules))
    return job.start_on_tables(
        "payments", {ORDERS: orders, PAYMENTS: paid_df}, process_batch
    )


def waiting_payments(job: StreamJob) -> Table:
    """Return the table of paid payments whose order has not arrived yet."""
    return job.table(
        "waiting_payments", SOURCE_SCHEMAS[PAYMENTS], sorted_by="shop_order_id"
    )
