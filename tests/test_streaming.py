"""Tests for streaming jobs with late, duplicate and out-of-order rows, and mid-batch failures."""

from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from starload import Table, Warehouse
from starload.jobs import STREAMS, start_stream
from starload.plans.loads import Run
from starload.plans.rules import DEFAULT_RULES
from starload.plans.star import FACT_SHOP_ORDERS, FACT_SHOP_TRANSACTIONS
from starload.sources.folder import Folder
from starload.streaming import runner
from starload.streaming.alerts import read_unpaid_alerts
from starload.streaming.collection_rounds import collection_rounds
from starload.streaming.hourly import hourly_totals, get_quarantine_table
from starload.streaming.links import read_links_with_edits
from starload.streaming.loads import waiting_payments
from starload.streaming.runner import StreamJob
from tests.builders import (
    make_arrow_table,
    collect_multiset,
    collect_dict,
    settings,
    make_source,
    corrupt_parquet_pages,
    watching_writes,
)
from tests.small_business import FIRST_DAY


class StreamHarness:
    """Writes rows to a streaming job's landing directory and runs the job to process them."""

    def __init__(self, spark, base_dir: Path, name: str, *loads):
        self.name = name
        self.landing = base_dir / "landing"
        self.job = StreamJob(spark, str(base_dir / "state"), compact_every=1)
        self.warehouse = Warehouse.in_folder(spark, base_dir / "warehouse")
        for load in loads:
            load(Run(make_source(spark, **FIRST_DAY), self.warehouse))

    def land(self, *batches: list[dict]) -> None:
        for table, rows in zip(STREAMS[self.name][0], batches, strict=True):
            table_dir = self.landing / table
            table_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(make_arrow_table(table, rows), table_dir / "_unfinished")
            (table_dir / "_unfinished").rename(table_dir / f"{uuid4()}.parquet")

    def start(self) -> StreamingQuery:
        return start_stream(
            self.name, self.job, self.landing, self.warehouse, DEFAULT_RULES
        )

    def deliver(self, *batches: list[dict], stop_after: str | None = None) -> None:
        """Write the input rows and process them.

        If ``stop_after`` is set, fail the batch after it commits to that table, then replay it.
        """
        self.land(*batches)
        if stop_after:
            original_publish = Folder.publish_text

            def publish_then_fail(folder, *args):
                original_publish(folder, *args)
                if folder.path.endswith(stop_after):
                    raise OSError("stopped")

            with pytest.MonkeyPatch.context() as patch:
                patch.setattr(Folder, "publish_text", publish_then_fail)
                with pytest.raises(StreamingQueryException, match="stopped"):
                    self._catch_up()
        self._catch_up()

    def _catch_up(self) -> None:
        self.start().awaitTermination()


def make_paid_payment(
    payment_id: int, created_at: str | None = "2024-03-10 02:30", **overrides
) -> dict:
    """Build a paid payment with a dummy QR code. By default, it syncs at its creation time."""
    defaults = {"order_status": "Paid", "amount": 10, "delivery_qr_code": "SAME"}
    timestamps = {"created_date": created_at, "synced_at": created_at or "2024-03-10"}
    return {"id": payment_id, **timestamps, **defaults, **overrides}


def test_orders_load_exactly_once_with_stable_surrogate_keys(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "load_orders", Run.load_shops)
    harness.deliver([{"id": 5, "shop_id": 2}, {"id": 7, "shop_id": 99}])
    harness.deliver([{"id": 1}, {"id": 5, "shop_id": 2}], stop_after="fact_shop_orders")
    fact_df = harness.warehouse.read_resolved(FACT_SHOP_ORDERS)
    expected = [(1, 5, 2), (2, 7, None), (3, 1, None)]
    assert collect_multiset(
        fact_df, "shop_order_key", "shop_order_id", "shop_id"
    ) == collect_multiset(expected)
    assert len(harness.warehouse.open(FACT_SHOP_ORDERS).files) == 1


def test_running_stream_picks_up_new_dimension_rows(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "load_orders")
    harness.job = replace(harness.job, interval="100 milliseconds")
    harness.land([{"id": 1, "shop_id": 2}])
    query = harness.start()
    try:
        query.processAllAvailable()
        Run(make_source(spark, **FIRST_DAY), harness.warehouse).load_shops()
        harness.land([{"id": 2, "shop_id": 2}])
        # The first call may return after a directory listing that began before the file landed.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    keys = collect_dict(
        harness.warehouse.read(FACT_SHOP_ORDERS), "shop_order_id", "shop_key"
    )
    assert keys == {1: None, 2: 2}


@pytest.mark.parametrize("stop_after", ["fact_shop_orders", "waiting_payments"])
def test_payments_stay_pending_until_order_arrives(spark, tmp_path, stop_after):
    harness = StreamHarness(spark, tmp_path, "load_payments", Run.load_agents)
    first_batch = [
        make_paid_payment(1, shop_order_id=1),
        make_paid_payment(2, shop_order_id=2),
        make_paid_payment(3, shop_order_id=9),
    ]
    harness.deliver([{"id": 1}], first_batch * 2)
    assert collect_multiset(
        waiting_payments(harness.job).read(), "id"
    ) == collect_multiset([(2,), (3,)])

    second_batch = [
        first_batch[0],
        first_batch[2],
        make_paid_payment(4, shop_order_id=1, delivery_qr_code="shared"),
    ]
    second_batch += [
        make_paid_payment(5, shop_order_id=8),
        make_paid_payment(6, shop_order_id=1, order_status="Failed"),
    ]
    harness.deliver([{"id": 2}], second_batch, stop_after=stop_after)
    fact_df = harness.warehouse.read_resolved(FACT_SHOP_TRANSACTIONS)
    expected = [(1, 1), (2, 2), (4, 1), (4, 1)]
    assert collect_multiset(
        fact_df, "shop_transaction_id", "shop_order_id"
    ) == collect_multiset(expected)
    assert collect_multiset(
        waiting_payments(harness.job).read(), "id"
    ) == collect_multiset([(3,), (5,)])


def test_writing_pending_payments_does_not_rescan_order_fact(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "load_payments", Run.load_agents)
    input_files = []
    harness.job = replace(harness.job, compact_every=50)
    with watching_writes(lambda df: input_files.extend(df.inputFiles())):
        harness.deliver(
            [{"id": 1}],
            [
                make_paid_payment(1, shop_order_id=1),
                make_paid_payment(2, shop_order_id=2),
            ],
        )
    assert collect_multiset(
        waiting_payments(harness.job).read(), "id"
    ) == collect_multiset([(2,)])
    assert [file for file in input_files if FACT_SHOP_ORDERS.name in file] == []


def test_pending_payments_handle_null_ids_duplicates_and_empty_batches(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "load_payments", Run.load_agents)
    early_payments = [
        make_paid_payment(1, shop_order_id=-1),
        make_paid_payment(2, shop_order_id=2**40),
        make_paid_payment(None, shop_order_id=7),
    ]
    early_payments += [
        make_paid_payment(3, shop_order_id=-1, delivery_qr_code="nobody's")
    ]
    invalid_payments = [
        make_paid_payment(4, shop_order_id=None),
        make_paid_payment(5, shop_order_id=-1, delivery_qr_code=None),
    ]
    harness.deliver([], early_payments * 2 + invalid_payments)
    assert collect_multiset(
        waiting_payments(harness.job).read(), "id"
    ) == collect_multiset(zip([1, 2, None, 3]))

    harness.deliver([{"id": -1}, {"id": -1}, {"id": None}], [])
    fact_df = harness.warehouse.read_resolved(FACT_SHOP_TRANSACTIONS)
    assert collect_multiset(
        fact_df, "shop_transaction_id", "shop_order_id"
    ) == collect_multiset([(1, -1), (1, -1)])
    assert collect_multiset(
        waiting_payments(harness.job).read(), "id"
    ) == collect_multiset(zip([2, None]))


def test_applies_latest_valid_link_edit_regardless_of_arrival_order(spark, tmp_path):
    def make_edit(
        edit_id: int, distributor_shop_id: int, shop_id: int | None, day: int
    ) -> dict:
        link = {"distributor_shop_id": distributor_shop_id, "shop_id": shop_id}
        return {"id": edit_id, "changed_at": datetime(2024, 1, day), **link}

    harness = StreamHarness(
        spark, tmp_path, "repair_shop_keys", Run.load_shops, Run.load_distributor_shops
    )
    harness.deliver(
        [
            make_edit(1, 1, 2, 5),
            make_edit(2, 2, 2, 5),
            make_edit(3, 3, None, 9),
            make_edit(4, 77, 2, 1),
        ]
    )
    second_batch = [
        make_edit(5, 1, 3, 4),
        make_edit(6, 2, 3, 5),
        make_edit(7, 3, 4, 1),
        make_edit(8, 4, 99, 1),
    ]
    second_batch += [make_edit(2, 2, 2, 5)]
    harness.deliver(second_batch, stop_after="winning_edits")
    links_df = read_links_with_edits(harness.job, harness.warehouse)
    expected = [(1, 2, 1), (2, 3, 6), (3, 4, 7), (4, 1, None), (5, 1, None)]
    assert collect_multiset(
        links_df, "distributor_shop_id", "shop_id", "change_id"
    ) == collect_multiset(expected)


@pytest.mark.parametrize(
    ("step", "stop_after"), [(1, "hourly_totals"), (-1, "counted")]
)
def test_hourly_totals_count_on_time_payments_once_in_any_order(
    spark, tmp_path, step, stop_after
):
    harness = StreamHarness(spark, tmp_path, "hourly_collections")
    first = make_paid_payment(1, payment_type="Cash")
    undated = make_paid_payment(2, None)
    future_dated = make_paid_payment(
        3, "2024-03-16 02:00", synced_at="2024-03-13 02:00", amount=None
    )
    at_cutoff = make_paid_payment(
        4, "2024-03-10 02:00", synced_at="2024-03-13 02:00", payment_type="CASH "
    )
    past_cutoff = make_paid_payment(
        5, "2024-03-10 02:00", synced_at="2024-03-13 02:00:00.000001"
    )
    batches = [
        [first, first, undated, future_dated, make_paid_payment(7, "1969-12-31 23:59")],
        [first, at_cutoff, past_cutoff],
        [undated, make_paid_payment(6, "2025-01-01")],
    ]
    for rows, failure_point in zip(batches[::step], [None, stop_after, None]):
        harness.deliver(rows, stop_after=failure_point)
    assert collect_multiset(hourly_totals(harness.job)) == collect_multiset(
        [
            (datetime(1969, 12, 31, 23), None, 1, 10, 10),
            (datetime(2024, 3, 10, 2), "cash", 2, 20, 10),
            (datetime(2024, 3, 16, 2), None, 1, 0, None),
            (datetime(2025, 1, 1), None, 1, 10, 10),
        ]
    )
    assert collect_multiset(
        get_quarantine_table(harness.job).read(), "id"
    ) == collect_multiset([(2,), (5,)])


def test_alerts_are_raised_updated_and_cleared(spark, tmp_path):
    def make_order(order_id: int, order_date: str = "2024-03-01") -> dict:
        return {"id": order_id, "order_date": order_date, "order_amount_to_pay": 20}

    def collect_alerts() -> dict:
        return collect_dict(
            read_unpaid_alerts(harness.job, date(2024, 4, 1)),
            "shop_order_id",
            "shortfall",
        )

    harness = StreamHarness(spark, tmp_path, "unpaid_order_alerts")
    initial_payments = [
        make_paid_payment(1, shop_order_id=1),
        make_paid_payment(2, shop_order_id=3, amount=20),
    ]
    initial_payments += [make_paid_payment(3, shop_order_id=4)]
    harness.deliver(
        [make_order(1), make_order(2), make_order(3), make_order(5, "2024-03-18")],
        initial_payments,
    )
    assert collect_alerts() == {1: 10, 2: 20}

    new_payments = [
        make_paid_payment(4, "2024-03-15", shop_order_id=1),
        make_paid_payment(5, "2024-03-15 00:00:00.000001", shop_order_id=2),
        make_paid_payment(6, shop_order_id=2, amount=5),
        make_paid_payment(7, shop_order_id=3, amount=-1),
    ]
    harness.deliver(
        [make_order(4)], initial_payments + new_payments, stop_after="receipts"
    )
    assert collect_alerts() == {2: 15, 3: 1, 4: 10}


@pytest.mark.parametrize("stop_after", ["scans", "collection_rounds"])
def test_late_payment_merges_existing_collection_rounds(spark, tmp_path, stop_after):
    def at_hour(hour: int, microsecond: int = 0) -> datetime:
        return datetime(2024, 3, 10, hour, 0, 0, microsecond)

    harness = StreamHarness(spark, tmp_path, "collection_rounds")
    first_batch = [
        make_paid_payment(1, at_hour(0)),
        make_paid_payment(2, at_hour(4)),
        make_paid_payment(3, at_hour(6, 1)),
    ]
    first_batch += [make_paid_payment(4, at_hour(5), delivery_qr_code=" ")]
    harness.deliver(first_batch)
    assert collection_rounds(harness.job).count() == 3
    late_payment = make_paid_payment(
        5, at_hour(2), delivery_qr_code="same ", amount=None
    )
    harness.deliver([*first_batch, late_payment], stop_after=stop_after)
    expected = [
        ("same", at_hour(0), at_hour(4), 3, 20),
        ("same", at_hour(6, 1), at_hour(6, 1), 1, 10),
    ]
    assert collect_multiset(collection_rounds(harness.job)) == collect_multiset(
        expected
    )

    day_before = datetime(2024, 3, 9, 22)
    harness.deliver([late_payment, make_paid_payment(6, day_before)])
    expected[0] = ("same", day_before, at_hour(4), 4, 30)
    assert collect_multiset(collection_rounds(harness.job)) == collect_multiset(
        expected
    )


@pytest.mark.parametrize(
    ("name", "result", "others"),
    [
        ("collection_rounds", "collection_rounds", ["scans"]),
        ("hourly_collections", "hourly_totals", ["counted"]),
        ("unpaid_order_alerts", "shortfalls", ["dues", "receipts"]),
    ],
)
def test_batch_with_very_late_row_skips_unaffected_files(
    spark, tmp_path, name, result, others
):
    def deliver_batch(hours: list[int], id_offset: int) -> None:
        timestamps = {
            hour: datetime(2024, 1, 1) + timedelta(hours=hour) for hour in hours
        }
        orders = [
            {"id": h, "order_date": ts, "order_amount_to_pay": 50}
            for h, ts in timestamps.items()
        ]
        payments = [
            make_paid_payment(2 * h + id_offset, ts, shop_order_id=h)
            for h, ts in timestamps.items()
        ]
        harness.deliver(*[orders, payments][-len(STREAMS[name][0]) :])

    def list_files(table: str) -> list[str]:
        return Table(spark, f"{harness.job.folder}/{table}").files

    harness = StreamHarness(spark, tmp_path, name)
    harness.job = replace(harness.job, compact_every=50)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        deliver_batch(list(range(0, 17_520, 5)), id_offset=0)
    files_before = list_files(result)
    for table in (result, *others):
        assert len(list_files(table)) == 8
        for file in list_files(table)[1:-1]:
            corrupt_parquet_pages(Path(harness.job.folder, table, file))

    deliver_batch([5, 17_515, 17_516], id_offset=1)
    assert set(files_before) - set(list_files(result)) == {
        files_before[0],
        files_before[-1],
    }


def test_alerts_cache_only_required_columns(spark, tmp_path, monkeypatch):
    original_cached = runner.cached
    cached_columns = set()

    def spy_on_cached(batch_df):
        cached_columns.update(batch_df.columns)
        return original_cached(batch_df)

    monkeypatch.setattr(runner, "cached", spy_on_cached)
    harness = StreamHarness(spark, tmp_path, "unpaid_order_alerts")
    order = {"id": 1, "order_date": "2024-03-01", "order_amount_to_pay": 20}
    harness.deliver([order], [make_paid_payment(1, shop_order_id=1)])
    assert "amount" in cached_columns and not cached_columns & {
        "invoice_number",
        "net_sales",
        "till_id",
    }
    alerts_df = read_unpaid_alerts(harness.job, date(2024, 4, 1))
    assert collect_dict(alerts_df, "shop_order_id", "shortfall") == {1: 10}
