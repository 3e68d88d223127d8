"""Tests for warehouse maintenance and audit jobs, and the auxiliary tables they write."""

import shutil
from datetime import date

import pytest
from starload.maintenance.closing import month_end_close
from starload.maintenance.mart import export_payment_mart
from starload.plans.star import (
    DIM_DISTRIBUTOR_SHOP,
    DIM_SHOP,
    FACT_SHOP_ORDERS,
    FACT_SHOP_TRANSACTIONS,
)
from starload.quality.held_back import held_back_payments
from starload.quality.orders import ACCEPTED, QUARANTINE, validate_orders
from starload.quality.payments import source_warehouse_reconciliation
from starload.sources.operational import Source
from starload.sources.outputs import NULL_PARTITION
from tests.builders import collect_multiset, files_under, collect_dict, make_source
from tests.small_business import FIRST_DAY, NEXT_DAY


def test_held_back_payments_overwrites_previous_output(spark, tmp_path):
    for tables, expected_ids in [(FIRST_DAY, [4, 5, 6]), (NEXT_DAY, [6])]:
        held_back_payments(spark, make_source(spark, **tables), tmp_path)
        assert collect_multiset(
            spark.read.parquet(str(tmp_path)), "shop_transaction_id"
        ) == collect_multiset(zip(expected_ids))


def test_every_order_is_written_unchanged_as_accepted_or_quarantined(
    spark, messy_folder, tmp_path
):
    validate_orders(spark, messy_folder, tmp_path)
    accepted_df, quarantine_df = (
        spark.read.parquet(f"{tmp_path}/verdict={verdict}")
        for verdict in (ACCEPTED, QUARANTINE)
    )
    orders_df = Source.from_parquet(spark, messy_folder)["shop_orders"]
    assert collect_multiset(
        accepted_df.union(quarantine_df), *orders_df.columns
    ) == collect_multiset(orders_df)
    assert set(collect_multiset(accepted_df, "problems")) == {("",)}
    assert ("",) not in collect_multiset(quarantine_df, "problems")


def test_reexport_overwrites_only_requested_month_partitions(spark, tmp_path):
    def run_export(amount: int, payment_dates: list, months=None) -> dict:
        defaults = {
            "shop_order_id": 11,
            "order_status": "Paid",
            "delivery_qr_code": "SHARED",
        }
        rows = [
            {**defaults, "id": i, "amount": amount, "created_date": day}
            for i, day in enumerate(payment_dates)
        ]
        source = make_source(spark, **{**FIRST_DAY, "shop_order_transactions": rows})
        mart_df = export_payment_mart(spark, source, tmp_path, months)
        return collect_dict(mart_df, "payment_month", "amount_paid")

    may, june, july = (date(2024, month, 1) for month in (5, 6, 7))
    run_export(1, ["2024-05-31", "2024-06-01", None, "2024-07-04"])
    months = ["2024-05-01", "2024-06-01", "2024-07-01", NULL_PARTITION]
    partition_dirs = [tmp_path / f"payment_month={month}" for month in months]
    assert (
        sorted(path for path in tmp_path.iterdir() if path.is_dir()) == partition_dirs
    )
    june_files = files_under(partition_dirs[1])

    updated_totals = run_export(
        2, ["2024-05-31", "2024-06-01", None], months=[may, july, None]
    )
    assert updated_totals == {may: 2, june: 1, None: 2}
    assert (
        collect_dict(spark.read.parquet(str(tmp_path)), "payment_month", "amount_paid")
        == updated_totals
    )
    assert spark.read.parquet(*map(str, tmp_path.rglob("*.parquet"))).count() == 3
    assert (
        files_under(partition_dirs[1]) == june_files and not partition_dirs[2].exists()
    )


def test_closed_month_is_immutable(spark, tmp_path):
    def make_edit(edit_id: int, changed_at: str, synced_at: str, **columns) -> dict:
        timestamps = {
            "changed_at": f"2024-{changed_at}",
            "synced_at": f"2024-{synced_at}",
        }
        return {"id": edit_id, "shop_order_id": 1, **timestamps, **columns}

    def run_close(month: int | None) -> list[tuple]:
        source = make_source(spark, shop_orders=orders, shop_order_changes=edits * 2)
        journal_df = month_end_close(
            spark, source, month and date(2024, month, 1), tmp_path
        )
        select_exprs = [
            "month(posting_month)",
            "source_id",
            "posted_amount",
            "booked_amount",
        ]
        return sorted(journal_df.selectExpr(*select_exprs).collect())

    orders = [{"id": 1, "net_sales": 100, "synced_at": "2024-02-29 23:59:59"}]
    edits = [
        make_edit(1, "01-20", "01-20", net_sales=90),
        make_edit(2, "01-10", "03-01", net_sales=5),
        make_edit(3, "04-01", "04-01", is_deleted=True),
        make_edit(4, "04-01", "12-31", net_sales=70),
    ]
    assert run_close(3) == [(2, 1, 90, 90)]
    files_before = files_under(tmp_path)
    orders.append({"id": 2, "net_sales": 8, "synced_at": "2024-01-05"})
    assert run_close(3) == [(2, 1, 90, 90)] and files_under(tmp_path) == files_before
    assert run_close(None) == [
        (2, 1, 90, 90),
        (4, 1, -90, 0),
        (4, 2, 8, 8),
        (12, 1, 70, 70),
    ]
