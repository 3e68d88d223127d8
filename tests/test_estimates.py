"""Compare approximate results with exact values computed in plain Python."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date
from decimal import Decimal

import pytest

from starload.estimates.active_shops import approx_active_shops
from starload.estimates.keys import approx_loaded_order_screen
from starload.estimates.payments import (
    QUANTILES,
    approx_payment_quantiles,
    payment_audit_sample,
)
from starload.operators import bloom
from starload.sources.scratch import materialize
from tests.builders import (
    executed_plan,
    files_under,
    collect_dict,
    make_source,
    watching_writes,
)
from tests.comparison import run_sql, sample_folder


def test_active_shops_are_counted_once_across_orders_months_and_centers(spark):
    activity = [
        (1, 1, range(9_000)),
        (1, 3, range(6_000, 20_000)),
        (2, 3, range(5)),
        (2, 4, [1, 1]),
    ]
    orders = [
        {"dist_center_id": center, "order_date": f"2024-0{month}-28", "shop_id": shop}
        for center, month, shops in activity
        for shop in shops
    ]
    orders += [{**orders[0], column: None} for column in orders[0]]
    result_rows = approx_active_shops(
        spark, make_source(spark, shop_orders=orders)
    ).collect()

    assert {(row.dist_center_id, row.order_month.month) for row in result_rows} == {
        (scope, month) for center, month, _ in activity for scope in (center, None)
    }
    for scope, month_start, order_count, monthly_count, trailing_count in result_rows:
        in_scope = [
            (month, shops)
            for center, month, shops in activity
            if scope in (center, None)
        ]
        shops_by_lag = [(month_start.month - month, shops) for month, shops in in_scope]
        monthly_shops = [
            shop for lag, shops in shops_by_lag if lag == 0 for shop in shops
        ]
        trailing_shops = {
            shop for lag, shops in shops_by_lag if 0 <= lag <= 2 for shop in shops
        }
        assert order_count == len(monthly_shops)
        assert (monthly_count, trailing_count) == pytest.approx(
            (len(set(monthly_shops)), len(trailing_shops)), rel=0.03
        )


@pytest.mark.parametrize("tables", ["sample", "messy"])
def test_quantiles_are_observed_amounts_within_rank_tolerance(
    spark, messy_folder, tables
):
    folder = messy_folder if tables == "messy" else sample_folder("sf0.1")
    payments_sql = """
        SELECT DISTINCT id, date_trunc('month', created_date)::DATE AS month,
               lower(rtrim(payment_type, ' ')) AS kind, amount
        FROM shop_order_transactions
        WHERE lower(rtrim(order_status, ' ')) = 'paid' AND amount IS NOT NULL AND month IS NOT NULL
        ORDER BY amount
    """
    amounts_by_group = defaultdict(list)
    for payment in run_sql(payments_sql, folder).to_pylist():
        amounts_by_group[payment["month"], payment["kind"]].append(payment["amount"])

    result_rows = approx_payment_quantiles(spark, folder).collect()
    assert len(result_rows) == len(amounts_by_group)
    for row in result_rows:
        amounts = amounts_by_group[row.payment_month, row.payment_type]
        count = len(amounts)
        tolerance = 0.002 * len(amounts) + 1
        assert row.payment_count == count
        assert (row.min_amount, row.max_amount) == (amounts[0], amounts[-1])
        for name, quantile in QUANTILES.items():
            min_rank = bisect_left(amounts, row[name]) + 1
            max_rank = bisect_right(amounts, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_amounts_beyond_double_precision_are_ranked_exactly_with_one_shuffle_per_write(
    spark,
):
    amounts = [9 * 10**14 + Decimal(i) / 10_000 for i in range(1, 501)]
    base_payment = {"order_status": "Paid", "created_date": "2024-01-01"}
    payments = [
        {**base_payment, "id": i, "amount": amount} for i, amount in enumerate(amounts)
    ]
    plans = []
    with watching_writes(lambda df: plans.append(executed_plan(df))):
        result_df = approx_payment_quantiles(
            spark, make_source(spark, shop_order_transactions=payments)
        )
    assert [amounts.index(amount) + 1 for amount in result_df.first()[-3:]] == [
        250,
        450,
        495,
    ]
    assert [plan.count("Exchange") for plan in plans] == [1, 1]
    assert "partial_percentile_approx" in plans[
        1
    ] and "SortMergeJoin" not in executed_plan(result_df)


@pytest.mark.parametrize("broadcast_shards", [0, 2])
def test_small_batch_reads_only_matching_bloom_filter_shards(
    spark, monkeypatch, broadcast_shards
):
    monkeypatch.setattr(bloom, "WORDS_PER_SHARD", 100)
    monkeypatch.setattr(bloom, "BROADCAST_SHARDS", broadcast_shards)
    bloom_df = materialize(bloom.build_bloom_filter(spark.range(0, 20_000, 2), "id"))
    batch_df = spark.range(19_900, 20_100).union(spark.range(-1, 1))
    flagged_df = bloom.might_contain(batch_df, bloom_df, "id", "maybe")
    positive_ids = {row.id for row in flagged_df.collect() if row.maybe}
    assert (
        positive_ids >= {0, *range(19_900, 20_000, 2)} and len(positive_ids) <= 51 + 3
    )
    assert "In(low, [0,19800])" in executed_plan(flagged_df)
    assert not broadcast_shards or "hashpartitioning" not in executed_plan(flagged_df)


@pytest.mark.parametrize(
    ("loaded", "spacing"), [(0, 1), (7, 1), (20_000, 1), (20_000, 2**47)]
)
def test_order_bloom_filter_is_compact_with_no_false_negatives(
    spark, tmp_path, loaded, spacing
):
    orders = [
        {
            "id": (i - 100) * spacing,
            "synced_at": "2024-01-01" if i < loaded else "2024-02-01",
        }
        for i in range(loaded + 10_000)
    ]
    source = make_source(spark, shop_orders=orders)
    flagged_df = approx_loaded_order_screen(spark, source, date(2024, 2, 1), tmp_path)
    counts_df = flagged_df.filter("maybe_loaded").groupBy("is_loaded").count()
    positive_counts = collect_dict(counts_df, "is_loaded", "count")
    assert positive_counts.get(True, 0) == loaded
    assert positive_counts.get(False, 0) <= 200
    assert flagged_df.dropna().count() == len(orders)
    parquet_files = [
        file for file in files_under(tmp_path) if file.suffix == ".parquet"
    ]
    assert sum(file.stat().st_size for file in parquet_files) <= 4 * loaded + 1_024


def test_sampling_point_on_boundary_selects_payment_ending_there(spark):
    base_payment = {"order_status": "Paid", "created_date": "2024-01-01"}
    amounts = ["49999.9999", "0.0001", "0.0001", "-5", "250000"]
    payments = [
        {**base_payment, "id": i, "amount": amount} for i, amount in enumerate(amounts)
    ]
    sample_df = payment_audit_sample(
        spark, make_source(spark, shop_order_transactions=payments)
    )
    assert collect_dict(sample_df, "shop_transaction_id", "hits") == {1: 1, 4: 2}
