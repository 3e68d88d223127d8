"""Edge-case tests for each report, using small inputs and hand-computed expected results.

All people, shops and QR codes here are made up for the tests.
"""

from datetime import date, datetime
from decimal import Decimal

from starload.reports import receivables, sales, shops, takings
from tests.builders import collect_multiset, collect_dict, make_source
from tests.small_business import FIRST_DAY, make_rows

JANUARY = date(2024, 1, 1)


def make_orders(columns: str, *rows: tuple) -> list[dict]:
    """Build rows with sequential IDs starting at 1, unless IDs are provided."""
    return [
        {"id": i, **row} for i, row in enumerate(make_rows(columns, *rows), start=1)
    ]


def make_paid_payments(columns: str, *rows: tuple) -> list[dict]:
    """Build two copies of each payment row, with the status defaulting to paid."""
    return [{"order_status": "PAID ", **row} for row in make_orders(columns, *rows)] * 2


def test_rollup_keeps_orders_of_excluded_centers_and_counts_distinct_shops(spark):
    orders = make_orders(
        "dist_center_id shop_id order_date net_sales",
        (1, 7, "2024-01-31 23:59:59", 10),
        (1, 7, None, None),
        (2, 7, "2024-01-01", 5),
    )
    result_df = sales.sales_rollup(
        spark, make_source(spark, **FIRST_DAY | {"shop_orders": orders})
    )
    assert collect_multiset(
        result_df.filter("depth IN (0, 1, 4)").drop("original_net_sales")
    ) == collect_multiset(
        [
            (0, None, None, None, None, 3, 1, 15),
            (1, "tea", None, None, None, 2, 1, 10),
            (1, None, None, None, None, 1, 1, 5),
            (4, "tea", "good", 1, JANUARY, 1, 1, 10),
            (4, "tea", "good", 1, None, 1, 1, 0),
            (4, None, None, None, JANUARY, 1, 1, 5),
        ]
    )


def test_sales_trend_uses_seven_day_window_and_resets_month_to_date(spark):
    orders = make_orders(
        "dist_center_id order_date net_sales",
        (1, "2024-01-25 23:59", 10),
        (1, "2024-02-08", -3),
    )
    result_df = sales.center_daily_sales_trend(
        spark, make_source(spark, shop_orders=orders)
    )
    series = [row[4:] for row in result_df.sort("sales_date").collect()]
    assert series == [(10, 0, 10)] * 7 + [(0, 10, 0)] * 7 + [(-3, 0, -3)]


def test_top_shops_breaks_ties_by_id_and_computes_share_over_all_known_shops(spark):
    columns = "dist_center_id order_date distributor_shop_id net_sales"
    orders = make_orders(
        columns, *[(1, "2024-03-31 23:59", shop, 4) for shop in range(12, 0, -1)]
    )
    distributor_shops = [{"id": shop, "shop_name": f"S{shop}"} for shop in range(1, 12)]
    source = make_source(spark, shop_orders=orders, distributor_shops=distributor_shops)
    expected = [
        (1, JANUARY, shop, shop, f"S{shop}", 1, 4, 1 / 11) for shop in range(1, 11)
    ]
    assert collect_multiset(
        sales.top_shops_per_center(spark, source)
    ) == collect_multiset(expected)


def test_lead_time_percentiles_use_whole_minutes_and_nearest_rank(spark):
    deliveries = ["00:00:00", "00:01:59", "00:07:00", "02:00:00"]
    deliveries = [
        *(f"2024-01-01 {time}" for time in deliveries),
        None,
        "2023-12-31 23:59:59",
    ]
    orders = make_orders(
        "order_date order_delivery_date", *[("2024-01-01", d) for d in deliveries]
    )
    orders[0] |= {"net_sales": 3, "original_net_sales": 4}
    orders[1] |= {"original_net_sales": 100}
    result_df = sales.delivery_lead_times(spark, make_source(spark, shop_orders=orders))
    assert result_df.collect() == [(None, JANUARY, 6, 1, 1, 4, 1, 120, 0.75)]


def test_rso_scorecard_attributes_shops_to_enrolling_officer(spark):
    distributor_shops = make_rows("id induction_rso_id", (1, 1), (2, 1), (3, 3))
    orders = make_orders(
        "distributor_shop_id net_sales order_date",
        (1, 5, "2024-01-02"),
        (1, None, None),
        (3, 9, None),
    )
    tables = FIRST_DAY | {"distributor_shops": distributor_shops, "shop_orders": orders}
    assert collect_multiset(
        shops.rso_scorecard(spark, make_source(spark, **tables))
    ) == collect_multiset(
        [
            (1, "Ann Lee", 1, 2, 1, 2, 5, datetime(2024, 1, 2)),
            (2, None, 1, 0, 0, 0, 0, None),
        ]
    )


def test_signup_counts_as_placeholder_only_if_shop_code_has_no_real_id(spark):
    placeholder_id = "N000-000000-0"
    shop_rows = make_orders(
        "shop_code national_id area",
        ("A", placeholder_id, "North"),
        ("a ", "N-1", "NORTH "),
        ("B", placeholder_id, None),
        (None, "N-1", None),
    )
    users = make_orders("national_id", ("n-1",), (placeholder_id,), (placeholder_id,))
    result_df = shops.shop_signup_rates(
        spark, make_source(spark, shops=shop_rows, app_users=users)
    )
    assert collect_multiset(
        result_df.filter("breakdown IN ('area', 'total')").drop("shop_category")
    ) == collect_multiset(
        [
            ("area", "north", 2, 2, 0, 1),
            ("area", None, 2, 1, 1, 0.5),
            ("total", None, 4, 3, 1, 0.75),
        ]
    )


def test_cohorts_use_calendar_months_and_skip_months_without_orders(spark):
    orders = make_orders(
        "distributor_shop_id order_date net_sales",
        (1, "2024-01-31 23:59:59", 1),
        (1, "2024-02-01", 2),
        (1, "2024-02-02", None),
        (2, "2024-01-01", 4),
        (2, "2025-01-01", 8),
    )
    result_df = shops.shop_retention_cohorts(
        spark, make_source(spark, shop_orders=orders)
    )
    expected = [(0, 2, 2, 5, 1), (1, 2, 1, 2, 0.5), (12, 2, 1, 8, 0.5)]
    assert collect_multiset(result_df) == collect_multiset(
        (JANUARY, *row) for row in expected
    )


def test_shop_starting_on_class_boundary_gets_lower_class(spark):
    orders = make_orders("shop_id net_sales", (1, 80), (2, 15), (3, 5), (4, -50))
    orders[0]["order_date"] = "2025-12-31 23:59:59"
    source = make_source(
        spark, shop_orders=orders, shops=[{"id": i} for i in range(1, 6)]
    )
    assert collect_multiset(
        shops.shop_value_classes(spark, source)
    ) == collect_multiset(
        [
            (1, 1, 80, 1, 1, 80, "A"),
            (2, 1, 15, None, 2, 95, "B"),
            (3, 1, 5, None, 3, 100, "C"),
            (5, 0, 0, None, 4, 100, "none"),
            (4, 1, -50, None, 5, 50, "none"),
        ]
    )


def test_principal_overlap_counts_distinct_known_shops(spark):
    center_shop_pairs = [
        (1, 1),
        (1, 1),
        (1, 2),
        (2, 1),
        (2, 3),
        (1, 99),
        (2, 99),
        (3, 4),
    ]
    tables = FIRST_DAY | {
        "brand_principals": [{"id": i} for i in (1, 2, 3)],
        "dist_centers": make_orders(
            "distributor_id principal_id", (1, 1), (1, 2), (1, 3)
        ),
        "shop_orders": make_orders("dist_center_id shop_id", *center_shop_pairs),
    }
    result_df = shops.principal_shop_overlap(spark, make_source(spark, **tables))
    assert result_df.collect() == [(1, 2, 2, 2, 1, 1 / 3)]


def test_settlement_uses_full_decimal_precision(spark):
    orders = make_orders("order_amount_to_pay", *zip([10, 10, 10, 10, None, 0]))
    amounts = [(1, 10), (2, "9.9999"), (3, "10.0001"), (4, 3), (4, -3), (5, 1)]
    payments = make_paid_payments("shop_order_id amount", *amounts)
    source = make_source(spark, shop_orders=orders, shop_order_transactions=payments)
    actual = collect_dict(
        receivables.order_settlement(spark, source), "shop_order_id", "settlement"
    )
    expected = ["settled", "partial", "overpaid", "unpaid", "unknown", "settled"]
    assert actual == dict(enumerate(expected, start=1))


def test_order_enters_next_age_band_on_day_31_and_reopens_on_refund(spark):
    orders = make_orders(
        "order_date order_amount_to_pay", ("2024-01-01", 10), ("2023-12-31 23:59", 7)
    )
    payments = make_paid_payments(
        "shop_order_id created_date amount",
        (1, "2024-02-29 23:59:59", 10),
        (1, "2024-03-01", -2),
        (2, "2024-02-01", 7),
    )
    source = make_source(spark, shop_orders=orders, shop_order_transactions=payments)
    result_df = receivables.receivables_aging(spark, source).filter(
        "as_of_date < '2024-05-01'"
    )
    assert collect_multiset(
        result_df.selectExpr("month(as_of_date) m", "age_band", "open_amount")
    ) == collect_multiset(
        [(1, "0-30", 10), (1, "31-60", 7), (3, "61-90", 2), (4, "91+", 2)]
    )


def test_running_balance_sorts_orders_before_payments_at_same_timestamp(spark):
    columns = "id distributor_shop_id order_date order_amount_to_pay"
    orders = make_orders(columns, (9, 1, "2024-01-02", 10), (8, 1, None, 50))
    payments = make_paid_payments(
        "shop_order_id created_date amount", (9, "2024-01-02", 4), (8, "2024-01-01", 1)
    )
    source = make_source(spark, shop_orders=orders, shop_order_transactions=payments)
    result_df = receivables.shop_running_balance(spark, source)
    assert collect_multiset(
        result_df, "entry_number", "entry_type", "entry_id", "balance"
    ) == collect_multiset(
        [(1, "payment", 2, -1), (2, "order", 9, 9), (3, "payment", 1, 5)]
    )


def test_collections_for_shared_qr_code_are_attributed_to_first_agent_only(spark):
    payments = make_paid_payments(
        "shop_order_id delivery_qr_code payment_type amount",
        (11, "shared ", "CASH ", 10),
        (13, "SHARED", "Wallet", "-0.5"),
        (13, "SHARED", "Cash", None),
        (99, "SHARED", "Cash", 100),
    )
    source = make_source(spark, **FIRST_DAY | {"shop_order_transactions": payments})
    result_df = takings.agent_daily_collections(spark, source)
    assert result_df.collect() == [(5, None, 3, 2, Decimal("9.5"), 10, 1)]


def test_payment_mix_compares_with_previous_calendar_month(spark):
    payments = make_paid_payments(
        "created_date payment_type amount order_status",
        ("2024-01-31", "Cash", 30, "Paid"),
        ("2024-01-01", "cash ", 99, "Failed"),
        ("2024-01-01", None, 10, "Paid"),
        ("2024-02-01", None, -1, "Paid"),
        ("2024-03-01", "Cash", 5, "Paid"),
    )
    result_df = takings.payment_mix_monthly(
        spark, make_source(spark, shop_order_transactions=payments)
    )
    assert collect_multiset(result_df.drop("mfi_type")) == collect_multiset(
        [
            (JANUARY, "cash", 2, 1, 30, 0.5, 0.75, None),
            (JANUARY, None, 1, 1, 10, 1, 0.25, None),
            (date(2024, 2, 1), None, 1, 1, -1, 1, None, 10),
            (date(2024, 3, 1), "cash", 1, 1, 5, 1, 1, None),
        ]
    )
