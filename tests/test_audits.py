"""Test the audits on small edge-case inputs with hand-computed expected results.

All people, receipts and badge QR codes are synthetic test data.
"""

from datetime import date

from starload.quality import held_back, orders, payments, rule_impact, sources
from tests.builders import collect_multiset, collect_dict, make_source
from tests.small_business import FIRST_DAY
from tests.test_reports import make_orders, make_paid_payments


def test_flags_duplicate_invoice_within_center_even_if_first_order_is_rejected(spark):
    valid_fields = {
        "order_date": "2024-01-02",
        "net_sales": 1,
        "order_amount_to_pay": 1,
    }
    invoices = [(1, "A"), (1, "a "), (2, "A"), (1, " "), (1, ""), (77, "A")]
    rows = make_orders("dist_center_id invoice_number", *invoices)
    rows = [valid_fields | row | {"distributor_shop_id": 1} for row in rows]
    rows[0] |= {"net_sales": None, "order_delivery_date": "2024-01-01 23:59:59"}
    rows[2] |= {"order_delivery_date": "2024-01-02"}
    result = orders.validate_orders(
        spark, make_source(spark, **FIRST_DAY | {"shop_orders": rows})
    )
    assert collect_dict(result.filter("NOT accepted"), "shop_order_id", "problems") == {
        1: "missing_amount,delivered_before_ordered",
        2: "repeated_invoice",
        6: "unknown_center",
    }


def test_drift_treats_deleted_order_as_zero_and_ignores_status_formatting(spark):
    stored_orders = make_orders(
        "order_status net_sales", ("Paid", 10), ("Paid", 20), ("Paid", None)
    )
    changes = make_orders(
        "shop_order_id changed_at is_deleted order_status net_sales",
        (1, "2024-02-01", True, None, None),
        (2, "2024-02-01", False, "PAID ", 21),
        (3, "2024-02-01", False, None, 5),
    )
    source = make_source(spark, shop_orders=stored_orders, shop_order_changes=changes)
    assert orders.stale_order_drift(spark, source).collect() == [
        (None, None, 3, 1, 1, 0, -4, 0)
    ]


def test_reports_first_exclusion_reason_per_center(spark):
    result = rule_impact.excluded_center_impact(spark, make_source(spark, **FIRST_DAY))
    assert collect_multiset(
        result, "dist_center_id", "reason", "order_count"
    ) == collect_multiset(
        [
            (2, "tech", 1),
            (3, "no_name", 0),
            (4, "no_principal", 0),
            (5, "no_distributor", 0),
        ]
    )


def test_exact_text_mode_changes_center_signup_and_payment_counts(spark):
    result = rule_impact.text_match_mode_impact(spark, make_source(spark, **FIRST_DAY))
    assert collect_multiset(result) == collect_multiset(
        [("relaxed", 1, 2, 5, 2, 3), ("exact", 2, 1, 4, 1, 2)]
    )


def test_held_back_payments_report_unresolved_references(spark):
    result = held_back.held_back_payments(spark, make_source(spark, **FIRST_DAY))
    assert collect_multiset(
        result, "shop_transaction_id", "order_problem", "agent_problem"
    ) == collect_multiset(
        [(4, "unknown", None), (5, None, "holder_without_center"), (6, None, "missing")]
    )


def test_payment_stays_in_backlog_until_order_arrival_date(spark):
    tables = FIRST_DAY | {
        "shop_orders": make_orders(
            "synced_at", ("2024-02-01 23:59:59",), ("2024-02-03",)
        ),
        "shop_order_transactions": make_paid_payments(
            "shop_order_id amount delivery_qr_code synced_at",
            *[(order_id, 10**order_id, "same", "2024-02-01") for order_id in (1, 2, 3)],
        ),
    }
    assert collect_multiset(
        held_back.held_back_backlog_daily(spark, make_source(spark, **tables))
    ) == collect_multiset(
        [(date(2024, 2, 1), 3, 1, 2, 1_100), (date(2024, 2, 3), 0, 1, 1, 1_000)]
    )


def test_fanout_overcounts_only_when_badge_holders_have_different_names(spark):
    result = payments.payment_fanout_audit(spark, make_source(spark, **FIRST_DAY))
    assert collect_multiset(result) == collect_multiset(
        [("same", 2, 1, 1, 10, 1, 0), ("shared", 2, 2, 1, 20, 2, 20)]
    )


def test_duplicate_payments_use_earliest_dated_payment_as_original(spark):
    rows = make_paid_payments(
        "shop_order_id amount transaction_id created_date",
        (1, 5, "R1", None),
        (1, 5, "r1 ", "2024-01-01 00:00:01.999999"),
        (1, 5, "R1", "2024-01-01"),
        (1, "5.0001", "R1", "2024-01-01"),
        (1, 5, " ", "2024-01-01"),
        (1, 5, " ", "2024-01-01"),
    )
    result = payments.duplicate_payments(
        spark, make_source(spark, shop_order_transactions=rows)
    )
    assert collect_multiset(result) == collect_multiset(
        [(1, 3, 1, 5, None), (2, 3, 1, 5, 1)]
    )


def test_exact_one_day_lag_is_not_late_and_id_watermark_uses_only_prior_days(spark):
    rows = make_orders(
        "id order_date synced_at",
        (5, "2024-01-01", "2024-01-02"),
        (4, "2024-01-01", "2024-01-02 00:00:00.5"),
        (3, None, "2024-01-09"),
        (6, "2024-01-09 00:00:00.5", "2024-01-09"),
    )
    result = sources.late_arrival_report(spark, make_source(spark, shop_orders=rows))
    assert collect_multiset(result.drop("table_name")) == collect_multiset(
        [
            (date(2024, 1, 2), 2, 0, 1, 0, 86_400, 0),
            (date(2024, 1, 9), 2, 1, 0, 0, -1, 1),
        ]
    )
