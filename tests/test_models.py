"""Check that models beat naive baselines on holdout data, avoid leakage and handle edge cases."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from starload import Source
from starload.models.anomalies import payment_anomaly_scores
from starload.models.delivery_time import DeliveryTimeModel, delivery_time_estimate
from starload.models.late_payment import LatePaymentModel, late_payment_risk
from starload.models.sales_forecast import center_sales_forecast
from starload.models.zones import shop_delivery_zones
from tests.builders import collect_dict, make_source
from tests.comparison import run_sql, sample_folder


@pytest.fixture(scope="module")
def sample(spark) -> Source:
    return Source.from_parquet(spark, sample_folder("sf0.01"))


def query_sample_data(sql: str) -> pd.DataFrame:
    return run_sql(sql, sample_folder("sf0.01")).to_pandas()


def nullify_columns(df, condition: str, *columns: str):
    return df.withColumns(
        {name: F.expr(f"IF({condition}, NULL, {name})") for name in columns}
    )


def test_late_orders_score_higher_risk_without_target_leakage(spark, sample, tmp_path):
    scored_pdf = late_payment_risk(spark, sample, model_path=str(tmp_path)).toPandas()
    late_count = scored_pdf.was_late.sum()
    on_time_count = (~scored_pdf.was_late).sum()
    u_statistic = (
        scored_pdf.risk.rank()[scored_pdf.was_late].sum()
        - late_count * (late_count + 1) / 2
    )
    assert u_statistic / (late_count * on_time_count) > 0.63

    expected_risks = pytest.approx(
        dict(zip(scored_pdf.shop_order_id, scored_pdf.risk)), abs=1e-6
    )
    holdout_filter = "order_date >= '2025-07-01'"
    outcome_columns = ["amount_paid", "order_status", "order_delivery_date"]
    orders_df = nullify_columns(sample["shop_orders"], holdout_filter, *outcome_columns)
    payments_df = sample["shop_order_transactions"].where("created_date < '2025-07-01'")
    masked_source = sample.replacing(
        shop_orders=orders_df, shop_order_transactions=payments_df
    )
    assert (
        collect_dict(late_payment_risk(spark, masked_source), "shop_order_id", "risk")
        == expected_risks
    )
    loaded_model = LatePaymentModel.load(spark, str(tmp_path))
    rescored_df = loaded_model.score(
        orders_df.where(f"{holdout_filter} AND order_amount_to_pay > 0")
    )
    assert collect_dict(rescored_df, "id", "risk") == expected_risks


def test_delivery_estimates_beat_median_baseline_without_target_leakage(
    spark, sample, tmp_path
):
    scored_pdf = delivery_time_estimate(
        spark, sample, model_path=str(tmp_path)
    ).toPandas()
    median_hours = query_sample_data("""
        SELECT median(epoch(order_delivery_date - order_date)) / 3600 FROM shop_orders
        WHERE order_delivery_date >= order_date AND order_delivery_date < '2025-07-01'
    """).iloc[0, 0]
    mae = (scored_pdf.actual_hours - scored_pdf.predicted_hours).abs().mean()
    assert mae < 0.75 * (scored_pdf.actual_hours - median_hours).abs().mean()

    order_time_columns = ["id", "dist_center_id", "order_date", "original_net_sales"]
    orders_df = (
        sample["shop_orders"]
        .where("order_date >= '2025-07-01'")
        .select(*order_time_columns)
    )
    rescored_df = DeliveryTimeModel.load(spark, str(tmp_path)).score(orders_df)
    expected = dict(zip(scored_pdf.shop_order_id, scored_pdf.predicted_hours))
    assert collect_dict(rescored_df, "id", "predicted_hours") == pytest.approx(expected)


def test_multi_year_delivery_times_are_not_clipped(spark):
    slow_delivery = {"order_date": "2022-01-01", "order_delivery_date": "2024-01-01"}
    orders = [{"id": i, **slow_delivery} for i in range(3)] + [
        {"id": 9, "order_date": "2025-08-01"}
    ]
    (prediction,) = delivery_time_estimate(
        spark, make_source(spark, shop_orders=orders)
    ).collect()
    assert prediction.predicted_hours == pytest.approx(730 * 24)


def test_forecast_beats_seasonal_naive_baseline_without_lookahead(spark, sample):
    def run_forecast(source: Source) -> pd.DataFrame:
        return (
            center_sales_forecast(spark, source)
            .sort("dist_center_id", "sales_date")
            .toPandas()
        )

    forecast_pdf = run_forecast(sample)
    forecast_pdf["weekday"] = [day.isoweekday() for day in forecast_pdf.sales_date]
    last_week_pdf = query_sample_data("""
        SELECT dist_center_id, isodow(order_date) AS weekday, sum(net_sales)::DOUBLE AS repeated
        FROM shop_orders WHERE order_date >= '2025-11-24' AND order_date < '2025-12-01' GROUP BY ALL
    """)
    baseline = forecast_pdf.merge(last_week_pdf, how="left").repeated.fillna(0)
    actual = forecast_pdf.actual_sales.astype(float)
    squared_error = ((actual - forecast_pdf.forecast_sales) ** 2).sum()
    assert squared_error < min(
        0.8 * ((actual - baseline) ** 2).sum(), (actual**2).sum()
    )

    training_source = sample.replacing(
        shop_orders=sample["shop_orders"].where("order_date < '2025-12-01'")
    )
    assert np.allclose(
        run_forecast(training_source).forecast_sales, forecast_pdf.forecast_sales
    )


def test_forecast_reproduces_constant_weekly_seasonality(spark):
    mondays = [
        datetime(2025, 11, 24) - timedelta(weeks=weeks_ago) for weeks_ago in range(100)
    ]
    orders = [
        {"dist_center_id": 1, "order_date": day, "net_sales": 700} for day in mondays
    ]
    forecast_df = center_sales_forecast(
        spark, make_source(spark, shop_orders=orders), days=7
    )
    daily_forecasts = [
        row.forecast_sales for row in forecast_df.sort("sales_date").collect()
    ]
    assert daily_forecasts == pytest.approx([700, 0, 0, 0, 0, 0, 0], rel=0.02)


@pytest.mark.parametrize("tables", ["sample", "messy", "one spot", "lattice"])
def test_zones_converge_and_are_no_worse_than_grid_baseline(
    spark, sample, messy_folder, tables
):
    lattice = [
        {"id": i, "lat": 1.0 + i // 18, "lon": 1.0 + i % 18} for i in range(18 * 18)
    ]
    source = {
        "sample": sample,
        "messy": messy_folder,
        "one spot": make_source(
            spark, shops=[{"id": i, "lat": 0.1, "lon": 0.7} for i in range(9)]
        ),
        "lattice": make_source(spark, shops=lattice),
    }[tables]
    zones_pdf = shop_delivery_zones(spark, source).toPandas()
    coords = zones_pdf[["lat", "lon"]]
    centroids = zones_pdf[["zone_lat", "zone_lon"]].to_numpy()
    assert zones_pdf.zone_id.between(0, 35).all()
    assert np.allclose(
        coords.groupby(zones_pdf.zone_id).transform("mean"),
        centroids,
        rtol=0,
        atol=1e-6,
    )

    assigned_sq_dists = ((coords.to_numpy() - centroids) ** 2).sum(axis=1)
    all_sq_dists = (
        (coords.to_numpy()[:, None] - np.unique(centroids, axis=0)) ** 2
    ).sum(axis=2)
    assert (assigned_sq_dists <= all_sq_dists.min(axis=1)).mean() >= 0.98
    grid_cells = (
        (6 * (coords - coords.min()) // (coords.max() - coords.min()))
        .fillna(0)
        .clip(upper=5)
    )
    grid_residuals = coords - coords.groupby(
        [grid_cells.lat, grid_cells.lon]
    ).transform("mean")
    assert assigned_sq_dists.sum() <= (grid_residuals**2).sum().sum() + 1e-9


def test_injected_anomalies_rank_first_with_expected_reasons(spark):
    # QR codes and till IDs are made up for this test.
    def make_payment(
        payment_id: int, entity_id: int, amount: int, hour: int = 12
    ) -> dict:
        key_fields = {
            "shop_order_id": entity_id,
            "delivery_qr_code": f"QR-{entity_id}",
            "till_id": f"T{entity_id}",
        }
        event_fields = {
            "created_date": datetime(2024, 5, 1, hour),
            "order_status": "Paid",
        }
        return {"id": payment_id, "amount": amount, **key_fields, **event_fields}

    normal_payments = [
        make_payment(i, i % 2, 100 ** (1 + i % 2) + i, 10 + i % 5)
        for i in range(3, 300)
    ]
    anomalies = [
        make_payment(0, 0, 10_000),
        make_payment(1, 1, 10_000, hour=3),
        make_payment(2, 7, 1_000),
    ]
    source = make_source(
        spark,
        shop_order_transactions=normal_payments + anomalies,
        shop_orders=[
            {"id": entity_id, "distributor_shop_id": entity_id} for entity_id in (0, 1)
        ],
        app_users=[
            {"id": entity_id, "qr_code": f"qr-{entity_id}"} for entity_id in (0, 1)
        ],
    )
    top_df = payment_anomaly_scores(spark, source).where("review_rank <= 3")
    reasons = collect_dict(top_df, "shop_transaction_id", "main_reason")
    assert [reasons[i].split("_")[0] for i in range(3)] == ["amount", "hour", "unknown"]


def test_noon_payment_is_top_anomaly_for_till_active_around_midnight(spark):
    timestamps = [
        datetime(2024, 5, 1, 23, 30) + timedelta(seconds=15 * i) for i in range(240)
    ]
    base_payment = {"order_status": "Paid", "amount": 100, "till_id": "T1"}
    payments = [
        {"id": i, "created_date": timestamp, **base_payment}
        for i, timestamp in enumerate([*timestamps, datetime(2024, 5, 1, 12)])
    ]
    scores_df = payment_anomaly_scores(
        spark, make_source(spark, shop_order_transactions=payments)
    )
    top_anomaly = scores_df.where("review_rank = 1").first()
    assert (top_anomaly.shop_transaction_id, top_anomaly.main_reason) == (
        240,
        "hour_for_till",
    )


PREDICTION_COLUMNS = "risk predicted_hours forecast_sales suggested_shop_id suggested_order_id confidence"
