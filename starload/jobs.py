"""Registry of jobs that can be run by name."""

from collections.abc import Callable, Collection, Sequence
from datetime import date
from inspect import signature

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starload.errors import StarloadError
from starload.estimates.active_shops import approx_active_shops
from starload.estimates.keys import approx_hot_join_keys, approx_loaded_order_screen
from starload.estimates.payments import approx_payment_quantiles, payment_audit_sample
from starload.identity.chains import shop_identity_groups, signup_link_distance
from starload.identity.nearby import nearby_duplicate_shops
from starload.maintenance.calendar import signup_calendar
from starload.maintenance.closing import month_end_close
from starload.maintenance.consolidation import consolidate_shops
from starload.maintenance.links import orders_with_link_in_force, shop_link_history
from starload.maintenance.mart import export_payment_mart
from starload.maintenance.orders import backfill_keys, merge_edits, update_agent_names
from starload.maintenance.shops import upsert_shops
from starload.models.anomalies import payment_anomaly_scores
from starload.models.delivery_time import delivery_time_estimate
from starload.models.late_payment import late_payment_risk
from starload.models.payment_orders import match_unapplied_payments
from starload.models.sales_forecast import center_sales_forecast
from starload.models.shop_links import suggest_shop_links
from starload.models.zones import shop_delivery_zones
from starload.plans.loads import Run
from starload.plans.rules import Rules
from starload.plans.stages import STAGES
from starload.plans.star import Warehouse
from starload.quality import held_back, orders, payments, rule_impact, sources
from starload.reports import receivables, sales, shops, takings
from starload.sources.operational import Source
from starload.sources.outputs import publish
from starload.streaming import alerts, collection_rounds, hourly, links, loads
from starload.streaming.runner import StreamJob, read_stream

MAINTENANCE_JOBS = {
    "repair_shop_keys": Run.repair_shop_keys,
    "backfill_order_keys": backfill_keys,
    "merge_order_edits": merge_edits,
    "update_agent_names": update_agent_names,
    "upsert_shops": upsert_shops,
    "consolidate_shops": consolidate_shops,
}

REPORTS = {
    job.__name__: job
    for job in (
        sales.sales_rollup,
        sales.center_daily_sales_trend,
        sales.top_shops_per_center,
        sales.delivery_lead_times,
        shops.rso_scorecard,
        shops.shop_signup_rates,
        shops.shop_retention_cohorts,
        shops.shop_value_classes,
        shops.principal_shop_overlap,
        receivables.order_settlement,
        receivables.receivables_aging,
        receivables.shop_running_balance,
        takings.agent_daily_collections,
        takings.payment_mix_monthly,
        signup_calendar,
        shop_link_history,
        orders_with_link_in_force,
        export_payment_mart,
        month_end_close,
        orders.validate_orders,
        orders.stale_order_drift,
        sources.source_column_profile,
        sources.source_orphan_report,
        sources.late_arrival_report,
        rule_impact.excluded_center_impact,
        rule_impact.text_match_mode_impact,
        held_back.held_back_payments,
        held_back.held_back_backlog_daily,
        payments.payment_fanout_audit,
        payments.duplicate_payments,
        shop_identity_groups,
        signup_link_distance,
        nearby_duplicate_shops,
        approx_active_shops,
        approx_payment_quantiles,
        approx_hot_join_keys,
        approx_loaded_order_screen,
        payment_audit_sample,
        late_payment_risk,
        delivery_time_estimate,
        center_sales_forecast,
        shop_delivery_zones,
        suggest_shop_links,
        match_unapplied_payments,
        payment_anomaly_scores,
        *STAGES,
    )
}

# Maps each streaming job to its input tables and the function that starts its query.
STREAMS = {
    "load_orders": ([loads.ORDERS], loads.load_orders),
    "load_payments": ([loads.ORDERS, loads.PAYMENTS], loads.load_payments),
    "repair_shop_keys": (["shop_link_changes"], links.repair_shop_keys),
    "hourly_collections": ([loads.PAYMENTS], hourly.total_by_hour),
    "unpaid_order_alerts": ([loads.ORDERS, loads.PAYMENTS], alerts.watch_unpaid_orders),
    "collection_rounds": ([loads.PAYMENTS], collection_rounds.track_collection_rounds),
}


def _parse_months(text: str) -> list[date | None]:
    return [
        None if month == "undated" else date.fromisoformat(month)
        for month in text.split(",")
    ]


# String parsers for job parameters, keyed by type annotation.
PARAMETER_PARSERS = {
    int: int,
    float: float,
    date: date.fromisoformat,
    date | None: date.fromisoformat,
    str | None: str,
    Collection[date | None] | None: _parse_months,
}


def run_report(
    name: str,
    source: Source,
    rules: Rules,
    output: str | None = None,
    assignments: Sequence[str] = (),
) -> DataFrame:
    """Run one of ``REPORTS``, and publish its result as Parquet at ``output`` if given.

    ``assignments`` set job-specific parameters, such as ``top=5`` or ``start=2026-03-01``.
    """
    job = REPORTS[name]
    kwargs = _filter_job_kwargs(job, rules=rules, output=output)
    kwargs.update(_parse_assignment(job, assignment) for assignment in assignments)
    result = job(source.spark, source, **kwargs)
    return publish(result, output) if output and "output" not in kwargs else result


def start_stream(
    name: str,
    job: StreamJob,
    landing_dir: str,
    warehouse: Warehouse | None,
    rules: Rules,
) -> StreamingQuery:
    """Start one of ``STREAMS``, reading files as they arrive in ``landing_dir``."""
    tables, start_fn = STREAMS[name]
    if warehouse is None and _filter_job_kwargs(start_fn, warehouse=None):
        raise StarloadError(f"{name} needs a warehouse")
    streams = [read_stream(job.spark, landing_dir, table) for table in tables]
    return start_fn(
        job, *streams, **_filter_job_kwargs(start_fn, warehouse=warehouse, rules=rules)
    )


def _filter_job_kwargs(job: Callable, **kwargs) -> dict:
    return {
        name: value
        for name, value in kwargs.items()
        if name in signature(job).parameters
    }


def _parse_assignment(job: Callable, assignment: str) -> tuple[str, object]:
    parsers = {
        parameter.name: PARAMETER_PARSERS[parameter.annotation]
        for parameter in signature(job).parameters.values()
        if parameter.annotation in PARAMETER_PARSERS
    }
    name, _, raw_value = assignment.partition("=")
    if name not in parsers:
        raise StarloadError(
            f"{job.__name__} takes {', '.join(parsers) or 'nothing'}, not {name}"
        )
    return name, parsers[name](raw_value)
