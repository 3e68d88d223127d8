import pytest

from starload import Warehouse
from starload.plans import facts, star
from starload.plans.loads import Run
from starload.plans.replay import ReplayConfig, make_parallel_step
from tests.builders import (
    executed_plan,
    settings,
    make_source,
)
from tests.small_business import FIRST_DAY, FIRST_DAY_COUNTS


def counts(report) -> list[int]:
    return [step.rows_affected for step in report]


def test_parallel_step_propagates_load_failure(spark):
    def failing_load(run: Run) -> int:
        raise OSError("stopped")

    with pytest.raises(OSError, match="stopped"):
        ReplayConfig().perform(
            spark, make_source(spark), make_parallel_step(Run.load_agents, failing_load)
        )


def test_payments_are_deduplicated_without_extra_shuffle(spark, tmp_path):
    run = Run(make_source(spark, **FIRST_DAY), Warehouse.in_folder(spark, tmp_path))
    run.load_agents()
    run.load_orders()
    incoming_df = run.offered(star.FACT_SHOP_TRANSACTIONS)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        resolved_df = facts.resolve_payments(
            incoming_df.union(incoming_df), run.warehouse, run.rules
        )
        plan_after_last_join = executed_plan(resolved_df).partition("Join")[0]
        assert "Exchange" not in plan_after_last_join
        assert resolved_df.count() == FIRST_DAY_COUNTS[-1]
