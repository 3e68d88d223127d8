import shutil

import pyarrow.parquet as pq
import pytest

from starload import Table
from starload.cli import main
from starload.sources.schemas import SOURCE_SCHEMAS
from tests.builders import make_arrow_table, collect_multiset, collect_dict
from tests.small_business import FIRST_DAY, NEXT_DAY


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``~`` to a directory containing both days' tables."""
    for day, tables in {"first": FIRST_DAY, "next": NEXT_DAY}.items():
        (tmp_path / day).mkdir()
        for name in SOURCE_SCHEMAS:
            arrow_table = make_arrow_table(name, tables.get(name, []))
            pq.write_table(arrow_table, tmp_path / day / f"{name}.parquet")
    return lambda command: main(
        [arg.replace("~", str(tmp_path)) for arg in command.split()], spark
    )


def test_refresh_maintain_compact_and_check(spark, run, tmp_path, capsys):
    assert run("refresh --source ~/first --warehouse ~/dwh --exclude Good") == 0
    assert "fact_shop_transactions|changed  |3" in capsys.readouterr().out
    centers = Table(spark, tmp_path / "dwh/dim_dist_center").read()
    assert collect_multiset(centers, "dist_center_id") == collect_multiset([(2,)])

    assert run("maintain upsert_shops --source ~/next --warehouse ~/dwh") == 0
    assert run("compact --warehouse ~/dwh --list-unused") == 0
    assert "dwh/dim_shop/data/" in capsys.readouterr().out
    shops = Table(spark, tmp_path / "dwh/dim_shop")
    assert collect_dict(shops.read(), "shop_id", "load_run")[0] == 2

    assert run("check --source ~/first --warehouse ~/dwh") == 0
    shutil.copytree(
        tmp_path / "dwh", tmp_path / "copy", ignore=shutil.ignore_patterns("dim_user")
    )
    assert run("diff --warehouse ~/dwh --against ~/copy --output ~/diff") == 1
    assert (
        pq.read_table(tmp_path / "diff")["difference"].to_pylist() == ["only_old"] * 2
    )
    shops.append(shops.read())
    assert run("check --source ~/first --warehouse ~/dwh") == 1


def test_refresh_exits_with_error_on_unreadable_warehouse(run, tmp_path):
    (tmp_path / "dwh/dim_dist_center/something else").mkdir(parents=True)
    assert run("refresh --source ~/first --warehouse ~/dwh") == 1


def test_report_applies_rule_options_and_writes_output(spark, run, tmp_path):
    assert (
        run("report rso_scorecard --source ~/first --officer-role 2 --output ~/a") == 0
    )
    assert collect_dict(
        spark.read.parquet(f"{tmp_path}/a"), "user_id", "order_count"
    ) == {1: 2, 3: 0}
    assert (
        run("report held_back_payments --source ~/next --apply-edits --output ~/b") == 0
    )
    assert collect_multiset(
        spark.read.parquet(f"{tmp_path}/b"), "shop_transaction_id"
    ) == collect_multiset([(6,)])
    assert (
        run("report user_names --source ~/first --as-of 2023-12-31 --output ~/c") == 0
    )
    assert spark.read.parquet(f"{tmp_path}/c").isEmpty()


def test_set_option_passes_job_parameters(spark, run, tmp_path):
    export_command = "report export_payment_mart --source ~/first --output ~/mart"
    for months, expected_count in [("2024-01-01", 0), ("2024-01-01,undated", 2)]:
        assert run(f"{export_command} --set months={months}") == 0
        assert (
            pq.read_table(tmp_path / "mart", partitioning=None).num_rows
            == expected_count
        )
    assert run(f"{export_command} --set month=2024-01-01") == 1

    settings = "--set loaded_at=2024-02-01 --set summary_table=~/summary"
    assert run(f"report approx_loaded_order_screen --source ~/first {settings}") == 0
    assert pq.read_table(tmp_path / "summary").num_rows == 1


def test_stream_processes_available_data_and_stops(spark, run, tmp_path):
    orders = spark.read.parquet(f"{tmp_path}/first/shop_orders.parquet")
    orders.write.parquet(f"{tmp_path}/in/shop_orders")
    assert run("stream load_orders --landing ~/in --state ~/state") == 1
    assert (
        run("stream load_orders --landing ~/in --state ~/state --warehouse ~/dwh") == 0
    )
    assert Table(spark, tmp_path / "dwh/fact_shop_orders").read().count() == 3


def test_help_includes_job_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["report", "--help"])
    assert (
        "order_settlement\n      Each order with what was collected"
        in capsys.readouterr().out
    )
