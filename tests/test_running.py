import random
from datetime import datetime, timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from starload.operators.keys import assign_surrogate_keys
from starload.operators.running import (
    add_running_aggregates,
    running_count,
    running_max,
    running_sum,
)
from tests.builders import collect_multiset, make_df, collect_dict, settings


@pytest.mark.parametrize(
    ("count", "partitions"), [(0, 8), (30, 8), (700, 8), (3_000, 70)]
)
def test_running_aggregates_match_python_reference(spark, count, partitions):
    rng = random.Random(count)
    timestamps = [
        None,
        *(datetime(2024, 3, 10, 2) + timedelta(microseconds=i) for i in range(4)),
    ]
    groups = ["hot"] * 12 + [None] * 6 + ["", 'q"\n', "é"] + list("abcdefg")
    amounts = [None, -5, 0, 3, 8]
    rows = [
        (rng.choice(groups), rng.choice(timestamps), i, rng.choice(amounts))
        for i in range(count)
    ]
    aggregates = {
        "n": running_count(),
        "sum": running_sum("v"),
        "top": running_max("id"),
        "top_before": running_max("id", include_row=False),
    }
    with settings(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        input_df = make_df(spark, "g string, t timestamp_ntz, id bigint, v int", rows)
        actual = collect_multiset(
            add_running_aggregates(input_df, aggregates, ["t", "id"], ["g"]),
            "id",
            *aggregates,
        )

    expected = []
    rows.sort(key=lambda row: (repr(row[0]), row[1] or datetime.min, row[2]))
    for _, group_rows in groupby(rows, key=lambda row: row[0]):
        total, max_id = 0, None
        for row_number, (_, _, row_id, value) in enumerate(group_rows, start=1):
            total = total + (value or 0)
            prev_max_id = max_id
            max_id = max(max_id or 0, row_id)
            expected.append((row_id, row_number, total, max_id, prev_max_id))
    assert actual == collect_multiset(expected)


@pytest.mark.parametrize(
    "ascending",
    [
        "double('-inf'), -1e-320, 0.1D + 0.2D, double('inf'), double('nan')",
        "NULL, -9999999999999999999999999.9999, 0.0001, 0.0002, 9999999999999999999999999.9999",
        "NULL, date'0001-01-01', date'1582-10-10', date'1900-01-01', date'9999-12-31'",
        "NULL, timestamp_ntz'0001', timestamp_ntz'1582-10-10', timestamp_ntz'9999-12-31 23:59:59'",
    ],
    ids=["doubles", "decimals", "dates", "times"],
)
def test_range_boundaries_are_exact_for_extreme_values(spark, ascending):
    value_expr = (
        f"get(array({ascending}), int(id * size(array({ascending})) / 1000)) AS v"
    )
    df = spark.range(1_000).selectExpr("id", value_expr)
    assert (
        add_running_aggregates(df, {"n": running_count()}, ["v", "id"])
        .filter("n != id + 1")
        .isEmpty()
    )


def test_single_group_with_tied_timestamps_is_spread_across_all_partitions(spark):
    df = spark.range(8_000).selectExpr("id", "1 AS g", "0 AS t")
    numbered_df = add_running_aggregates(df, {"n": running_count()}, ["t", "id"], ["g"])
    partition_counts = (
        numbered_df.groupBy(F.spark_partition_id()).agg(F.count("n")).collect()
    )
    assert len(partition_counts) == 8
    assert max(count for _, count in partition_counts) < 1_600


@pytest.mark.parametrize("partitions", [1, 7])
def test_surrogate_keys_follow_id_order_regardless_of_gaps_and_partitioning(
    spark, partitions
):
    ids = [-(2**63), 2**63 - 1, *range(200), *(3**power for power in range(6, 39))]
    random.Random(partitions).shuffle(ids)
    df = make_df(spark, "id bigint", zip(ids)).repartition(partitions)
    keyed_df = assign_surrogate_keys(df, "key", "id", after=2**40)
    assert collect_dict(keyed_df, "key", "id") == dict(
        enumerate(sorted(ids), start=2**40 + 1)
    )
