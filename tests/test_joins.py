import pytest
from pyspark.sql import functions as F

from starload.operators import history
from starload.operators.history import apply_latest_edits, as_of_join
from starload.operators.joins import attach, flag_matches, having, lacking, lookup
from starload.sources.scratch import materialize
from tests.builders import (
    collect_multiset,
    executed_plan,
    make_df,
    collect_dict,
    settings,
)

LARGE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def test_null_keys_never_match_and_duplicate_rows_are_preserved(spark):
    left_df = make_df(spark, "k bigint", zip([1, 2, 2, None]))
    right_df = make_df(spark, "id bigint, v string", [(1, "a"), (None, "n")])
    join_keys = {"key": "id", "by": "k"}
    assert collect_multiset(attach(left_df, right_df, **join_keys)) == collect_multiset(
        [(1, "a")]
    )
    assert collect_multiset(lookup(left_df, right_df, **join_keys)) == collect_multiset(
        [(1, "a"), (2, None), (2, None), (None, None)]
    )
    assert collect_multiset(
        having(left_df, right_df.union(right_df), **join_keys)
    ) == collect_multiset([(1,)])
    assert collect_multiset(
        lacking(left_df, right_df, **join_keys)
    ) == collect_multiset([(2,), (2,), (None,)])
    assert collect_multiset(
        flag_matches(left_df, right_df, **join_keys, name="f"), "f"
    ) == collect_multiset(zip([True, False, False, False]))


@pytest.mark.parametrize("join", [lookup, attach, having, lacking])
def test_skew_join_applies_between_aggregations_on_join_key(spark, join):
    left_df = spark.range(60_000).selectExpr(
        "nullif(IF(id % 3 = 0, 0, id), 1) AS k", "xxhash64(id) v"
    )
    right_df = spark.range(1_000).selectExpr("nullif(id, 1) AS k").groupBy("k").count()
    with settings(spark, LARGE_JOIN_CONF):
        result_df = (
            join(left_df, right_df, "k", skewed=True)
            .groupBy("k")
            .agg(F.max(F.struct("*")))
        )
        result_df.collect()
    assert "skew=true" in executed_plan(result_df)


def test_plain_join_pushes_down_key_filter_and_preserves_partitioning(spark):
    payments_df = materialize(spark.range(100).selectExpr("id % 20 AS order_id"))
    orders_df = materialize(spark.range(20))
    with settings(spark, LARGE_JOIN_CONF):
        joined_df = attach(
            payments_df.filter("order_id >= 15"), orders_df, "id", by="order_id"
        )
        plan = executed_plan(joined_df.groupBy("order_id").count())
    assert "GreaterThanOrEqual(id,15)" in plan
    assert plan.count("Exchange") == 2


def test_applies_latest_edit_including_nulls(spark):
    df = make_df(spark, "id bigint, v string", [(1, "own"), (2, "own"), (3, "own")])
    edits = [(9, 1, 1, "early"), (5, 1, 2, "tied"), (6, 1, 2, "won")]
    edits += [(7, 2, 1, None), (8, 4, 1, "unknown row")]
    edits = make_df(
        spark, "id bigint, row_id bigint, changed_at int, v string", edits * 2
    )
    edited_df = apply_latest_edits(df, edits, "row_id", ["v"])
    assert collect_dict(edited_df, "id", "v") == {1: "won", 2: None, 3: "own"}


def test_as_of_join_matches_brute_force_search(spark):
    keys = [1, 1, 1, 2, 3, None]
    rows = [(i, keys[i % 6], None if i % 17 == 0 else i * 7 % 50) for i in range(300)]
    events = [(keys[i % 6], i * 11 % 40 + 5, i) for i in range(200) if i % 6 != 4]
    joined_df = as_of_join(
        make_df(spark, "id bigint, k int, t int", rows),
        make_df(spark, "k int, at int, event bigint", events),
        "k",
        time="t",
        row_id="id",
        name="last",
    )

    def find_latest_event(key, time):
        candidates = (
            []
            if None in (key, time)
            else [e for e in events if e[0] == key and e[1] <= time]
        )
        return max(candidates)[2] if candidates else None

    assert collect_dict(joined_df, "id", "last.event") == {
        row_id: find_latest_event(key, time) for row_id, key, time in rows
    }


def test_unedited_rows_bypass_join_for_large_edit_sets(spark, monkeypatch):
    monkeypatch.setattr(history, "FEW_EDITED", 2)
    ids = [None, 3, 4, *range(-70, 200)]
    new_values = {-65: "a", 3: "b", 64: None, 999: "c"}
    df = make_df(spark, "id bigint, v string", [(row_id, "own") for row_id in ids])
    edits = [
        (1, row_id, 1, value)
        for row_id, value in [*new_values.items(), (None, "of no row")]
    ]
    edits = make_df(spark, "id bigint, row_id bigint, changed_at int, v string", edits)
    with settings(spark, LARGE_JOIN_CONF):
        edited_df = apply_latest_edits(df, edits, "row_id", ["v"])
        assert "Union" in executed_plan(edited_df).partition("Exchange")[0]
        assert collect_multiset(edited_df) == collect_multiset(
            (row_id, new_values.get(row_id, "own")) for row_id in ids
        )
