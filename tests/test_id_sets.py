import random

import pytest

from starload.operators import id_sets
from starload.operators.id_sets import IdSet, pack_ids
from starload.operators.ranges import MAX_RANGES, occupied_ranges
from starload.sources.scratch import materialize
from tests.builders import collect_multiset, executed_plan, make_df

BOUNDARY_IDS = [-(2**63), -65, -64, -1, 0, 63, 64, 2**63 - 1]


def make_ids_df(spark, ids):
    return make_df(spark, "id bigint", zip(ids))


@pytest.mark.parametrize("broadcast_bits", [20, 2])
def test_set_difference_matches_python_sets(spark, monkeypatch, broadcast_bits):
    monkeypatch.setattr(id_sets, "BROADCAST_BITS", broadcast_bits)
    rng = random.Random(0)
    incoming_ids = {*BOUNDARY_IDS, *rng.sample(range(-500, 500), 300)}
    existing_ids = {*rng.sample(range(-500, 500), 600), 2**63 - 2} - set(BOUNDARY_IDS)
    table_df = materialize(make_ids_df(spark, [*(incoming_ids | existing_ids), None]))

    incoming_df = make_ids_df(spark, incoming_ids)
    existing_df = make_ids_df(spark, [*existing_ids, *existing_ids, None])
    expected = collect_multiset(zip(incoming_ids - existing_ids))
    with IdSet.kept(incoming_df, "id", without=existing_df) as new_ids:
        assert (new_ids.size, new_ids.is_regular, new_ids.has_null) == (
            len(expected),
            True,
            False,
        )
        assert (
            collect_multiset(new_ids.ids())
            == collect_multiset(new_ids.pick(table_df))
            == expected
        )


@pytest.mark.parametrize(
    ("ids", "measures"),
    [
        ([], (0, True, False)),
        ([5, 5], (1, False, False)),
        ([5, None], (1, False, True)),
    ],
)
def test_detects_duplicates_and_nulls(spark, ids, measures):
    id_set = IdSet.of(make_ids_df(spark, ids), "id")
    assert (id_set.size, id_set.is_regular, id_set.has_null) == measures


def test_consecutive_ids_are_packed_and_range_filter_is_pushed_down(spark):
    assert pack_ids([(spark.range(6_400), "id", None)]).count() == 100
    filtered_df = IdSet.of(spark.range(64, 128), "id").pick(
        materialize(spark.range(1_000))
    )
    assert "GreaterThanOrEqual(id,64), LessThanOrEqual(id,127)" in executed_plan(
        filtered_df
    )


def test_outlier_id_does_not_widen_range_of_recent_ids(spark):
    id_set = IdSet.of(make_ids_df(spark, [70, *range(99_000, 99_100)]), "id")
    assert spark.range(100_000).filter(id_set.is_near).count() == 4 * 64


def test_sparse_ids_are_covered_within_max_ranges(spark):
    ids = [i**3 - 2**40 for i in range(10_000)] + [2**62]
    ranges = occupied_ranges(make_ids_df(spark, [*ids, None]))
    assert len(ranges) == MAX_RANGES and ranges[-1] == (2**62, 2**62)
    assert all(any(low <= value <= high for low, high in ranges) for value in ids)
