from starload.operators.keys import assign_surrogate_keys
from tests.builders import executed_plan, make_df, collect_dict


def test_assigns_surrogate_keys_without_window_or_join(spark):
    ids = [None, None, *range(-100, 0), *[0] * 200, *range(1, 300, 3)]
    keyed_df = assign_surrogate_keys(
        make_df(spark, "id bigint", zip(ids[::-1])), "key", "id", after=10
    )
    plan = executed_plan(keyed_df)
    assert "Window" not in plan and "Join" not in plan
    assert collect_dict(keyed_df, "key", "id") == dict(enumerate(ids, start=11))
