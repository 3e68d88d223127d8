import pytest

from starload import Table, TextMode
from starload.errors import SchemaMismatchError
from starload.operators.append import LEADING_ROWS, append_derived, append_new
from tests.builders import (
    collect_multiset,
    with_read_counter,
    files_under,
    make_df,
    collect_dict,
    settings,
)


@pytest.mark.parametrize("small_batch", [False, True])
def test_keeps_in_batch_duplicates_and_always_appends_null_ids(
    spark, tmp_path, small_batch
):
    table = Table(spark, tmp_path)
    counts = [
        append_new(
            table, make_df(spark, "id bigint", zip(ids)), "id", small_batch=small_batch
        )
        for ids in ([1, None], [1, 2, 2, None], [3, None], [0, 1, 2, 4, 4])
    ]
    assert counts == [2, 3, 2, 3]
    assert collect_multiset(table.read()) == collect_multiset(
        zip([0, 1, 2, 2, 3, 4, 4, None, None, None])
    )


@pytest.mark.parametrize(
    ("mode", "added"), [(TextMode.RELAXED, 1), (TextMode.EXACT, 3)]
)
def test_string_id_matching_respects_text_mode(spark, tmp_path, mode, added):
    table = Table(spark, tmp_path)
    append_new(table, make_df(spark, "id string", zip(["a", ""])), "id")
    batch = make_df(spark, "id string", zip(["a", "A ", " a", "  "]))
    assert append_new(table, batch, "id", text_mode=mode) == added


def test_columns_are_matched_by_name(spark, tmp_path):
    table = Table(spark, tmp_path)
    append_new(table, make_df(spark, "id bigint, n bigint", [(1, 10)]), "id")
    append_new(table, make_df(spark, "N bigint, id bigint", [(20, 2)]), "id")
    assert collect_dict(table.read(), "id", "n") == {1: 10, 2: 20}


@pytest.mark.parametrize(
    ("columns", "problem"),
    [
        ("id bigint", "n is missing"),
        ("id bigint, n int", "n is int, not bigint"),
        ("id bigint, n bigint, x int", "x is not expected"),
    ],
)
def test_rejects_batch_with_schema_mismatch(spark, tmp_path, columns, problem):
    table = Table(spark, tmp_path)
    append_new(table, make_df(spark, "id bigint, n bigint", [(1, 10)]), "id")
    with pytest.raises(SchemaMismatchError, match=problem):
        append_new(table, make_df(spark, columns, []), "id")


def test_nothing_is_written_without_new_rows(spark, tmp_path):
    table = Table(spark, tmp_path)
    assert append_new(table, spark.range(0), "id") == 0
    assert files_under(tmp_path) == set()
    append_new(table, spark.range(3), "id")
    files_before = files_under(tmp_path)
    assert append_new(table, spark.range(3), "id") == 0
    assert (
        append_derived(table, spark.range(9), "id", lambda df: df.filter("id < 3")) == 0
    )
    assert files_under(tmp_path) == files_before


def test_append_derived_returns_written_row_count(spark, tmp_path):
    table = Table(spark, tmp_path)
    append_new(table, spark.range(3), "id")
    assert append_derived(table, spark.range(5), "id", lambda df: df.union(df)) == 4


def test_initial_load_scans_full_batch_once(spark, tmp_path):
    batch, rows_read = with_read_counter(spark.range(200_000, numPartitions=1))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        table = Table(spark, tmp_path)
        lookup_df = spark.range(50)
        assert (
            append_derived(table, batch, "id", lambda df: df.join(lookup_df, "id"))
            == 50
        )
    assert rows_read.value < 1.5 * 200_000


def test_initial_load_skips_empty_result_but_appends_matching_last_row(spark, tmp_path):
    table = Table(spark, tmp_path)
    batch = spark.range(-2 * LEADING_ROWS, 1, numPartitions=1)
    assert append_derived(table, batch.limit(0), "id", lambda df: df) == 0
    assert append_derived(table, batch, "id", lambda df: df.filter("id > 0")) == 0
    assert files_under(tmp_path) == set()
    assert append_derived(table, batch, "id", lambda df: df.filter("id = 0")) == 1


def test_surrogate_keys_continue_from_stored_max_across_writers(spark, tmp_path):
    append_new(Table(spark, tmp_path), spark.range(5, 7), "id", surrogate_key="key")
    append_new(Table(spark, tmp_path), spark.range(4, 8), "id", surrogate_key="key")
    Table(spark, tmp_path).append(make_df(spark, "id bigint, key bigint", [(0, 50)]))
    append_new(Table(spark, tmp_path), spark.range(2), "id", surrogate_key="key")
    stored_df = Table(spark, tmp_path).read()
    assert collect_dict(stored_df, "id", "key") == {
        5: 1,
        6: 2,
        4: 3,
        7: 4,
        0: 50,
        1: 51,
    }


@pytest.mark.parametrize("copies", [1, 2])
def test_large_batch_with_int_ids_gets_consecutive_surrogate_keys(
    spark, tmp_path, copies
):
    table = Table(spark, tmp_path)
    for ids in ([7], list(range(300)) * copies):
        append_new(table, make_df(spark, "id int", zip(ids)), "id", surrogate_key="key")
    expected_ids = [7, *sorted([i for i in range(300) if i != 7] * copies)]
    assert collect_dict(table.read(), "key", "id") == dict(
        enumerate(expected_ids, start=1)
    )
