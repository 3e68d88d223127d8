import pytest
from pyspark.sql import functions as F

from starload import Table
from starload.errors import AmbiguousChangeError
from starload.operators.append import append_new
from starload.operators.merge import merge
from starload.operators.update import update_from
from starload.sources.folder import Folder
from tests.builders import collect_multiset, files_under, make_df, collect_dict

NAME_SCHEMA = "k int, name string"
ROW_SCHEMA = f"id int, {NAME_SCHEMA}"


@pytest.fixture
def table(spark, tmp_path) -> Table:
    """Return a table with two data files, where only the first contains key 1."""
    table = Table(spark, tmp_path)
    table.append(
        make_df(
            spark, ROW_SCHEMA, [(1, 1, None), (2, 1, "old"), (3, 1, "NEW ")]
        ).coalesce(1)
    )
    table.append(
        make_df(
            spark, ROW_SCHEMA, [(4, 2, "kept"), (5, 3, "kept"), (6, None, None)]
        ).coalesce(1)
    )
    return table


def test_update_fills_and_overwrites_values_but_ignores_source_nulls(
    spark, table, tmp_path
):
    updates_df = make_df(
        spark, NAME_SCHEMA, [(1, "new"), (1, "new"), (1, None), (2, None), (None, "x")]
    )
    first_file, second_file = table.files
    assert update_from(table, updates_df, "k", ["name"]) == 2
    expected = {1: "new", 2: "new", 3: "NEW ", 4: "kept", 5: "kept", 6: None}
    assert collect_dict(table.read(), "id", "name") == expected
    assert second_file in table.files and first_file not in table.files

    files_before = files_under(tmp_path)
    assert update_from(table, updates_df, "k", ["name"]) == 0
    assert files_under(tmp_path) == files_before


def test_update_rejects_conflicting_values_for_same_key(spark, table, tmp_path):
    files_before = files_under(tmp_path)
    with pytest.raises(AmbiguousChangeError, match="k 0"):
        update_from(
            table,
            make_df(spark, NAME_SCHEMA, [(1, "a"), (0, "a"), (0, "b")]),
            "k",
            ["name"],
        )
    assert files_under(tmp_path) == files_before


def test_update_failure_before_commit_leaves_table_unchanged(
    spark, table, tmp_path, monkeypatch
):
    def fail_publish(*args):
        raise OSError("stopped")

    rows_before = collect_multiset(table.read())
    updates_df = make_df(spark, NAME_SCHEMA, [(1, "a"), (2, "b")])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "publish_text", fail_publish)
        update_from(table, updates_df, "k", ["name"])
    reopened = Table(spark, tmp_path)
    assert collect_multiset(reopened.read()) == rows_before
    assert update_from(reopened, updates_df, "k", ["name"]) == 4
    assert reopened.read().count() == 6


def test_merge_inserts_updates_and_deletes_together(spark, table, tmp_path):
    changes = [(1, 9, "set", False), (2, 9, "old", None), (3, 9, "x", True)]
    changes += [(7, 9, "new", False), (8, 9, "never", True), (None, 9, "no id", False)]
    changes = make_df(spark, f"{ROW_SCHEMA}, gone boolean", changes)
    unaffected_file = table.files[1]

    def run_merge():
        return merge(
            table, changes, ["id"], update=["name"], delete_where=F.col("gone")
        )

    assert run_merge()._asdict() == {"inserted": 2, "updated": 1, "deleted": 1}
    merged_rows = [(1, 1, "set"), (2, 1, "old"), (7, 9, "new"), (None, 9, "no id")]
    assert collect_multiset(table.read()) == collect_multiset(
        [*merged_rows, (4, 2, "kept"), (5, 3, "kept"), (6, None, None)]
    )
    assert unaffected_file in table.files

    files_before = files_under(tmp_path)
    assert run_merge() == (0, 0, 0)
    assert files_under(tmp_path) == files_before


def test_merge_rejects_multiple_changes_for_same_key(spark, table):
    with pytest.raises(AmbiguousChangeError):
        merge(
            table,
            make_df(spark, ROW_SCHEMA, [(1, 1, "a"), (1, 1, "b")]),
            ["id"],
            update=["name"],
        )


def test_merge_preserves_and_never_reuses_surrogate_keys(spark, tmp_path):
    table = Table(spark, tmp_path)
    append_new(
        table,
        make_df(spark, NAME_SCHEMA, [(5, "a"), (6, "b")]),
        "k",
        surrogate_key="key",
    )
    options = {
        "update": ["name"],
        "delete_where": F.isnull("name"),
        "surrogate_key": "key",
    }
    merge(table, make_df(spark, NAME_SCHEMA, [(6, None)]), ["k"], **options)
    merge(table, make_df(spark, NAME_SCHEMA, [(5, "c"), (1, "d")]), ["k"], **options)
    assert collect_multiset(table.read()) == collect_multiset(
        [(1, 5, "c"), (3, 1, "d")]
    )
