"""Merge inserts, updates and deletes into a table.

Only files containing affected rows are rewritten, and all changes are committed atomically.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.errors import AmbiguousChangeError
from starload.functions.columns import first_matching_label
from starload.operators.keys import assign_surrogate_keys
from starload.sources.scratch import cached
from starload.sources.table import FILE_TAG, Table

log = logging.getLogger(__name__)

_ACTION = "_action"
_VALUES = "_values"


class MergeCounts(NamedTuple):
    inserted: int
    updated: int
    deleted: int


def merge(
    table: Table,
    changes: DataFrame,
    key: Sequence[str],
    *,
    update: Sequence[str],
    delete_where: Column | None = None,
    complete: Callable[[DataFrame], DataFrame] = lambda df: df,
    surrogate_key: str | None = None,
    marks: Mapping[str, int] | None = None,
) -> MergeCounts:
    """Merge ``changes``, one row per ``key``, into a table with a known schema.

    Rows with a new key are inserted. Only these get the next ``surrogate_key`` and are passed to
    ``complete`` to add the table's remaining columns. ``marks`` may supply high-water marks for
    those columns.

    Existing rows have their ``update`` columns overwritten if any differ; other columns are kept.
    Rows matching ``delete_where`` are deleted or never inserted. Keys and values are compared with
    exact, null-safe equality. Nothing is written if nothing changes.

    Raises:
        AmbiguousChangeError: multiple changes would affect one key. The table is left unchanged.
    """
    with cached(
        _classify_changes(table, changes, key, update, delete_where)
    ) as effective_changes:
        counts, file_tags = _summarise_changes(effective_changes, key)
        log.info(
            "%s: inserting %d, updating %d and deleting %d rows", table.name, *counts
        )
        if not any(counts):
            return counts

        action, inserts, new_marks = F.col(_ACTION), table.read().limit(0), {}
        if counts.inserted:
            new_marks = table.raised_marks(marks)
            insert_columns = [
                name for name in table.schema.names if name != surrogate_key
            ]
            inserts = complete(effective_changes.filter(action == "inserted")).select(
                insert_columns
            )
            if surrogate_key:
                (business_id,), max_key = key, table.highest(surrogate_key)
                inserts = assign_surrogate_keys(
                    inserts,
                    surrogate_key,
                    business_id,
                    after=max_key,
                    row_count=counts.inserted,
                )
                new_marks[surrogate_key] = max_key + counts.inserted
            else:
                inserts = table.in_order(inserts)
        matched_changes = effective_changes.filter(action != "inserted")
        matched_changes = matched_changes.select(
            *key, _ACTION, F.struct(*update).alias(_VALUES)
        )
        updated_columns = {
            name: F.when(action == "updated", F.col(_VALUES)[name]).otherwise(
                F.col(name)
            )
            for name in update
        }

        def apply_changes(df: DataFrame) -> DataFrame:
            retained_df = _null_safe_join(df, matched_changes, key, "left").filter(
                ~action.eqNullSafe("deleted")
            )
            return (
                retained_df.withColumns(updated_columns)
                .select(df.columns)
                .unionByName(inserts)
            )

        table.rewrite(file_tags, apply_changes, new_marks)
    return counts


def describe_merge(
    before_df: DataFrame, after_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return the post-merge rows with their ``old`` values of ``columns`` and ``merge_action``."""
    old_values = before_df.select(key, F.struct(*columns).alias("old"))
    actions = {
        "inserted": F.isnull("old"),
        "updated": F.col("old") != F.struct(*columns),
    }
    return after_df.join(old_values, key, "left").withColumn(
        "merge_action", first_matching_label(actions, "unchanged")
    )


def replace_rows(
    table: Table,
    key: Sequence[str],
    stale_df: DataFrame,
    replacements: DataFrame,
    marks: Mapping[str, int] | None = None,
) -> None:
    """Delete ``stale_df``, a subset of ``table.read_tagged()``, and insert ``replacements``."""
    file_tags = stale_df.agg(F.collect_set(FILE_TAG)).first()[0] if table.exists else ()

    def apply_replacements(df: DataFrame) -> DataFrame:
        retained_df = _null_safe_join(df, stale_df.select(*key), key, "left_anti")
        return retained_df.unionByName(table.in_order(replacements))

    if file_tags or marks or not replacements.isEmpty():
        table.rewrite(file_tags, apply_replacements, marks)


def _classify_changes(
    table: Table,
    changes: DataFrame,
    key: Sequence[str],
    update: Sequence[str],
    delete_where: Column | None,
) -> DataFrame:
    """Label each change with its action and the existing row's file tag, dropping no-ops."""
    existing_df = table.read_tagged().select(
        *key, FILE_TAG, F.struct(*update).alias(_VALUES)
    )
    is_new = F.isnull(_VALUES)
    is_changed = F.struct(*update) != F.col(_VALUES)
    is_delete = F.lit(False) if delete_where is None else delete_where.eqNullSafe(True)
    action = first_matching_label(
        {
            "inserted": is_new & ~is_delete,
            "deleted": ~is_new & is_delete,
            "updated": ~is_new & is_changed,
        }
    )
    classified_df = _null_safe_join(changes, existing_df, key, "left").withColumn(
        _ACTION, action
    )
    return classified_df.filter(F.isnotnull(_ACTION)).drop(_VALUES)


def _summarise_changes(
    effective_changes: DataFrame, key: Sequence[str]
) -> tuple[MergeCounts, list[int]]:
    """Return the row count per action and the tags of the affected files."""
    count_exprs = [
        F.count_if(F.col(_ACTION) == action) for action in MergeCounts._fields
    ]
    key_count, file_tags, *counts = effective_changes.agg(
        F.count_distinct(F.struct(*key)), F.collect_set(FILE_TAG), *count_exprs
    ).first()
    if key_count < sum(counts):
        raise AmbiguousChangeError(f"several changes have the same {', '.join(key)}")
    return MergeCounts(*counts), file_tags


def _null_safe_join(
    left_df: DataFrame, right_df: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join on ``key`` using null-safe equality."""
    aliases = {name: f"_other_{name}" for name in key}
    conditions = [F.equal_null(name, alias) for name, alias in aliases.items()]
    return left_df.join(right_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
