"""Helpers for joining a large DataFrame to a lookup table.

In each helper, ``key`` names the join key columns of ``table``, and ``by`` gives the corresponding
columns or expressions on ``rows`` when the names differ. Null keys never match.

These are plain joins, so key filters are pushed down to both scans and partitioning is reused.
Spark broadcasts a table it finds small enough, and otherwise splits skewed partitions across tasks,
unless an adjacent step groups by the same key. In that case, set ``skewed`` if the key can be hot,
such as a badge, so that the join gets its own shuffles.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.columns import ColumnOrName, as_column

JoinKey = str | Sequence[str]
JoinBy = ColumnOrName | Sequence[ColumnOrName] | None


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: JoinKey,
    by: JoinBy = None,
    *,
    skewed: bool = False,
) -> DataFrame:
    """Left join ``table``, adding its non-key columns, which are null for unmatched rows."""
    return _join(rows, table, key, by, "left", skewed)


def attach(
    rows: DataFrame,
    table: DataFrame,
    key: JoinKey,
    by: JoinBy = None,
    *,
    skewed: bool = False,
) -> DataFrame:
    """Inner join ``table``, adding its non-key columns and returning one row per match."""
    return _join(rows, table, key, by, "inner", skewed)


def having(
    rows: DataFrame,
    table: DataFrame,
    key: JoinKey,
    by: JoinBy = None,
    *,
    skewed: bool = False,
) -> DataFrame:
    """Return matched rows (left semi join). Deduplicate ``table`` first if keys repeat heavily."""
    return _join(rows, table.select(_as_list(key)), key, by, "left_semi", skewed)


def lacking(
    rows: DataFrame,
    table: DataFrame,
    key: JoinKey,
    by: JoinBy = None,
    *,
    skewed: bool = False,
) -> DataFrame:
    """Return unmatched rows (left anti join), including all rows with a null key."""
    return _join(rows, table.select(_as_list(key)), key, by, "left_anti", skewed)


def flag_matches(
    rows: DataFrame,
    table: DataFrame,
    key: JoinKey,
    by: JoinBy = None,
    *,
    name: str,
    skewed: bool = False,
) -> DataFrame:
    """Add a boolean column ``name`` indicating a match in ``table``, whose keys must be unique."""
    flagged_keys = table.select(*_as_list(key), F.lit(True).alias(name))
    return lookup(rows, flagged_keys, key, by, skewed=skewed).withColumn(
        name, F.isnotnull(name)
    )


def never_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join for ``explode`` output, which Spark estimates at its input's size."""
    return rows.hint("merge")


def _join(
    rows: DataFrame, table: DataFrame, key: JoinKey, by: JoinBy, how: str, skewed: bool
) -> DataFrame:
    key = _as_list(key)
    key_aliases = [f"_join_key_{i}" for i in range(len(key))]
    left_keys = [as_column(value) for value in (key if by is None else _as_list(by))]
    right_keys = [F.col(name) for name in key_aliases]
    if skewed:
        # coalesce(x, x) equals x but is opaque to the planner, which prevents this join from
        # sharing its partitioning on x with adjacent steps.
        left_keys, right_keys = (
            [F.coalesce(col, col) for col in side] for side in (left_keys, right_keys)
        )
    table = table.withColumnsRenamed(dict(zip(key, key_aliases)))
    conditions = [
        left == right for left, right in zip(left_keys, right_keys, strict=True)
    ]
    return rows.join(table, conditions, how).drop(*key_aliases)


def _as_list(columns: ColumnOrName | Sequence[ColumnOrName]) -> list:
    return list(columns) if isinstance(columns, (list, tuple)) else [columns]
