"""Update target rows from a mapping DataFrame."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starload.errors import AmbiguousChangeError
from starload.functions.columns import any_of
from starload.functions.text import TextMode
from starload.operators.joins import lookup
from starload.sources.scratch import cached
from starload.sources.target import CHANGED, Target


def update_from(
    target: Target,
    mapping: DataFrame,
    key: str,
    columns: Sequence[str],
    text_mode: TextMode = TextMode.RELAXED,
    among: Column | None = None,
) -> int:
    """Update ``columns`` from ``mapping`` and return the number of changed rows.

    The mapping must use the target's names for ``key`` and ``columns``; the key need not be unique
    in the target. A target value is replaced if it is null or differs from the mapped value. Nulls
    in the mapping are ignored, so values are never cleared. The update is atomic, and nothing is
    written if no row changes. ``among`` is a predicate that every mapped row must satisfy, and
    enables file skipping when searching for those rows.

    Raises:
        AmbiguousChangeError: the mapping has conflicting values for a key. The target is unchanged.
    """
    if not target.exists:
        return 0

    def is_stale(name: str) -> Column:
        current_value = F.col(name)
        new_value = F.col("_mapped")[name]
        if isinstance(target.schema[name].dataType, StringType):
            current_value = text_mode.key(current_value)
            new_value = text_mode.key(new_value)
        return new_value.isNotNull() & missing_or_different(current_value, new_value)

    def apply_updates(df: DataFrame) -> DataFrame:
        stale_flags = {name: is_stale(name) for name in columns}
        updated_cols = {
            name: F.when(stale_flags[name], F.col("_mapped")[name]).otherwise(
                F.col(name)
            )
            for name in columns
        }
        joined_df = lookup(df, updates.select(key, "_mapped"), key, skewed=True)
        is_changed = (
            any_of(stale_flags.values())
            if among is None
            else among & any_of(stale_flags.values())
        )
        return joined_df.withColumns({CHANGED: is_changed, **updated_cols}).drop(
            "_mapped"
        )

    with cached(_aggregate_mapping_by_key(mapping, key, columns)) as updates:
        ambiguous_key = updates.filter("_ambiguous").agg(F.min(key)).first()[0]
        if ambiguous_key is not None:
            raise AmbiguousChangeError(
                f"the mapping gives {key} {ambiguous_key!r} several values"
            )
        return target.update(apply_updates, columns)


def missing_or_different(current_value: Column, new_value: Column) -> Column:
    """Return true where the current value is null or differs from the new value."""
    return current_value.isNull() | (current_value != new_value)


def _aggregate_mapping_by_key(
    mapping: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    valid_df = mapping.filter(F.isnotnull(key) & any_of(map(F.isnotnull, columns)))
    return valid_df.groupBy(key).agg(
        F.struct(*[F.min(name).alias(name) for name in columns]).alias("_mapped"),
        any_of(F.min(name) != F.max(name) for name in columns).alias("_ambiguous"),
    )
