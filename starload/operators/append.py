"""Incremental loading: append rows whose business id is not yet in the target.

The target's ids are the only state, so late-arriving rows are detected however old their ids, and
replaying a batch is idempotent. New ids are computed from as few columns as possible before the
full rows are selected from the batch. The batch must therefore be deterministic across reads.

Set ``small_batch`` when a batch contains only recent rows, as in streaming. Its id ranges are then
computed first, and target files outside them are skipped. Callers that already know the batch's
new ids can pass them as ``unstored``. ``marks`` are written to the target with the new rows.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager, nullcontext
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructType

from starload.functions.text import TextMode
from starload.operators.id_sets import IdSet
from starload.operators.joins import lacking
from starload.operators.keys import assign_surrogate_keys
from starload.operators.running import get_task_count
from starload.sources.frames import conform_to_schema
from starload.sources.scratch import cached
from starload.sources.target import Target

Transform = Callable[[DataFrame], DataFrame]

MIN_ROWS_PER_FILE = 100_000
# The emptiness check tries this many rows first, before falling back to the full batch.
LEADING_ROWS = 1_000


def append_new(
    target: Target,
    batch: DataFrame,
    business_id: str,
    *,
    complete: Transform | None = None,
    surrogate_key: str | None = None,
    text_mode: TextMode = TextMode.RELAXED,
    small_batch: bool = False,
    unstored: IdSet | None = None,
    marks: Mapping[str, int] | None = None,
) -> int:
    """Append the rows of ``batch`` whose id is not in ``target``, and return their count.

    Rows are not deduplicated within a batch, and a null id always counts as new. Columns are
    matched by name, and nothing is written unless there are new rows.

    Args:
        complete: a transform that produces the target's columns. It is applied only to new rows,
            to avoid unnecessary lookups, and must return one row per input row.
        surrogate_key: a key column to add, continuing from the target's maximum value, unless the
            target generates it.
        text_mode: how string ids are compared.

    Raises:
        SchemaMismatch: the columns to write do not match the target schema.
    """
    if complete is None:
        batch = _conform_to_target(batch, target, surrogate_key)
    with _find_new_rows(
        target, batch, business_id, text_mode, small_batch, unstored
    ) as new:
        if new.count == 0:
            return 0
        df = (
            _conform_to_target(complete(new.rows), target, surrogate_key)
            if complete
            else new.rows
        )
        if surrogate_key not in (None, target.generated_key):
            max_key = target.highest(surrogate_key)
            df = assign_surrogate_keys(
                df,
                surrogate_key,
                business_id,
                after=max_key,
                ids=new.ids,
                row_count=new.count,
            )
            target.append(df, {**(marks or {}), surrogate_key: max_key + new.count})
        else:
            # Rebalance to avoid small files when many input files each contribute a few new rows.
            needs_rebalance = target.exists and not small_batch
            target.append(df.hint("rebalance") if needs_rebalance else df, marks)
        return new.count


def append_derived(
    target: Target,
    batch: DataFrame,
    business_id: str,
    transform: Transform,
    *,
    small_batch: bool = False,
    unstored: IdSet | None = None,
    marks: Mapping[str, int] | None = None,
) -> int:
    """Apply ``transform`` to the new rows, append the result, and return its row count.

    The transform may expand a row into several or drop it, in which case it still counts as new in
    the next batch. Ids must be non-null integers.
    """
    if not target.exists:
        # A join shuffles its whole input even to fetch one row, and the write would repeat that.
        df = transform(batch)
        is_empty = transform(batch.limit(LEADING_ROWS)).isEmpty() and df.isEmpty()
        return 0 if is_empty else target.append_counted(df, marks)
    with _unstored_ids(target, batch, business_id, small_batch, unstored) as new_ids:
        if not new_ids.size:
            return 0
        with cached(transform(new_ids.pick(batch))) as df:
            if df.isEmpty():
                return 0
            count = df.count()
            target.append(
                df.coalesce(get_task_count(target.spark, count, MIN_ROWS_PER_FILE)),
                marks,
            )
            return count


def unstored_rows(target: Target, batch: DataFrame, business_id: str) -> DataFrame:
    """Return the rows :func:`append_new` would add, without writing them. Requires integer ids."""
    new_ids = IdSet.stored(batch, business_id, without=target.read())
    return _select_rows_by_ids(new_ids, batch, business_id).rows


class _NewRows(NamedTuple):
    """The new rows of a batch, a cheap DataFrame with each row's id, and the row count."""

    rows: DataFrame
    ids: DataFrame
    count: int

    @classmethod
    def counted(cls, df: DataFrame, business_id: str) -> Self:
        return cls(df, df.select(business_id), df.count())


@contextmanager
def _find_new_rows(
    target: Target,
    batch: DataFrame,
    business_id: str,
    text_mode: TextMode,
    small_batch: bool,
    unstored: IdSet | None,
) -> Iterator[_NewRows]:
    id_type = batch.schema[business_id].dataType
    if unstored and unstored.is_regular and not target.exists:
        yield _NewRows(batch, unstored.ids(), unstored.size)
    elif not target.exists:
        yield _NewRows.counted(batch, business_id)
    elif isinstance(id_type, IntegralType):
        with _unstored_ids(
            target, batch, business_id, small_batch, unstored
        ) as new_ids:
            yield _select_rows_by_ids(new_ids, batch, business_id)
    else:
        join_key = (
            text_mode.key(business_id)
            if id_type == StringType()
            else F.col(business_id)
        )
        existing_ids = target.read().select(join_key.alias(business_id)).distinct()
        with cached(
            lacking(batch, existing_ids, business_id, by=join_key, skewed=True)
        ) as new_df:
            yield _NewRows.counted(new_df, business_id)


def _select_rows_by_ids(new_ids: IdSet, batch: DataFrame, business_id: str) -> _NewRows:
    new_df = new_ids.pick(batch) if new_ids.size else batch.limit(0)
    if new_ids.is_regular:
        return _NewRows(new_df, new_ids.ids(), new_ids.size)
    if new_ids.has_null:
        new_df = new_df.union(batch.filter(F.isnull(business_id)))
    return _NewRows.counted(new_df, business_id)


def _unstored_ids(
    target: Target,
    batch: DataFrame,
    business_id: str,
    small_batch: bool,
    precomputed_ids: IdSet | None,
) -> AbstractContextManager[IdSet]:
    if precomputed_ids is not None:
        return nullcontext(precomputed_ids)
    target_df = target.read()
    if small_batch:
        target_df = target_df.filter(IdSet.of(batch, business_id).is_near)
    return IdSet.kept(batch, business_id, without=target_df)


def _conform_to_target(
    df: DataFrame, target: Target, surrogate_key: str | None
) -> DataFrame:
    if target.schema is None:
        return df
    expected_schema = StructType(
        [field for field in target.schema if field.name != surrogate_key]
    )
    return conform_to_schema(df, expected_schema, f"batch for {target.name}")
