"""Running aggregates over ordered rows, without shuffling an entire group to one task.

A window sorts each group in a single task, which fails when the group is the whole table or is
heavily skewed, such as one customer with a third of the rows. This module splits the rows into
range partitions (slices) of roughly equal size, regardless of group boundaries. The window is
evaluated per partition, and a group that spans partitions is offset by its earlier totals.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from starload.functions.columns import ColumnOrName, all_of, as_column
from starload.functions.money import zero_if_null

MIN_ROWS_PER_TASK_SETTING = "spark.starload.minRowsPerTask"
MIN_ROWS_PER_TASK = 20_000
MAX_ROWS_PER_TASK = 5_000_000
SAMPLES_PER_SLICE = 64

_SLICE = "_slice"
_LOSSLESS_FORMAT_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "mode": "FAILFAST",
}


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate that can be computed per partition and combined with preceding partitions."""

    value: Column
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]
    frame_end: int = Window.currentRow


def running_sum(value: ColumnOrName) -> RunningAggregate:
    """Define a cumulative sum that includes the current row and treats null as 0."""
    return RunningAggregate(
        zero_if_null(value), F.sum, lambda local, offset: local + zero_if_null(offset)
    )


def running_count() -> RunningAggregate:
    """Define a cumulative count, equivalent to a 1-based row number."""
    return running_sum(F.lit(1))


def running_max(value: ColumnOrName, *, include_row: bool = True) -> RunningAggregate:
    """Define a running maximum that ignores nulls. For timestamp-first structs, it is the latest."""
    return RunningAggregate(
        as_column(value), F.max, F.greatest, Window.currentRow if include_row else -1
    )


def get_task_count(
    spark: SparkSession, row_count: int, min_rows: int = MIN_ROWS_PER_TASK
) -> int:
    """Return the task count for ``row_count``, using all shuffle partitions if each gets enough rows."""
    effective_min_rows = int(spark.conf.get(MIN_ROWS_PER_TASK_SETTING, str(min_rows)))
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        1,
        min(shuffle_partitions, row_count // effective_min_rows),
        ceil(row_count / MAX_ROWS_PER_TASK),
    )


def add_running_aggregates(
    df: DataFrame,
    aggregates: Mapping[str, RunningAggregate],
    order_by: Sequence[str],
    group_by: Sequence[str] = (),
    *,
    outline: DataFrame | None = None,
    row_count: int | None = None,
    min_rows_per_task: int = MIN_ROWS_PER_TASK,
) -> DataFrame:
    """Add running ``aggregates`` per group, in ascending order with nulls first.

    ``df`` is scanned several times, so it should be materialized. Alternatively, pass ``outline``,
    a cheaper projection of the same rows with only the ordering, grouping and aggregated columns.
    Rows with equal sort keys stay in one partition, so end ``order_by`` with a unique column. A
    single partition is used if the row count is too small to parallelize.
    """
    outline = df if outline is None else outline
    row_count = outline.count() if row_count is None else row_count
    num_partitions = get_task_count(df.sparkSession, row_count, min_rows_per_task)
    if num_partitions == 1 and group_by:
        return _apply_window_aggregates(df, aggregates, order_by, group_by)
    if num_partitions == 1:
        single_partition_df = df.repartition(1).withColumn(
            _SLICE, F.spark_partition_id()
        )
        return _apply_window_aggregates(
            single_partition_df, aggregates, order_by, [_SLICE]
        ).drop(_SLICE)

    boundaries = _RangeBoundaries(
        outline.select(*group_by, *order_by), row_count, num_partitions
    )
    partitioned_df = boundaries.with_slice(df).repartitionById(
        num_partitions, F.col(_SLICE)
    )
    partial_df = _apply_window_aggregates(
        partitioned_df, aggregates, order_by, [*group_by, _SLICE]
    )
    return _add_partition_offsets(
        partial_df,
        boundaries.with_slice(outline),
        boundaries.slice_end(),
        aggregates,
        group_by,
    )


def add_row_numbers(
    df: DataFrame,
    name: str,
    order_by: Sequence[str],
    *,
    outline: DataFrame | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Add 1-based row numbers, with the same result as :func:`add_running_aggregates`.

    A sorted partition needs only the row counts of preceding ones, which avoids window buffering.
    """
    outline = df if outline is None else outline
    row_count = outline.count() if row_count is None else row_count
    num_partitions = get_task_count(df.sparkSession, row_count)
    if num_partitions == 1:
        return add_running_aggregates(
            df, {name: running_count()}, order_by, row_count=row_count
        )

    boundaries = _RangeBoundaries(outline.select(*order_by), row_count, num_partitions)
    sizes = dict(boundaries.with_slice(outline).groupBy(_SLICE).count().collect())
    offsets = list(
        accumulate((sizes.get(i, 0) for i in range(num_partitions)), initial=1)
    )
    offset = F.get(F.from_json(F.lit(str(offsets)), "array<bigint>"), F.col(_SLICE))
    # The lower 33 bits of this id hold the row index within the partition.
    row_index = F.monotonically_increasing_id().bitwiseAND(2**33 - 1)
    partitioned_df = boundaries.with_slice(df).repartitionById(
        num_partitions, F.col(_SLICE)
    )
    return (
        partitioned_df.sortWithinPartitions(*order_by)
        .withColumn(name, offset + row_index)
        .drop(_SLICE)
    )


def _apply_window_aggregates(
    df: DataFrame,
    aggregates: Mapping[str, RunningAggregate],
    order_by: Sequence[str],
    partition_by: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(*partition_by).orderBy(*order_by)

    def build_window_expr(agg: RunningAggregate) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, agg.frame_end)
        return agg.aggregate(agg.value).over(frame)

    return df.withColumns(
        {name: build_window_expr(agg) for name, agg in aggregates.items()}
    )


class _RangeBoundaries:
    """The inclusive upper bound of every range partition except the last.

    Boundaries come from a sample, which affects partition balance but not the results. They are
    computed once and embedded as literals, so a retried task assigns rows to the same partitions.
    """

    def __init__(self, sort_keys: DataFrame, row_count: int, num_partitions: int):
        sample = sort_keys.sample(
            min(1.0, num_partitions * SAMPLES_PER_SLICE / row_count), seed=0
        )
        sorted_sample = sample.agg(
            F.sort_array(F.collect_list(F.struct("*"))).alias("sample")
        )
        step = F.size("sample") / num_partitions
        boundaries = F.transform(
            F.sequence(F.lit(1), F.lit(num_partitions - 1)),
            lambda i: F.to_json(
                F.get("sample", (i * step).cast("int")), _LOSSLESS_FORMAT_OPTIONS
            ),
        )
        self._schema = sort_keys.schema
        self._as_json = sorted_sample.select(boundaries).first()[0]

    def with_slice(self, df: DataFrame) -> DataFrame:
        """Add each row's partition id by binary search over the boundaries, one bit per step."""
        sort_key = F.struct(*self._schema.names)
        id_prefix = F.col(_SLICE)
        df = df.withColumn(_SLICE, F.lit(0))
        for bit in reversed(range(len(self._as_json).bit_length())):
            midpoints = self._array(self._as_json[2**bit - 1 :: 2 ** (bit + 1)])
            is_above_midpoint = F.get(midpoints, id_prefix) < sort_key
            df = df.withColumn(
                _SLICE, 2 * id_prefix + F.when(is_above_midpoint, 1).otherwise(0)
            )
        return df

    def slice_end(self) -> Column:
        """Return the upper bound of the row's partition, or null for the last partition."""
        return F.get(self._array(self._as_json), F.col(_SLICE))

    def _array(self, boundaries: Sequence[str]) -> Column:
        return F.from_json(
            F.lit(f"[{','.join(boundaries)}]"),
            ArrayType(self._schema),
            _LOSSLESS_FORMAT_OPTIONS,
        )


def _add_partition_offsets(
    df: DataFrame,
    outline: DataFrame,
    upper_bound: Column,
    aggregates: Mapping[str, RunningAggregate],
    group_by: Sequence[str],
) -> DataFrame:
    """Combine per-partition aggregates with the same group's totals from preceding partitions.

    Only the group at a boundary can span partitions, so one row per partition is broadcast.
    """
    in_boundary_group = all_of(
        F.col(name).eqNullSafe(upper_bound[name]) for name in group_by
    )
    partition_totals = outline.groupBy(_SLICE).agg(
        *[
            agg.aggregate(F.when(in_boundary_group, agg.value)).alias(name)
            for name, agg in aggregates.items()
        ]
    )
    boundary_group = [upper_bound[name].alias(name) for name in group_by]
    window = Window.partitionBy(
        F.struct(upper_bound.isNull(), *boundary_group)
    ).orderBy(_SLICE)
    running_totals = [
        agg.aggregate(name).over(window).alias(name) for name, agg in aggregates.items()
    ]
    offsets = partition_totals.select(
        F.struct((F.col(_SLICE) + 1).alias(_SLICE), *boundary_group).alias("_into"),
        F.struct(*running_totals).alias("_carried"),
    )
    combined = {
        name: agg.combine(F.col(name), F.col("_carried")[name])
        for name, agg in aggregates.items()
    }
    return (
        df.join(
            F.broadcast(offsets), F.struct(_SLICE, *group_by) == F.col("_into"), "left"
        )
        .withColumns(combined)
        .drop(_SLICE, "_into", "_carried")
    )
