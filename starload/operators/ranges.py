"""Compute the value ranges a batch covers, for data skipping on a sorted table.

A single min/max range is not enough: one late-arriving row can extend it across the table's
entire history.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Limits on the rows collected to the driver and the ranges pushed down to a scan.
MAX_CELLS = 8192
MAX_RANGES = 32

Ranges = Sequence[tuple[int, int]]


def occupied_ranges(values_df: DataFrame) -> Ranges:
    """Return inclusive ranges covering a single integer column, split at its widest gaps."""
    cells = values_df.toDF("low").distinct().withColumn("high", F.col("low"))
    return cells_to_ranges(collect_cells(cells))


def collect_cells(cells: DataFrame, *group_keys: str) -> list[dict]:
    """Collect ``low``-to-``high`` cells, merging nearby ones until at most ``MAX_CELLS`` remain.

    Cells are only merged within the same ``group_keys``. All other columns are summed.
    """
    agg_functions = {"low": F.min, "high": F.max}
    agg_columns = [name for name in cells.columns if name not in group_keys]
    merged_df, shift = cells, 0
    while len(collected := merged_df.limit(MAX_CELLS + 1).toArrow()) > MAX_CELLS:
        shift += 8
        buckets = cells.groupBy(
            *group_keys, F.shiftright(F.col("low").cast("long"), shift)
        )
        merged_df = buckets.agg(
            *[agg_functions.get(name, F.sum)(name).alias(name) for name in agg_columns]
        )
    return collected.to_pylist()


def cells_to_ranges(cells: Sequence[dict], min_gap: int = 1) -> Ranges:
    """Merge collected cells into ranges, splitting only at the widest gaps above ``min_gap``."""
    intervals = sorted(
        (cell["low"], cell["high"]) for cell in cells if cell["low"] is not None
    )
    if not intervals:
        return []
    gaps = [
        (end, start)
        for (_, end), (start, _) in pairwise(intervals)
        if start - end > min_gap
    ]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
    )
    bounds = [
        intervals[0][0],
        *(bound for gap in widest_gaps for bound in gap),
        intervals[-1][1],
    ]
    return list(zip(bounds[::2], bounds[1::2]))


def overlaps(ranges: Ranges, start_col: str, end_col: str | None = None) -> Column:
    """Return whether ``start_col``, or the interval from it to ``end_col``, overlaps any range."""
    predicates = [
        f"`{end_col or start_col}` >= {low} AND `{start_col}` <= {high}"
        for low, high in ranges
    ]
    return F.expr(" OR ".join(predicates) or "false")


def floor_bound(bounds: Sequence[int], value: Column) -> Column:
    """Binary search ascending ``bounds`` for the largest one <= ``value``, or null if none is."""
    bounds_array = F.from_json(F.lit(str(list(bounds))), "array<bigint>")
    steps = F.lit([2**power for power in range(len(bounds).bit_length(), -1, -1)])

    def advance_index(index: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds_array, index + step) <= value, index + step
        ).otherwise(index)

    return F.get(bounds_array, F.aggregate(steps, F.lit(-1), advance_index))
