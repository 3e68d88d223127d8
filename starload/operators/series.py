"""Gap filling for daily time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.sources.scratch import materialize


def fill_missing_days(
    df: DataFrame, date_col: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Add a zero-filled row for each missing day between a group's first and last date.

    ``df`` must have one row per group and date, with no null keys. Other columns must be numeric.
    """
    df = materialize(df)
    date_ranges = df.groupBy(*group_by).agg(
        F.min(date_col).alias("first"), F.max(date_col).alias("last")
    )
    date_spine = date_ranges.selectExpr(
        "*", "explode(sequence(0, datediff(last, first))) AS offset"
    )
    date_spine = date_spine.select(
        *group_by, F.date_add("first", "offset").alias(date_col)
    )
    return date_spine.join(df, [*group_by, date_col], "left").fillna(0)
