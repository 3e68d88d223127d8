"""Surrogate key assignment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.operators.running import add_row_numbers


def assign_surrogate_keys(
    df: DataFrame,
    key: str,
    business_id: str,
    *,
    after: int = 0,
    ids: DataFrame | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Prepend a sequential ``key`` column, starting at ``after + 1`` and ordered by ``business_id``.

    Keys depend only on the ids, not on input order or partitioning. The result is range-partitioned
    by id, which enables file skipping by id or key once written. ``ids`` is an optional, cheaper
    DataFrame containing the business id of every row.
    """
    numbered_df = add_row_numbers(
        df, key, [business_id], outline=ids, row_count=row_count
    )
    return numbered_df.select((F.col(key) + after).alias(key), *df.columns)
