"""Exact decimal sums of monetary amounts, and ratios between them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starload.functions.columns import ColumnOrName, as_column

TOTAL_TYPE = "decimal(29,4)"


def zero_if_null(value: ColumnOrName) -> Column:
    return F.coalesce(value, F.lit(0))


def as_total(amount: ColumnOrName) -> Column:
    """Cast an amount to the decimal type used for all report totals, replacing null with 0."""
    return zero_if_null(amount).cast(TOTAL_TYPE)


def total(amount: ColumnOrName, condition: Column | None = None) -> Column:
    """Sum the amounts, optionally filtered by ``condition``; 0 if there are none."""
    return as_total(
        F.sum(amount if condition is None else F.when(condition, as_column(amount)))
    )


def share(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` as a double; null unless the denominator is positive."""
    denominator = as_column(denominator)
    return F.when(
        denominator > 0,
        as_column(numerator).cast("double") / denominator.cast("double"),
    )
