"""Small helpers for building column expressions."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND; true if there are none."""
    return reduce(and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with OR; false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def composite_key(*columns: ColumnOrName) -> Column:
    """Hash columns into a single join key. If any is null, the key is null and never matches."""
    return F.when(all_of(map(F.isnotnull, columns)), F.xxhash64(*columns))


def first_matching_label(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``default`` if none is true."""
    labels = [F.when(condition, label) for label, condition in conditions.items()]
    return F.coalesce(*labels, F.lit(default))


def yes_no_flag(condition: ColumnOrName) -> Column:
    """Convert a condition to the warehouse's text flag: 'Yes' if true, 'No' if false or null."""
    return F.when(as_column(condition), "Yes").otherwise("No")
