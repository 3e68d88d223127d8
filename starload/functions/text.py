"""String normalisation, comparison and concatenation helpers."""

from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

from starload.functions.columns import ColumnOrName, as_column


def normalise(text: ColumnOrName) -> Column:
    """Lowercase and trim trailing spaces. Accents, tabs and leading spaces are preserved."""
    return F.lower(F.rtrim(text))


def normalise_or_null(text: ColumnOrName) -> Column:
    """Normalise text and convert empty strings to null so that blanks never match."""
    return F.nullif(normalise(text), F.lit(""))


def full_name(
    first: ColumnOrName = "first_name", last: ColumnOrName = "last_name"
) -> Column:
    """Concatenate the first and last name with a space; null if either is null."""
    return F.concat(first, F.lit(" "), last)


class TextMode(Enum):
    """String comparison mode. Neither mode modifies stored values.

    ``RELAXED`` ignores case and trailing spaces to match the operational database, whose codes
    and statuses vary in both as a result. ``EXACT`` compares code points.
    """

    RELAXED = "relaxed"
    EXACT = "exact"

    def key(self, text: ColumnOrName) -> Column:
        """Return the key to use for joins, grouping and comparisons."""
        return normalise(text) if self is TextMode.RELAXED else as_column(text)

    def equals(self, text: ColumnOrName, value: str) -> Column:
        return self.key(text) == self.key(F.lit(value))

    def like(self, text: ColumnOrName, pattern: str) -> Column:
        """Match a SQL ``LIKE`` pattern; null for null text."""
        return F.like(self.key(text), self.key(F.lit(pattern)))
