"""The abstract interface for load target tables."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starload.errors import UnreadableTableError
from starload.sources.frames import conform_to_schema, create_empty_df
from starload.sources.scratch import cached

CHANGED = "_changed"

# Returns each existing row exactly once, with its updated values and a boolean CHANGED column.
UpdateTransform = Callable[[DataFrame], DataFrame]


class Target(ABC):
    """A target table. A missing table reads as empty and is created on first write.

    ``schema`` is the declared schema, falling back to the stored one. If neither exists, it is
    None until the first write sets it. ``generated_key`` names a schema column that the table
    populates automatically, so appended rows omit it.
    """

    spark: SparkSession
    name: str
    schema: StructType | None
    exists: bool
    generated_key: str | None = None

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as a DataFrame."""

    @abstractmethod
    def append(self, df: DataFrame, marks: Mapping[str, int] | None = None) -> None:
        """Append rows, matching columns by name.

        ``marks`` holds per-column high-water marks for ``df``, which the table stores if supported.
        """

    def append_counted(
        self, df: DataFrame, marks: Mapping[str, int] | None = None
    ) -> int:
        """Append ``df`` and return the number of rows written."""
        with cached(df):
            count = df.count()
            self.append(df, marks)
        return count

    @abstractmethod
    def update(self, transform: UpdateTransform, columns: Sequence[str]) -> int:
        """Atomically update ``columns`` in all changed rows and return the updated row count."""

    def compact(self) -> int:
        """Compact small files and return their count. A no-op if storage is managed externally."""
        return 0

    def highest(self, column: str) -> int:
        """Return the maximum value of an integer column, or 0 if there is none."""
        return (self.read().agg(F.max(column)).first()[0] or 0) if self.exists else 0

    def _accept(self, df: DataFrame) -> DataFrame:
        return (
            df if self.schema is None else conform_to_schema(df, self.schema, self.name)
        )

    def _no_rows(self) -> DataFrame:
        if self.schema is None:
            raise UnreadableTableError(
                f"{self.name} does not exist and has no declared schema"
            )
        return create_empty_df(self.spark, self.schema)
