"""Read operational tables from Parquet, a catalog or a JDBC database."""

from collections.abc import Callable, Mapping
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.dates import timestamp_literal
from starload.sources.catalog import qualified_name
from starload.sources.frames import conform_to_schema
from starload.sources.jdbc import Database
from starload.sources.schemas import SOURCE_SCHEMAS
from starload.sources.scratch import materialize


class Source:
    """Operational tables and change feeds, conformed to their declared schemas.

    ``source[name]`` opens a table once, so every step of a job sees the same snapshot. Create a
    new source to pick up rows that have arrived since.
    """

    def __init__(self, spark: SparkSession, read: Callable[[str], DataFrame]):
        self.spark = spark
        self._read = read
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def from_parquet(cls, spark: SparkSession, base_dir: str) -> Self:
        """Read each table from the file or directory ``<base_dir>/<name>.parquet``."""
        return cls(spark, lambda name: spark.read.parquet(f"{base_dir}/{name}.parquet"))

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> Self:
        return cls(spark, lambda name: spark.table(qualified_name(database, name)))

    @classmethod
    def from_database(
        cls,
        spark: SparkSession,
        database: Database,
        queries: Mapping[str, str] | None = None,
    ) -> Self:
        """Extract tables from a live database, using ``queries`` where names or types differ.

        Each table is materialized in the checkpoint directory on first access, so it is extracted
        only once and recomputed tasks see the same rows as the first attempt.
        """

        def extract(name: str) -> DataFrame:
            query = (queries or {}).get(name, f"SELECT * FROM {name}")
            return materialize(
                database.extract(spark, query, SOURCE_SCHEMAS[name].names[0])
            )

        return cls(spark, extract)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            df = conform_to_schema(
                self._read(name), SOURCE_SCHEMAS[name], name, allow_extra=True
            )
            self._opened.setdefault(name, df)
        return self._opened[name]

    def require(self, *names: str) -> list[DataFrame]:
        """Open tables eagerly so a missing table or schema mismatch fails before any write."""
        return [self[name] for name in names]

    def as_of(self, cutoff: date | None) -> "Source":
        """Return a source limited to rows synced before ``cutoff``. None applies no filter."""
        if cutoff is None:
            return self
        is_before_cutoff = F.col("synced_at") < timestamp_literal(cutoff)
        return Source(self.spark, lambda name: self[name].filter(is_before_cutoff))

    def replacing(self, **tables: DataFrame) -> "Source":
        return Source(
            self.spark, lambda name: tables[name] if name in tables else self[name]
        )


SourceLike = Source | str


def open_source(spark: SparkSession, source: SourceLike) -> Source:
    """Return an existing source unchanged, or open one from a directory of Parquet tables."""
    return source if isinstance(source, Source) else Source.from_parquet(spark, source)
