"""Tables in a Spark catalog as load targets."""

from collections.abc import Mapping, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starload.sources.target import CHANGED, UpdateTransform, Target


def qualified_name(database: str, table: str) -> str:
    """Return the quoted table name. ``database`` may include a catalog, as in ``lake.sales``."""
    parts = [*database.split("."), table]
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


class CatalogTable(Target):
    """A Parquet table in a named database, which any SQL client of the catalog can read.

    A missing table with a declared schema is created eagerly, so that clients can query it even
    while it is empty. An append is as atomic as the cluster's output committer. An update rewrites
    the whole table to a new folder under the database and then switches the table location to it.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        table: str,
        schema: StructType | None = None,
    ):
        self.spark = spark
        self.name = qualified_name(database, table)
        self.schema = schema
        self._database, self._table = database, table
        self.exists = spark.catalog.tableExists(self.name)
        if self.exists:
            self.schema = self.read().schema
        elif schema is not None:
            spark.catalog.createTable(self.name, source="parquet", schema=schema)
            self.exists = True

    def read(self) -> DataFrame:
        return (
            self._accept(self.spark.table(self.name))
            if self.exists
            else self._no_rows()
        )

    def append(self, df: DataFrame, marks: Mapping[str, int] | None = None) -> None:
        df = self._accept(df)
        df.write.saveAsTable(self.name, format="parquet", mode="append")
        self.exists, self.schema = True, df.schema

    def update(self, transform: UpdateTransform, columns: Sequence[str]) -> int:
        updated = transform(self.read())
        changed_count = updated.filter(CHANGED).count()
        if changed_count:
            database_location = self.spark.catalog.getDatabase(
                self._database
            ).locationUri
            new_location = f"{database_location}/{self._table}-{uuid4().hex}"
            updated.select(*self.schema.names).write.parquet(new_location)
            self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION {new_location!r}")
        return changed_count
