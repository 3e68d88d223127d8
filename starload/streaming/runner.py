"""Read operational tables as streams and process them in micro-batches."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starload.sources.operational import Source
from starload.sources.schemas import SOURCE_SCHEMAS
from starload.sources.scratch import cached
from starload.sources.table import Table
from starload.sources.target import Target

WrittenTables = Sequence[Target]

_TABLE = "_table"


def read_stream(spark: SparkSession, landing: str, name: str) -> DataFrame:
    """Stream Parquet files from ``<landing>/<name>`` using the table's declared schema."""
    return spark.readStream.schema(SOURCE_SCHEMAS[name]).parquet(f"{landing}/{name}")


@dataclass(frozen=True)
class StreamJob:
    """A streaming job's checkpoint and table location, and its trigger interval.

    A job restarted with the same ``folder`` resumes from its checkpoint. If no ``interval`` (such
    as '1 minute') is set, it processes all available data and then stops.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None
    compact_every: int = 50

    def table(
        self, name: str, schema: StructType, sorted_by: str | None = None
    ) -> Table:
        """Return a job table, range-partitioned by ``sorted_by`` (default: its first column)."""
        return Table(
            self.spark, f"{self.folder}/{name}", schema, sorted_by or schema.names[0]
        )

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        handler: Callable[[DataFrame], WrittenTables],
    ) -> StreamingQuery:
        """Start a query that calls ``handler`` on each micro-batch of ``stream_df``.

        The handler returns the tables it writes to. Every batch adds small files to these tables,
        so they are compacted periodically.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                written_tables = handler(batch_df)
            if (batch_id + 1) % self.compact_every == 0:
                for table in written_tables:
                    table.compact()

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.option(
                "checkpointLocation", f"{self.folder}/checkpoints/{name}"
            )
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )

    def start_on_tables(
        self,
        name: str,
        streams: Mapping[str, DataFrame],
        handler: Callable[[Source], WrittenTables],
        columns: Mapping[str, Sequence[str]] | None = None,
    ) -> StreamingQuery:
        """Stream operational tables under one checkpoint, passing each batch as a ``Source``.

        ``columns`` optionally lists the columns the job needs from each table. The remaining
        columns are neither read nor cached, and are null in the batch.
        """
        if columns:
            streams = {
                table: df.select(*columns[table]) for table, df in streams.items()
            }
        tagged_dfs = [
            df.withColumn(_TABLE, F.lit(table)) for table, df in streams.items()
        ]
        union_df = reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged_dfs
        )

        def extract_table(batch_df: DataFrame, table: str) -> DataFrame:
            table_df = batch_df.filter(F.col(_TABLE) == table)
            if not columns:
                return table_df
            pruned_fields = [
                field
                for field in SOURCE_SCHEMAS[table]
                if field.name not in columns[table]
            ]
            null_columns = {
                field.name: F.lit(None).cast(field.dataType) for field in pruned_fields
            }
            return table_df.withColumns(null_columns)

        def process_batch(batch_df: DataFrame) -> WrittenTables:
            return handler(Source(self.spark, partial(extract_table, batch_df)))

        return self.start(name, union_df, process_batch)
