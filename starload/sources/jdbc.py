"""JDBC sources and load targets."""

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, closing, contextmanager
from dataclasses import dataclass, field
from itertools import pairwise
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starload.errors import IncompleteWriteError, UnreadableTableError
from starload.sources.frames import conform_to_schema, create_empty_df
from starload.sources.scratch import materialize, release
from starload.sources.target import CHANGED, UpdateTransform, Target

# SQLSTATE codes for "table not found": ODBC and MySQL, SQL Server, PostgreSQL, Derby, Db2.
MISSING_TABLE_STATES = frozenset({"42S02", "S0002", "42P01", "42X05", "42704"})

DEFAULT_OPTIONS = {
    "preferTimestampNTZ": "true",
    "fetchsize": "10000",
    "batchsize": "10000",
}
PROBES_PER_SCAN = 24
MAX_STAGING_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """Connection settings and query helpers for a JDBC database.

    ``options`` holds Spark JDBC options and connection properties, such as ``user`` and
    ``password``. ``connections`` is the number of concurrent connections to use. Set
    ``finite_only`` to write NaN and infinity as null for databases that reject them.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    identifier_quote: str = '"'
    finite_only: bool = False
    _cuts: dict[tuple[str, str], list[int]] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def quote(self, column: str) -> str:
        quote_char = self.identifier_quote
        return quote_char + column.replace(quote_char, quote_char * 2) + quote_char

    def extract(
        self, spark: SparkSession, query: str, split_on: str | None
    ) -> DataFrame:
        """Push ``query`` down to the database and read the result in parallel.

        The read is range-partitioned on the integer column ``split_on``. The first and last ranges
        are unbounded and the first includes nulls, so each row falls in exactly one partition.
        Without ``split_on``, the result is read over a single connection.
        """
        return self.read(spark, f"({query}) extracted", split_on)

    def read(
        self, spark: SparkSession, relation: str, split_on: str | None = None
    ) -> DataFrame:
        """Read any relation valid in a ``FROM`` clause, partitioned as in :meth:`extract`."""
        predicates = (
            self._pieces(spark, relation, self.quote(split_on)) if split_on else None
        )
        return spark.read.jdbc(
            self.url, relation, predicates=predicates, properties=self._options()
        )

    def write(self, df: DataFrame, table: str) -> None:
        """Insert rows over parallel connections, each of which commits independently."""
        if self.finite_only:
            float_cols = [
                name for name, dtype in df.dtypes if dtype in ("float", "double")
            ]
            finite_exprs = {
                name: F.when(F.abs(name) < math.inf, F.col(name)) for name in float_cols
            }
            df = df.withColumns(finite_exprs)
        options = {**self._options(), "numPartitions": str(self.connections)}
        df.write.jdbc(self.url, table, mode="append", properties=options)

    def execute(self, spark: SparkSession, statement: str) -> int:
        """Execute a statement in its own transaction and return the affected row count."""
        with self._statement(spark) as jdbc_statement:
            return jdbc_statement.executeLargeUpdate(statement)

    def numbers(self, spark: SparkSession, query: str) -> list[int]:
        """Return the single row of an aggregate query as integers, with nulls as 0."""
        with self._statement(spark) as jdbc_statement:
            result = jdbc_statement.executeQuery(query)
            result.next()
            return [
                result.getLong(i + 1)
                for i in range(result.getMetaData().getColumnCount())
            ]

    def has_table(self, spark: SparkSession, table: str) -> bool:
        """Return whether the table exists. Errors other than "table not found" propagate."""
        with self._statement(spark) as jdbc_statement:
            try:
                jdbc_statement.executeQuery(f"SELECT 1 FROM {table} WHERE 1 = 0")
            except Py4JJavaError as error:
                if error.java_exception.getSQLState() in MISSING_TABLE_STATES:
                    return False
                raise
        return True

    def _pieces(
        self, spark: SparkSession, relation: str, column: str
    ) -> list[str] | None:
        # Stale partition bounds still cover every row exactly once, so they are safe to cache.
        bounds = self._cuts.get((relation, column)) or self._even_cuts(
            spark, relation, column
        )
        self._cuts[relation, column] = bounds
        if not bounds:
            return None
        inner = [
            f"{column} >= {start} AND {column} < {end}"
            for start, end in pairwise(bounds)
        ]
        return [
            f"{column} < {bounds[0]} OR {column} IS NULL",
            *inner,
            f"{column} >= {bounds[-1]}",
        ]

    def _even_cuts(self, spark: SparkSession, relation: str, column: str) -> list[int]:
        """Compute partition bounds that balance rows across connections, even for skewed data.

        Queries cumulative row counts at evenly spaced probe values, then repeatedly subdivides
        ranges that still contain too many rows. Uniformly distributed values need one probe scan.
        """

        def count_where(condition: str) -> str:
            return f"SUM(CASE WHEN {condition} THEN CAST(1 AS DECIMAL(19)) END)"

        stats_sql = (
            f"MIN({column}), MAX({column}), {count_where(f'{column} IS NOT NULL')}"
        )
        low, high, total = self.numbers(spark, f"SELECT {stats_sql} FROM {relation}")
        partition_size = total / self.connections
        rows_below = {low: 0, high + 1: total}
        while oversized := [
            (start, end)
            for start, end in pairwise(sorted(rows_below))
            if end - start > 1
            and rows_below[end] - rows_below[start] > partition_size / 2
        ]:
            splits = max(2, PROBES_PER_SCAN // len(oversized))
            candidates = {
                a + (b - a) * i // splits for a, b in oversized for i in range(splits)
            }
            probes = sorted(candidates - set(rows_below))
            counts = ", ".join(count_where(f"{column} < {probe}") for probe in probes)
            rows_below.update(
                zip(probes, self.numbers(spark, f"SELECT {counts} FROM {relation}"))
            )

        def find_nearest_bound(target_count: float) -> int:
            return min(
                sorted(rows_below),
                key=lambda bound: abs(rows_below[bound] - target_count),
            )

        bounds = {
            find_nearest_bound(i * partition_size) for i in range(1, self.connections)
        }
        return sorted(bound for bound in bounds if 0 < rows_below[bound] < total)

    def _options(self) -> dict[str, str]:
        return {**DEFAULT_OPTIONS, **self.options}

    @contextmanager
    def _statement(self, spark: SparkSession) -> Iterator:
        # Use Spark's connection factory so that JDBC drivers added with --jars are found.
        sql = spark._jvm.org.apache.spark.sql
        scala_options = spark._jvm.PythonUtils.toScalaMap(self._options())
        options = sql.execution.datasources.jdbc.JDBCOptions(
            self.url, "unused", scala_options
        )
        connection_factory = sql.jdbc.JdbcDialects.get(
            self.url
        ).createConnectionFactory(options)
        with closing(connection_factory.apply(-1)) as connection:
            with closing(connection.createStatement()) as statement:
                yield statement


class JdbcTable(Target):
    """A JDBC table. ``row_id`` is an integer column used to partition reads and key updates.

    Spark's JDBC writer commits per task, so a failed job leaves a partial write and a retried
    task can insert duplicates. Rows are therefore written to a staging table, validated by row
    count, and applied to the target table in a single statement.

    With ``fills_columns``, the table may have columns outside ``schema``, such as defaults and
    audit timestamps, which are neither written nor read. A ``generated_key`` is read-only.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: Database,
        name: str,
        row_id: str | None = None,
        schema: StructType | None = None,
        *,
        fills_columns: bool = False,
        generated_key: str | None = None,
    ):
        self.spark = spark
        self.name = name
        self.schema = schema
        self._database, self._row_id = database, row_id
        self._fills_columns = fills_columns
        self.generated_key = generated_key
        self.exists = database.has_table(spark, name)
        if self.exists:
            self.schema = self._declared_part(database.read(spark, name)).schema
        elif fills_columns or generated_key:
            raise UnreadableTableError(
                f"{name} is to fill columns of its own, but does not exist"
            )

    def read(self) -> DataFrame:
        if not self.exists:
            return self._no_rows()
        return self._declared_part(
            self._database.read(self.spark, self.name, self._row_id)
        )

    def highest(self, column: str) -> int:
        query = f"SELECT MAX({self._database.quote(column)}) FROM {self.name}"
        return self._database.numbers(self.spark, query)[0] if self.exists else 0

    def create(self, schema: StructType) -> None:
        """Create an empty table with all columns nullable."""
        self._database.write(create_empty_df(self.spark, schema), self.name)
        self.exists, self.schema = True, schema

    def append(self, df: DataFrame, marks: Mapping[str, int] | None = None) -> None:
        if self.schema is not None:
            writable = [
                column for column in self.schema if column.name != self.generated_key
            ]
            df = conform_to_schema(df, StructType(writable), self.name)
        if not self.exists:
            self.create(df.schema)
        columns = ", ".join(map(self._database.quote, df.columns))
        with self._staged(df) as staging:
            insert_sql = (
                f"INSERT INTO {self.name} ({columns}) SELECT {columns} FROM {staging}"
            )
            self._database.execute(self.spark, insert_sql)

    def update(self, transform: UpdateTransform, columns: Sequence[str]) -> int:
        if self._row_id is None:
            raise ValueError(f"{self.name} needs a row_id to be updated by")
        changed_df = (
            transform(self.read()).filter(CHANGED).select(self._row_id, *columns)
        )
        if changed_df.isEmpty():
            return 0
        row_id = self._database.quote(self._row_id)
        with self._staged(changed_df) as staging:
            match_sql = (
                f"FROM {staging} staged WHERE staged.{row_id} = {self.name}.{row_id}"
            )
            assignments = ", ".join(
                f"{column} = (SELECT staged.{column} {match_sql})"
                for column in map(self._database.quote, columns)
            )
            index_sql = (
                f"CREATE UNIQUE INDEX ix_{uuid4().hex[:12]} ON {staging} ({row_id})"
            )
            self._database.execute(self.spark, index_sql)
            update_sql = f"UPDATE {self.name} SET {assignments} WHERE EXISTS (SELECT 1 {match_sql})"
            return self._database.execute(self.spark, update_sql)

    def _declared_part(self, df: DataFrame) -> DataFrame:
        if self.schema is None:
            return df
        return conform_to_schema(
            df, self.schema, self.name, allow_extra=self._fills_columns
        )

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[str]:
        """Stage ``df``, verify the row count and yield the table name. Drop the table on exit."""
        with ExitStack() as cleanup:
            df = materialize(df)
            cleanup.callback(release, df)
            expected = df.count()
            for _ in range(MAX_STAGING_ATTEMPTS):
                staging = f"{self.name}_{uuid4().hex[:12]}"
                cleanup.callback(self._drop_staging, staging)
                self._database.write(df, staging)
                (actual,) = self._database.numbers(
                    self.spark, f"SELECT COUNT(*) FROM {staging}"
                )
                if actual == expected:
                    yield staging
                    return
        raise IncompleteWriteError(
            f"{self.name}: sent {expected} rows, but {actual} arrived"
        )

    def _drop_staging(self, staging: str) -> None:
        if self._database.has_table(self.spark, staging):
            self._database.execute(self.spark, f"DROP TABLE {staging}")
