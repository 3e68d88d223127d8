"""A versioned Parquet table with atomic commits.

Plain Parquet directories do not support updates, and a job that fails mid-commit exposes partial
output. Each write therefore goes to a new directory under ``data/`` and is committed by a small
manifest under ``versions/`` that lists the table's current files. An interrupted write is never
committed, so no rollback is needed. Files are never modified or deleted.
"""

import json
import zlib
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping, Sequence
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starload.errors import (
    ConcurrentWriteError,
    SchemaMismatchError,
    UnreadableTableError,
)
from starload.sources.folder import Folder
from starload.sources.scratch import new_scratch_path
from starload.sources.target import CHANGED, UpdateTransform, Target

FILE_TAG = "_file_tag"


class Table(Target):
    """A snapshot of the table at ``path`` when opened, plus commits made through this instance.

    If another writer commits first, the next write raises :class:`ConcurrentWriteError`.
    DataFrames read before a commit stay pinned to their version.

    With ``sorted_by``, appended rows are range-partitioned on that column to enable file skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        sorted_by: str | None = None,
    ):
        self._folder = Folder(spark, path)
        self._sorted_by = sorted_by
        self.spark, self.name, self.schema = spark, self._folder.path, schema
        self.files: list[str] = []
        self.marks: dict[str, int] = {}
        self.version = self._newest_version()
        if self.exists:
            stored_schema, self.files, self.marks = self._describe()
            if (
                schema is not None
                and schema.simpleString() != stored_schema.simpleString()
            ):
                raise SchemaMismatchError(
                    f"{self.name} is stored as {stored_schema.simpleString()}"
                )
            self.schema = stored_schema

    @property
    def exists(self) -> bool:
        return self.version > 0

    def read(self) -> DataFrame:
        return self._read(self.files)

    def read_tagged(self) -> DataFrame:
        """Read the table with ``FILE_TAG``, a hash of each row's file name for :meth:`rewrite`.

        There is one tag per file, so the distinct tags are safe to collect to the driver.
        """
        tag = F.crc32("_metadata.file_name") if self.files else F.lit(None).cast("long")
        return self.read().withColumn(FILE_TAG, tag)

    def highest(self, column: str) -> int:
        return self.marks[column] if column in self.marks else super().highest(column)

    def in_order(self, df: DataFrame) -> DataFrame:
        """Sort ``df`` by the table's sort column, defaulting to its first column."""
        return df.sort(self._sorted_by or self.schema.names[0])

    def raised_marks(self, marks: Mapping[str, int] | None) -> dict[str, int]:
        """Return the high-water marks after appending rows whose column maxima are ``marks``."""
        return {
            name: max(value, self.highest(name))
            for name, value in (marks or {}).items()
        }

    def append(self, df: DataFrame, marks: Mapping[str, int] | None = None) -> None:
        df = self.in_order(df) if self._sorted_by else df
        self._commit(df, retired=(), marks=self.raised_marks(marks))

    def append_counted(
        self, df: DataFrame, marks: Mapping[str, int] | None = None
    ) -> int:
        previous_files = set(self.files)
        self.append(df, marks)
        # Counting rows in the new files only reads their Parquet footers.
        return self._read(
            [file for file in self.files if file not in previous_files]
        ).count()

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self._commit(df, retired=self.files, marks={})

    def rewrite(
        self,
        tags: Collection[int],
        transform: Callable[[DataFrame], DataFrame],
        marks: Mapping[str, int] | None = None,
    ) -> None:
        """Rewrite the files matching ``tags`` by applying ``transform``. Other files are not read.

        Tags can collide, so ``transform`` must pass unrelated rows through unchanged.
        """
        tags = set(tags)
        files = [
            file
            for file in self.files
            if zlib.crc32(file.split("/")[-1].encode()) in tags
        ]
        self._commit(
            transform(self._read(files)), files, marks={**self.marks, **(marks or {})}
        )

    def update(self, transform: UpdateTransform, columns: Sequence[str]) -> int:
        changed_df = transform(self.read_tagged()).filter(CHANGED)
        count, tags = changed_df.agg(F.count("*"), F.collect_set(FILE_TAG)).first()
        if count:
            self.rewrite(tags, lambda df: transform(df).select(*df.columns))
        return count

    def compact(self, threshold_bytes: int = 32 * 2**20) -> int:
        """Compact small files into sorted files and return the number of files compacted."""
        if len(self.files) < 2:
            return 0
        small_files_df = self.read_tagged().filter(
            F.col("_metadata.file_size") < threshold_bytes
        )
        tags = small_files_df.agg(F.collect_set(FILE_TAG)).first()[0]
        if len(tags) < 2:
            return 0
        self.rewrite(tags, self.in_order)
        return len(tags)

    def unused_files(self) -> list[str]:
        """List superseded and uncommitted data files for a retention job to delete."""
        if "data" not in self._folder.names():
            return []
        return [
            f"{self.name}/{file}"
            for file in sorted(set(self._list("data")) - set(self.files))
        ]

    def _newest_version(self) -> int:
        unexpected = set(self._folder.names()) - {"data", "versions"}
        if unexpected:
            raise UnreadableTableError(
                f"{self.name} holds {min(unexpected)}, which is no part of a table"
            )

        def is_missing(version: int) -> bool:
            return not self._folder.has(_version_file(version))

        # Versions are contiguous, so exponential search finds the latest without listing them.
        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 4
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 4 + 1, key=is_missing
            )
            - 1
        )

    def _describe(self) -> tuple[StructType, list[str], dict[str, int]]:
        try:
            manifest = json.loads(self._folder.read_text(_version_file(self.version)))
            return (
                StructType.fromJson(manifest["schema"]),
                manifest["files"],
                manifest["marks"],
            )
        except (ValueError, KeyError) as error:
            raise UnreadableTableError(
                f"version {self.version} of {self.name} is damaged"
            ) from error

    def _read(self, files: Sequence[str]) -> DataFrame:
        if not files:
            return self._no_rows()
        paths = [f"{self.name}/{file}" for file in files]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _list(self, subdir: str) -> list[str]:
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        file_uris = reader.load(f"{self.name}/{subdir}").inputFiles()
        return sorted(
            "data/" + unquote(uri).rpartition("/data/")[2] for uri in file_uris
        )

    def _commit(
        self, df: DataFrame, retired: Collection[str], marks: Mapping[str, int]
    ) -> None:
        df = self._accept(df)
        subdir = f"data/{uuid4().hex}"
        df.write.parquet(f"{self.name}/{subdir}")
        files = sorted(set(self.files) - set(retired)) + self._list(subdir)
        self._publish(df.schema.toNullable(), files, dict(marks))

    def _publish(
        self, schema: StructType, files: list[str], marks: dict[str, int]
    ) -> None:
        manifest = {"schema": schema.jsonValue(), "files": files, "marks": marks}
        try:
            self._folder.publish_text(
                _version_file(self.version + 1), json.dumps(manifest)
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.name} changed after it was opened"
            ) from error
        self.version += 1
        self.schema, self.files, self.marks = schema, files, marks


def open_output_table(
    spark: SparkSession, path: str | None, schema: StructType | None = None
) -> Table:
    """Open the table at ``path``, or an application-scoped temporary table if no path is given."""
    return Table(spark, path or new_scratch_path(spark, "table"), schema)


def _version_file(version: int) -> str:
    return f"versions/{version:010d}.json"
