"""Publish results as plain Parquet directories that any tool can read.

Output is staged next to the target directory and moved into place once complete. The previous
output is archived in ``<path>.history`` under the timestamp at which it was replaced.
"""

from collections.abc import Collection
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame

from starload.errors import UnreadableTableError
from starload.sources.folder import Folder
from starload.sources.scratch import new_scratch_path

# The partition value that Hive, Spark and Arrow read as null.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def publish(
    df: DataFrame,
    path: str | None,
    partition_by: str | None = None,
    only: Collection[object] | None = None,
) -> DataFrame:
    """Overwrite ``path`` with ``df`` and return a DataFrame that reads the published output.

    ``partition_by`` partitions the output by that column. ``only`` restricts the overwrite to the
    listed partition values, including any that no longer have rows. Without a ``path``, output
    goes to a temporary directory that lasts for the lifetime of the application.

    Readers never see a partially written directory. A failure between moving the old directory
    out and the new one in leaves it missing until the job is rerun.

    Raises:
        UnreadableTableError: The directory contains unexpected entries. It is left unchanged.
    """
    spark = df.sparkSession
    partition_cols = [partition_by] if partition_by else []
    output = Folder(spark, path or new_scratch_path(spark, "output"))
    for name in output.names():
        if not name.startswith(f"{partition_by}=" if partition_by else "part-"):
            raise UnreadableTableError(
                f"{output.path} holds {name}, which is no part of this result"
            )

    history = (
        f"{output.path}.history/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
    )
    staging = Folder(spark, f"{history}/draft")
    archive = Folder(spark, f"{history}/replaced")
    df.write.partitionBy(partition_cols).parquet(staging.path)
    subdirs = [""]
    if only is not None:
        subdirs = {
            f"{partition_by}={NULL_PARTITION if value is None else value}"
            for value in only
        }
    for subdir in subdirs:
        output.move(subdir, archive)
        staging.move(subdir, output)
    output.create()
    return spark.read.schema(df.schema).parquet(output.path).select(df.columns)
