"""Cache and materialize intermediate DataFrames that a job reuses."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from starload.errors import StarloadError
from starload.sources.folder import TemporaryFolder

# This process's scratch directories, keyed by Spark application ID and checkpoint directory.
_app_folders: dict[tuple[str, str], TemporaryFolder] = {}
_materialized_paths: WeakKeyDictionary[DataFrame, tuple[TemporaryFolder, str]] = (
    WeakKeyDictionary()
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single machine may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise StarloadError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starload-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the checkpoint directory, valid for the application's lifetime."""
    return _get_app_folder(spark).new_path(label)


def store(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet to a new path and return a DataFrame that reads from it."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in the checkpoint directory.

    This truncates the lineage in a way that survives executor loss, and gives the planner
    accurate size statistics.
    """
    folder = _get_app_folder(rows.sparkSession)
    path = folder.new_path("rows")
    materialized_df = store(rows, path)
    _materialized_paths[materialized_df] = folder, path
    return materialized_df


def release(copy: DataFrame) -> None:
    """Discard the files backing a :func:`materialize` result, which must not be read again."""
    folder, path = _materialized_paths.pop(copy)
    folder.discard(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_app_folder(spark: SparkSession) -> TemporaryFolder:
    checkpoint_dir = get_checkpoint_dir(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
    if cache_key not in _app_folders:
        _app_folders[cache_key] = TemporaryFolder(spark, checkpoint_dir)
    return _app_folders[cache_key]
