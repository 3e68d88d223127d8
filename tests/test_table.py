from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from starload import Table
from starload.errors import (
    ConcurrentWriteError,
    SchemaMismatchError,
    StarloadError,
    UnreadableTableError,
)
from starload.sources.folder import Folder
from starload.sources.frames import BIGINT, TEXT, schema_of
from starload.sources.outputs import publish
from starload.sources.scratch import materialize, release, get_checkpoint_dir
from tests.builders import collect_multiset, files_under

ID_SCHEMA = schema_of(id=BIGINT)


def ids(table: Table) -> list[int]:
    return sorted(row.id for row in table.read().collect())


def test_missing_table_reads_as_empty_without_creating_files(spark, tmp_path):
    assert ids(Table(spark, tmp_path / "t", ID_SCHEMA)) == []
    assert files_under(tmp_path) == set()


def test_writes_are_durable_and_reads_are_snapshot_isolated(spark, tmp_path):
    path = tmp_path / "data" / "a table"
    table = Table(spark, path)
    table.append(spark.range(2))
    snapshot_df = table.read()
    assert table.append_counted(spark.range(2, 3)) == 1
    assert ids(Table(spark, path)) == [0, 1, 2]
    table.replace(spark.range(7, 8))
    assert ids(Table(spark, path)) == [7]
    assert collect_multiset(snapshot_df) == collect_multiset([(0,), (1,)])


def test_task_failure_during_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.append(spark.range(1))
    failing_df = spark.range(1, 100, numPartitions=4).filter(
        "assert_true(id < 99) IS NULL"
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        table.replace(failing_df)
    assert ids(Table(spark, tmp_path)) == [0]


def test_concurrent_write_is_rejected(spark, tmp_path):
    first_writer = Table(spark, tmp_path)
    second_writer = Table(spark, tmp_path)
    first_writer.append(spark.range(1, numPartitions=1))
    with pytest.raises(ConcurrentWriteError):
        second_writer.append(spark.range(5, numPartitions=1))
    assert ids(Table(spark, tmp_path)) == [0]
    assert len(first_writer.unused_files()) == 1


def test_unreadable_table_raises_instead_of_reading_as_empty(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "foreign"))
    with pytest.raises(UnreadableTableError):
        Table(spark, tmp_path / "foreign")

    table = Table(spark, tmp_path / "t")
    table.append(spark.range(1))
    (tmp_path / "t" / table.files[0]).unlink()
    with pytest.raises(AnalysisException):
        table.read()
    # Simulate a corrupt manifest.
    (tmp_path / "t" / "versions" / "0000000002.json").write_text("{")
    with pytest.raises(UnreadableTableError):
        Table(spark, tmp_path / "t")


def test_stored_schema_must_match_declared_schema(spark, tmp_path):
    Table(spark, tmp_path).append(spark.range(1))
    with pytest.raises(SchemaMismatchError):
        Table(spark, tmp_path, schema_of(id=TEXT))


@pytest.mark.parametrize("versions", [1, 3, 4, 16, 10_080])
def test_open_finds_latest_version_with_few_existence_checks(
    spark, tmp_path, monkeypatch, versions
):
    Table(spark, tmp_path).append(spark.range(1))
    manifest = (tmp_path / "versions/0000000001.json").read_text()
    for version in range(2, versions + 1):
        (tmp_path / f"versions/{version:010d}.json").write_text(manifest)
    checked_paths, original_has = [], Folder.has
    monkeypatch.setattr(
        Folder,
        "has",
        lambda folder, name: checked_paths.append(name) or original_has(folder, name),
    )
    assert Table(spark, tmp_path).version == versions
    assert len(checked_paths) < 30 and "versions" not in checked_paths


def test_publish_writes_plain_parquet_and_overwrites_only_published_output(
    spark, tmp_path
):
    for count in (5, 2):
        publish(spark.range(count), tmp_path / "out")
    assert sorted(pq.read_table(tmp_path / "out")["id"].to_pylist()) == [0, 1]
    (replaced_dir,) = tmp_path.glob("out.history/*/replaced")
    assert pq.read_table(replaced_dir).num_rows == 5

    failing_df = spark.range(100, numPartitions=4).filter(
        "assert_true(id < 99) IS NULL"
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        publish(failing_df, tmp_path / "out")
    with pytest.raises(UnreadableTableError):
        publish(spark.range(1), tmp_path)
    assert pq.read_table(tmp_path / "out").num_rows == 2


def test_compaction_preserves_rows_and_high_water_marks(spark, tmp_path):
    table = Table(spark, tmp_path)
    for i in range(3):
        table.append(spark.range(i, i + 1, numPartitions=1), marks={"id": 9})
    assert table.compact() == 3
    assert (ids(table), len(table.files), table.highest("id")) == ([0, 1, 2], 1, 9)
    assert table.compact() == 0
    assert len(table.unused_files()) == 3


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_only_materialized_dataframes_can_be_released(spark):
    materialized_df = materialize(spark.range(1, numPartitions=1))
    (file,) = materialized_df.inputFiles()
    with pytest.raises(KeyError):
        release(spark.read.parquet(file))
    release(materialized_df)
    assert not Folder(spark, file).has("")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(StarloadError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_local_mode_creates_and_reuses_temp_checkpoint_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert (
        get_checkpoint_dir(session) == get_checkpoint_dir(session) == checkpoint_dirs[1]
    )
