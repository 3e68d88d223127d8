"""Connector tests against the Spark catalog and an embedded Derby database."""

from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from uuid import uuid4

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from starload import Database, Source
from starload.cli import main
from starload.errors import IncompleteWriteError, SchemaMismatchError
from starload.operators.append import append_new
from starload.plans.star import DIM_DISTRIBUTOR_SHOP, FACT_SHOP_ORDERS
from starload.sources.catalog import CatalogTable
from starload.sources.frames import BIGINT, schema_of
from starload.sources.jdbc import JdbcTable
from tests.builders import collect_multiset, make_df, collect_dict, make_source
from tests.small_business import FIRST_DAY


@pytest.fixture
def database(spark) -> Database:
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    return Database(f"jdbc:derby:memory:db{uuid4().hex};create=true", connections=3)


@pytest.fixture
def catalog_database(spark) -> str:
    name = f"db_{uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name}")
    return name


def count_user_tables(spark, database: Database) -> int:
    return database.numbers(
        spark, "SELECT COUNT(*) FROM sys.systables WHERE tabletype = 'T'"
    )[0]


@pytest.mark.parametrize("connections", [1, 2, 3, 7])
def test_extract_returns_each_row_once_with_exact_values(spark, database, connections):
    rows = [
        (-(2**63), Decimal("-999999999999999.9999"), datetime(1900, 1, 1), ""),
        (2**63 - 1, Decimal("0.0001"), datetime(2024, 3, 10, 2, 30, 0, 1), "بدر é  "),
        (0, None, None, "x" * 40_000),
        (0, None, None, "'\n"),
        (None, None, None, None),
    ]
    database.write(
        make_df(spark, "id bigint, m decimal(19,4), t timestamp_ntz, s string", rows),
        "t",
    )
    query = 'SELECT "id" AS "k", "m", "t", "s" FROM t'
    extracted_df = replace(database, connections=connections).extract(
        spark, query, split_on="k"
    )
    distinct_id_count = 3
    assert extracted_df.rdd.getNumPartitions() == min(connections, distinct_id_count)
    assert collect_multiset(extracted_df) == collect_multiset(rows)
    assert database.extract(spark, f"{query} WHERE 1 = 0", split_on="k").isEmpty()


def test_partitions_are_balanced_for_clustered_ids(spark, database):
    ids = [-(2**62), *range(600), *range(2**50, 2**50 + 299)]
    database.write(make_df(spark, "id bigint", zip(ids)), "t")
    extracted_df = database.extract(spark, "SELECT * FROM t", split_on="id")
    partition_sizes = [
        size
        for _, size in extracted_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert partition_sizes == pytest.approx([300] * 3, abs=150)


def test_append_matches_columns_by_name_and_drops_staging_table(spark, database):
    database.execute(spark, 'CREATE TABLE t ("n" BIGINT, "id" BIGINT)')
    schema = "id bigint, n bigint"
    batches = [[(1, 10)], [(1, 11), (2, None)], [(2, 20)]]
    inserted_counts = [
        append_new(
            JdbcTable(spark, database, "t", "id"), make_df(spark, schema, rows), "id"
        )
        for rows in batches
    ]
    assert inserted_counts == [1, 1, 0]
    assert collect_dict(database.read(spark, "t"), "id", "n") == {1: 10, 2: None}
    assert count_user_tables(spark, database) == 1


def test_generated_keys_and_column_defaults_are_opt_in(spark, database):
    identity_ddl = (
        '"k" BIGINT GENERATED ALWAYS AS IDENTITY (START WITH 1000, INCREMENT BY 10)'
    )
    database.execute(
        spark, f'CREATE TABLE t ({identity_ddl}, "id" BIGINT, "origin" INT DEFAULT 7)'
    )
    table_args = spark, database, "t", "id", schema_of(k=BIGINT, id=BIGINT)
    with pytest.raises(SchemaMismatchError, match="origin is not expected"):
        JdbcTable(*table_args)
    table = JdbcTable(*table_args, fills_columns=True, generated_key="k")
    assert [
        append_new(table, spark.range(n), "id", surrogate_key="k") for n in (1, 2)
    ] == [1, 1]
    assert collect_multiset(database.read(spark, "t")) == collect_multiset(
        [(1000, 0, 7), (1010, 1, 7)]
    )
    assert table.read().columns == ["k", "id"]


def test_partition_bounds_are_cached_and_cover_new_rows(spark, database, monkeypatch):
    database.write(spark.range(30), "t")
    database.read(spark, "t", "id")
    database.write(spark.range(-99, 100, 198), "t")
    monkeypatch.delattr(Database, "numbers")
    assert database.read(spark, "t", "id").count() == 32


def test_rejected_batch_inserts_no_rows(spark, database):
    database.execute(spark, 'CREATE TABLE t ("id" BIGINT CHECK ("id" < 99))')
    with pytest.raises(Py4JJavaError, match="check constraint"):
        JdbcTable(spark, database, "t").append(spark.range(100))
    assert database.read(spark, "t").isEmpty()


@pytest.mark.parametrize("faulty_attempts", [1, 3])
def test_duplicates_from_task_retries_are_not_committed(
    spark, database, monkeypatch, faulty_attempts
):
    database.execute(spark, 'CREATE TABLE t ("id" BIGINT)')
    original_write = Database.write
    duplicate_counts = iter([2] * faulty_attempts)

    def write_with_duplicates(self, df, table):
        original_write(self, df.union(df.limit(next(duplicate_counts, 0))), table)

    monkeypatch.setattr(Database, "write", write_with_duplicates)
    table = JdbcTable(spark, database, "t")
    if faulty_attempts == 3:
        with pytest.raises(IncompleteWriteError):
            table.append(spark.range(5))
    table.append(spark.range(5))
    assert collect_multiset(table.read()) == collect_multiset(zip(range(5)))


def test_connection_error_is_not_treated_as_missing_table(spark, database):
    with pytest.raises(Py4JJavaError):
        JdbcTable(spark, replace(database, url="jdbc:derby:memory:absent"), "t")


def test_repr_omits_credentials():
    # The password is made up for this test.
    assert "hush" not in repr(
        Database("jdbc:x://host;password=hush", {"password": "hush"})
    )


def test_source_reads_from_jdbc_and_catalog(spark, database, catalog_database):
    users_df = make_source(spark, **FIRST_DAY)["app_users"]
    database.write(users_df, "accounts")
    CatalogTable(spark, catalog_database, "app_users").append(users_df)
    queries = {"app_users": "SELECT * FROM accounts"}
    assert collect_multiset(
        Source.from_database(spark, database, queries)["app_users"]
    ) == collect_multiset(users_df)
    assert collect_multiset(
        Source.from_catalog(spark, catalog_database)["app_users"]
    ) == collect_multiset(users_df)


def test_cli_reads_from_jdbc_and_catalog(spark, database, catalog_database, tmp_path):
    users_df = make_source(spark, **FIRST_DAY)["app_users"]
    database.write(users_df, "accounts")
    CatalogTable(spark, catalog_database, "app_users").append(users_df)
    (tmp_path / "settings.json").write_text('{"connections": 2}')
    (tmp_path / "queries.json").write_text('{"app_users": "SELECT * FROM accounts"}')
    config_args = [
        f"--source-{name}={tmp_path}/{name}.json" for name in ("settings", "queries")
    ]
    for i, location in enumerate([database.url, f"catalog:{catalog_database}"]):
        output_path = f"{tmp_path}/{i}"
        args = [
            "report",
            "user_names",
            "--source",
            location,
            "--output",
            output_path,
            *config_args,
        ]
        assert main(args, spark) == 0
        assert spark.read.parquet(output_path).count() == users_df.count()
