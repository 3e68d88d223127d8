"""The warehouse star schema: five dimension tables and two fact tables."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from starload.errors import StarloadError
from starload.operators.id_sets import IdSet
from starload.operators.joins import lacking, lookup
from starload.sources.catalog import CatalogTable
from starload.sources.frames import BIGINT, DOUBLE, INT, MONEY, TEXT, TIME, schema_of
from starload.sources.jdbc import Database, JdbcTable
from starload.sources.scratch import cached, new_scratch_path
from starload.sources.table import Table
from starload.sources.target import Target

LOAD_RUN = "load_run"
RETIRED_SHOPS = schema_of(shop_id=BIGINT, survivor_id=BIGINT, shop_key=BIGINT)


@dataclass(frozen=True)
class StarTable:
    """A warehouse table definition.

    The business ID is the ID of the source row. Tables referenced by other tables also have a
    surrogate key, assigned at load time. Every table records the load run that wrote each row.
    """

    name: str
    business_id: str
    columns: Mapping[str, DataType] = field(repr=False, compare=False)
    surrogate_key: str | None = None
    points_to: tuple["StarTable", ...] = field(default=(), repr=False)

    @property
    def schema(self) -> StructType:
        key_field = {self.surrogate_key: BIGINT} if self.surrogate_key else {}
        return schema_of(**key_field, **self.columns, **{LOAD_RUN: INT})


DIM_DIST_CENTER = StarTable(
    "dim_dist_center",
    business_id="dist_center_id",
    surrogate_key="dist_center_key",
    columns={
        "dist_center_id": BIGINT,
        "dist_center_name": TEXT,
        "distributor_name": TEXT,
        "city": TEXT,
        "principal_name": TEXT,
    },
)

DIM_USER = StarTable(
    "dim_user",
    business_id="user_id",
    columns={
        "user_id": BIGINT,
        "first_name": TEXT,
        "last_name": TEXT,
        "user_name": TEXT,
        "national_id": TEXT,
        "signup_date": TIME,
        "signup_date_key": TEXT,
        "last_login_date": TIME,
    },
)

DIM_DELIVERY_AGENT = StarTable(
    "dim_delivery_agent",
    business_id="agent_id",
    columns={
        "agent_id": BIGINT,
        "first_name": TEXT,
        "last_name": TEXT,
        "qr_code": TEXT,
        "dist_center_name": TEXT,
    },
)

DIM_SHOP = StarTable(
    "dim_shop",
    business_id="shop_id",
    surrogate_key="shop_key",
    columns={
        "shop_id": BIGINT,
        "shop_code": TEXT,
        "shop_name": TEXT,
        "national_id": TEXT,
        "shop_category": TEXT,
        "sector_number": INT,
        "rso_name": TEXT,
        "induction_date": TIME,
        "modified_date": TIME,
        "locality": TEXT,
        "area": TEXT,
        "sign_up": TEXT,
        "lat": DOUBLE,
        "lon": DOUBLE,
    },
)

DIM_DISTRIBUTOR_SHOP = StarTable(
    "dim_distributor_shop",
    business_id="distributor_shop_id",
    surrogate_key="distributor_shop_key",
    points_to=(DIM_DIST_CENTER, DIM_SHOP),
    columns={
        "distributor_shop_id": BIGINT,
        "dist_center_key": BIGINT,
        "shop_code": TEXT,
        "shop_name": TEXT,
        "shop_key": BIGINT,
        "rso_name": TEXT,
    },
)

FACT_SHOP_ORDERS = StarTable(
    "fact_shop_orders",
    business_id="shop_order_id",
    surrogate_key="shop_order_key",
    points_to=(DIM_DISTRIBUTOR_SHOP, DIM_DIST_CENTER, DIM_SHOP),
    columns={
        "shop_order_id": BIGINT,
        "distributor_shop_key": BIGINT,
        "dist_center_key": BIGINT,
        "shop_key": BIGINT,
        "delivery_agent_id": BIGINT,
        "delivery_agent_name": TEXT,
        "order_date": TIME,
        "order_delivery_date": TIME,
        "net_sales": MONEY,
        "original_net_sales": MONEY,
        "invoice_number": TEXT,
        "distributor_invoice_number": TEXT,
        "order_amount_to_pay": MONEY,
        "amount_paid": MONEY,
        "order_status": TEXT,
    },
)

FACT_SHOP_TRANSACTIONS = StarTable(
    "fact_shop_transactions",
    business_id="shop_transaction_id",
    points_to=(FACT_SHOP_ORDERS,),
    columns={
        "shop_transaction_id": BIGINT,
        "transaction_id": TEXT,
        "payment_type": TEXT,
        "amount_paid": MONEY,
        "transaction_status": TEXT,
        "payment_date": TIME,
        "mfi_type": TEXT,
        "till_id": TEXT,
        "sender_contact_no": TEXT,
        "delivery_qr_code": TEXT,
        "delivery_agent_name": TEXT,
        "modified_or_actual_status": TEXT,
        "wallet_transaction_id": INT,
        "shop_order_key": BIGINT,
    },
)

STAR_TABLES = (
    DIM_DIST_CENTER,
    DIM_USER,
    DIM_DELIVERY_AGENT,
    DIM_SHOP,
    DIM_DISTRIBUTOR_SHOP,
    FACT_SHOP_ORDERS,
    FACT_SHOP_TRANSACTIONS,
)


@dataclass(frozen=True)
class Warehouse:
    """Storage for the star schema. Assumes one writer per table at a time."""

    spark: SparkSession
    open: Callable[[StarTable], Target]
    folder: str | None = None
    _batch: DataFrame | None = None
    _kept_keys: Mapping[StarTable, DataFrame] = field(
        default_factory=dict, compare=False
    )

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> Self:
        """Open a warehouse stored as one Parquet table per subfolder."""

        def open_table(table: StarTable) -> Target:
            return Table(spark, f"{folder}/{table.name}", table.schema)

        return cls(spark, open_table, folder)

    @classmethod
    def in_catalog(cls, spark: SparkSession, database: str) -> Self:
        """Open a warehouse in an existing Spark catalog database."""
        return cls(
            spark, lambda table: CatalogTable(spark, database, table.name, table.schema)
        )

    @classmethod
    def in_database(
        cls,
        spark: SparkSession,
        database: Database,
        prefix: str = "",
        *,
        fills_columns: bool = False,
        generates_keys: bool = False,
    ) -> Self:
        """Open a warehouse over JDBC. ``prefix`` can specify a schema, e.g. ``'dwh.'``.

        Set ``fills_columns`` if the tables have extra database-populated columns (defaults or
        audit timestamps), and ``generates_keys`` if their surrogate keys are identity columns.
        """

        def open_table(table: StarTable) -> Target:
            return JdbcTable(
                spark,
                database,
                prefix + table.name,
                table.business_id,
                table.schema,
                fills_columns=fills_columns,
                generated_key=table.surrogate_key if generates_keys else None,
            )

        return cls(spark, open_table)

    def narrowed_to(self, batch: DataFrame) -> Self:
        """Return a view of this warehouse with key lookups limited to the IDs in ``batch``.

        This lets a small batch look up its keys without scanning or shuffling a large table.
        """
        return replace(self, _batch=batch)

    @contextmanager
    def keeping_keys(self, table: StarTable, batch: DataFrame) -> Iterator[Self]:
        """Like :meth:`narrowed_to`, but cache the keys of ``table`` within a ``with`` block.

        The block must not modify that table or look up keys for IDs outside ``batch``.
        """
        scoped_warehouse = self.narrowed_to(batch)
        with cached(scoped_warehouse.keys(table)) as keys:
            yield replace(scoped_warehouse, _kept_keys={table: keys})

    def read(self, table: StarTable) -> DataFrame:
        return self.open(table).read()

    def retired_shops(self) -> Table:
        """Return the table mapping each merged shop to the surviving shop's ID and key."""
        if self.folder is None:
            raise StarloadError("only a warehouse in a folder can merge shops")
        return Table(self.spark, f"{self.folder}/retired_shops", RETIRED_SHOPS)

    def without_retired(self, shops: DataFrame) -> DataFrame:
        """Filter out rows whose ``shop_id`` was retired by a merge."""
        if self.folder is None or not (retired := self.retired_shops()).exists:
            return shops
        return lacking(shops, retired.read(), "shop_id")

    def keys(self, table: StarTable) -> DataFrame:
        """Map loaded business IDs to surrogate keys. Retired shops get the surviving shop's key."""
        keys = self._own_keys(table)
        if (
            table == DIM_SHOP
            and self.folder
            and (retired := self.retired_shops()).exists
        ):
            keys = self.without_retired(keys).union(retired.read().select(keys.columns))
        if self._batch is None or not self.open(table).exists:
            return keys
        if table in self._kept_keys:
            return self._kept_keys[table]
        return IdSet.of(self._batch, table.business_id).pick(keys)

    def with_keys(self, df: DataFrame, *tables: StarTable) -> DataFrame:
        """Add the surrogate keys for the business IDs in ``df``, or null for unmatched IDs."""
        for table in tables:
            df = lookup(df, self.keys(table), table.business_id)
        return df

    def with_ids(self, df: DataFrame, *tables: StarTable) -> DataFrame:
        """Add the business IDs for the surrogate keys in ``df``."""
        for table in tables:
            df = lookup(df, self._own_keys(table), table.surrogate_key)
        return df

    def read_resolved(self, table: StarTable) -> DataFrame:
        """Read a table and add the business ID for each foreign key, keeping ``load_run`` last."""
        df = self.with_ids(self.read(table), *table.points_to)
        return df.select(*[name for name in df.columns if name != LOAD_RUN], LOAD_RUN)

    def row_counts(self) -> DataFrame:
        """Return each table's row count as ``table_name`` and ``rows_stored``."""
        counts = [
            self.read(table).selectExpr(
                f"'{table.name}' AS table_name", "count(*) AS rows_stored"
            )
            for table in STAR_TABLES
        ]
        return reduce(DataFrame.union, counts)

    def next_run(self) -> int:
        """Return the next run number: the highest stored ``load_run`` plus one."""
        return 1 + max(self.open(table).highest(LOAD_RUN) for table in STAR_TABLES)

    def _own_keys(self, table: StarTable) -> DataFrame:
        return self.read(table).select(table.business_id, table.surrogate_key)


WarehouseLike = Warehouse | str | None


def open_warehouse(spark: SparkSession, warehouse: WarehouseLike) -> Warehouse:
    """Return a warehouse from an instance or folder path, or an empty scratch one for None."""
    if isinstance(warehouse, Warehouse):
        return warehouse
    return Warehouse.in_folder(spark, warehouse or new_scratch_path(spark, "warehouse"))
