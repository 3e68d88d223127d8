"""Load steps that write to the warehouse."""

import logging
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.operators.append import Transform, append_derived, append_new
from starload.operators.id_sets import IdSet
from starload.operators.joins import attach
from starload.operators.update import missing_or_different, update_from
from starload.plans import dimensions, facts, star
from starload.plans.rules import DEFAULT_RULES, Rules
from starload.plans.star import LOAD_RUN, StarTable, Warehouse
from starload.sources.operational import Source

log = logging.getLogger(__name__)


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class Run:
    """A single load from a source into a warehouse. Each step returns its affected row count.

    Loads are insert-only: existing rows keep their original values. Each step is idempotent and
    commits independently, so an interrupted run can be completed by rerunning it. Set
    ``small_batch`` if the source contains only recent rows, as in a streaming micro-batch.
    """

    source: Source
    warehouse: Warehouse
    number: int = 1
    rules: Rules = DEFAULT_RULES
    small_batch: bool = False
    _unstored: Mapping[StarTable, IdSet] = field(default_factory=dict)
    _new_tables: Collection[StarTable] = ()

    @contextmanager
    def looking_ahead(self) -> Iterator[Self]:
        """Yield a copy of this run with the new ids of all tables precomputed in one pass.

        Run each step only once. A step can affect another table's new rows, but not its missing ids.
        """
        targets = {table: self.warehouse.open(table) for table in star.STAR_TABLES}
        new_tables = {table for table, target in targets.items() if not target.exists}
        # Initial loads use the ids to count and number rows, except for payments, which need neither.
        id_set_specs = {
            table: (self.offered(table), table.business_id, target.read())
            for table, target in targets.items()
            if table not in new_tables or table != star.FACT_SHOP_TRANSACTIONS
        }
        with IdSet.kept_together(list(id_set_specs.values())) as id_sets:
            new_ids_by_table = dict(zip(id_set_specs, id_sets, strict=True))
            yield replace(self, _unstored=new_ids_by_table, _new_tables=new_tables)

    def offered(self, table: StarTable) -> DataFrame:
        """Return the source rows eligible for ``table``, including those already loaded."""
        source, rules = self.source, self.rules
        match table:
            case star.DIM_DIST_CENTER:
                return dimensions.build_center_rows(source, rules)
            case star.DIM_USER:
                return dimensions.build_officer_rows(source, rules)
            case star.DIM_DELIVERY_AGENT:
                return dimensions.build_agent_rows(source)
            case star.DIM_SHOP:
                return self.warehouse.without_retired(
                    dimensions.build_shop_rows(source)
                )
            case star.DIM_DISTRIBUTOR_SHOP:
                return dimensions.build_distributor_shop_rows(source)
            case star.FACT_SHOP_ORDERS:
                return facts.build_order_rows(source["shop_orders"])
        return facts.build_payment_rows(
            source["shop_order_transactions"].filter(facts.is_loadable_payment(rules))
        )

    def load_centers(self) -> int:
        return self._load(star.DIM_DIST_CENTER)

    def load_officers(self) -> int:
        return self._load(star.DIM_USER)

    def load_agents(self) -> int:
        return self._load(star.DIM_DELIVERY_AGENT)

    def load_shops(self) -> int:
        add_attributes = partial(
            dimensions.with_shop_attributes, source=self.source, rules=self.rules
        )
        return self._load(star.DIM_SHOP, add_attributes)

    def load_distributor_shops(self) -> int:
        """Load distributor shops. Centres, officers and shops must be loaded first."""
        resolve = partial(dimensions.resolve_records, warehouse=self.warehouse)
        return self._load(star.DIM_DISTRIBUTOR_SHOP, resolve)

    def repair_shop_keys(self) -> int:
        """Backfill missing shop keys and update those whose link changed. Keys are never cleared."""
        table = star.DIM_DISTRIBUTOR_SHOP
        if table in self._new_tables:
            return 0
        target = self.warehouse.open(table)
        join_key = table.business_id
        shop_keys = dimensions.get_current_shop_keys(self.source, self.warehouse)
        joined_df = attach(
            shop_keys,
            target.read().selectExpr(join_key, "shop_key AS stored"),
            join_key,
        )
        stale_df = joined_df.filter(
            missing_or_different(F.col("stored"), F.col("shop_key"))
        )
        count = (
            0
            if stale_df.isEmpty()
            else update_from(target, shop_keys, join_key, ["shop_key"])
        )
        log.info("run %d: repaired %d shop keys", self.number, count)
        return count

    def load_orders(self) -> int:
        """Load orders. Centres, shops and distributor shops must be loaded first."""
        fact = star.FACT_SHOP_ORDERS
        return self._load(
            fact, partial(facts.resolve_orders, warehouse=self._keys_for(fact))
        )

    def load_payments(self) -> int:
        """Load payments after agents and orders. A payment missing either is retried next run."""
        fact = star.FACT_SHOP_TRANSACTIONS
        resolve = partial(
            facts.resolve_payments, warehouse=self._keys_for(fact), rules=self.rules
        )
        count = append_derived(
            self.warehouse.open(fact),
            self.offered(fact),
            fact.business_id,
            lambda payments: self._stamped(fact, resolve(payments)),
            small_batch=self.small_batch,
            unstored=self._unstored.get(fact),
            marks={LOAD_RUN: self.number},
        )
        return self._logged(fact, count)

    def _load(self, table: StarTable, add_columns: Transform = _identity) -> int:
        count = append_new(
            self.warehouse.open(table),
            self.offered(table),
            table.business_id,
            complete=lambda new_rows: self._stamped(table, add_columns(new_rows)),
            surrogate_key=table.surrogate_key,
            small_batch=self.small_batch,
            unstored=self._unstored.get(table),
            marks={LOAD_RUN: self.number},
        )
        return self._logged(table, count)

    def _keys_for(self, fact: StarTable) -> Warehouse:
        warehouse = self.warehouse
        return (
            warehouse.narrowed_to(self.offered(fact)) if self.small_batch else warehouse
        )

    def _stamped(self, table: StarTable, rows: DataFrame) -> DataFrame:
        return rows.selectExpr(*table.columns, f"{self.number} AS {LOAD_RUN}")

    def _logged(self, table: StarTable, count: int) -> int:
        log.info("run %d: appended %d rows to %s", self.number, count, table.name)
        return count
