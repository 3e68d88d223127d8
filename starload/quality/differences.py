"""Diff two warehouses to validate a migration or preview the effect of a full rebuild."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.columns import any_of, first_matching_label
from starload.operators.id_sets import IdSet
from starload.operators.joins import attach
from starload.plans.refresh import refresh
from starload.plans.replay import DEFAULT_REPLAY, ReplayConfig
from starload.plans.star import (
    FACT_SHOP_TRANSACTIONS,
    STAR_TABLES,
    StarTable,
    Warehouse,
    open_warehouse,
)
from starload.sources.operational import SourceLike, open_source
from starload.sources.scratch import materialize


def compare_stars(
    spark: SparkSession, old: Warehouse | str, new: Warehouse | str
) -> DataFrame:
    """Return rows found in only one warehouse, and changed rows with their ``changed_columns``.

    Rows are matched on ``source_id``, and payments also on ``agent_name``. Foreign keys are
    compared by the business IDs they resolve to, so surrogate key values and load runs are
    ignored. All other columns use exact, null-safe equality. Neither warehouse is modified.
    """
    warehouses = open_warehouse(spark, old), open_warehouse(spark, new)
    return reduce(
        DataFrame.union, [_diff_table(table, *warehouses) for table in STAR_TABLES]
    )


def rebuild_differences(
    spark: SparkSession, source: SourceLike, replay: ReplayConfig = DEFAULT_REPLAY
) -> DataFrame:
    """Compare an incrementally loaded warehouse with a full rebuild from the current source."""
    snapshots = replay.states(open_source(spark, source))
    incremental = open_warehouse(spark, replay.warehouse)
    rebuilt = open_warehouse(spark, None)
    for run_number, snapshot in enumerate(snapshots, start=1):
        refresh(snapshot, incremental, replay.rules, run_number)
    refresh(snapshots[-1], rebuilt, replay.rules)
    return compare_stars(spark, incremental, rebuilt)


def _diff_table(table: StarTable, old: Warehouse, new: Warehouse) -> DataFrame:
    if table.points_to:
        # Resolving foreign keys is expensive, so materialize the candidate pairs for reuse.
        pairs = _with_changed_values(
            materialize(_find_candidate_pairs(table, old, new)), table, old, new
        )
    else:
        candidate_ids = _find_candidate_ids(table, old, new)
        sides = _read_rows_by_ids(candidate_ids, table, old), _read_rows_by_ids(
            candidate_ids, table, new
        )
        pairs = _join_old_and_new(table, *sides, F.struct(*_get_value_columns(table)))

    diff_flags = {
        name: ~F.equal_null(f"old.{name}", f"new.{name}")
        for name in _get_value_columns(table)
    }
    diff_flags |= {key: F.col(f"moved_{key}") for key in _keys(table)}
    changed_columns = F.concat_ws(
        ",", *[F.when(diff_flags[name], name) for name in sorted(diff_flags)]
    )
    return pairs.filter(F.isnotnull("unmatched") | any_of(diff_flags.values())).select(
        F.lit(table.name).alias("table_name"),
        F.col(table.business_id).alias("source_id"),
        "agent_name",
        F.coalesce("unmatched", F.lit("changed")).alias("difference"),
        F.when(F.isnull("unmatched"), changed_columns).alias("changed_columns"),
    )


def _find_candidate_ids(table: StarTable, old: Warehouse, new: Warehouse) -> IdSet:
    """Return the business IDs of all rows that may differ."""
    return IdSet.stored(_find_candidate_pairs(table, old, new), table.business_id)


def _find_candidate_pairs(
    table: StarTable, old: Warehouse, new: Warehouse
) -> DataFrame:
    """Find row pairs that may differ by comparing keys and hashes instead of full rows.

    ``moved_<key>`` flags a foreign key that resolves to different business IDs. ``old_digest`` and
    ``new_digest`` are null unless both rows exist and the hashes of their value columns differ.
    """
    pairs = _join_old_and_new(
        table,
        old.read(table),
        new.read(table),
        _hash_columns(_get_value_columns(table)),
    )
    warehouses = {"old": old, "new": new}
    is_changed = F.col("old") != F.col("new")
    pairs = pairs.withColumns(
        {f"{side}_digest": F.when(is_changed, F.col(side)) for side in warehouses}
    )
    for parent in table.points_to:
        key = parent.surrogate_key
        for side, warehouse in warehouses.items():
            pairs = warehouse.with_ids(
                pairs.withColumn(key, F.col(f"{side}_{key}")), parent
            )
            pairs = pairs.withColumnRenamed(parent.business_id, f"{side}_parent")
        pairs = pairs.withColumn(
            f"moved_{key}", ~F.equal_null("old_parent", "new_parent")
        )
        pairs = pairs.drop("old_parent", "new_parent")
    fk_changes = [F.col(f"moved_{key}") for key in _keys(table)]
    return pairs.filter(
        F.isnotnull("unmatched") | F.isnotnull("old_digest") | any_of(fk_changes)
    ).select(
        table.business_id,
        "agent_name",
        "unmatched",
        "old_digest",
        "new_digest",
        *fk_changes,
    )


def _join_old_and_new(
    table: StarTable, old: DataFrame, new: DataFrame, payload: Column
) -> DataFrame:
    """Full outer join both sides, keeping their keys and ``payload`` as ``old`` and ``new``."""

    def project_side(df: DataFrame, side: str) -> DataFrame:
        return df.select(
            F.col(table.business_id).alias(f"{side}_id"),
            _agent_name_column(table).alias(f"{side}_agent"),
            payload.alias(side),
            *[F.col(key).alias(f"{side}_{key}") for key in _keys(table)],
        )

    join_condition = [
        F.equal_null("old_id", "new_id"),
        F.equal_null("old_agent", "new_agent"),
    ]
    shared_columns = {
        table.business_id: F.coalesce("old_id", "new_id"),
        "agent_name": F.coalesce("old_agent", "new_agent"),
        "unmatched": first_matching_label(
            {"only_old": F.isnull("new"), "only_new": F.isnull("old")}
        ),
    }
    return (
        project_side(old, "old")
        .join(project_side(new, "new"), join_condition, "full")
        .withColumns(shared_columns)
    )


def _with_changed_values(
    pairs: DataFrame, table: StarTable, old: Warehouse, new: Warehouse
) -> DataFrame:
    """Add ``old`` and ``new`` value structs, fetching only the rows whose hashes differ."""
    changed_pairs = pairs.filter(F.isnotnull("old_digest"))
    ids = IdSet.stored(changed_pairs, table.business_id)
    value_columns = _get_value_columns(table)
    for side, warehouse in {"old": old, "new": new}.items():
        hash_col = f"{side}_digest"
        df = _read_rows_by_ids(ids, table, warehouse)
        df = df.select(
            _hash_columns(value_columns).alias(hash_col),
            F.struct(*value_columns).alias(side),
        )
        changed_pairs = attach(changed_pairs, df.dropDuplicates([hash_col]), hash_col)
    return changed_pairs.unionByName(
        pairs.filter(F.isnull("old_digest")), allowMissingColumns=True
    )


def _read_rows_by_ids(ids: IdSet, table: StarTable, warehouse: Warehouse) -> DataFrame:
    df = warehouse.read(table)
    matched = ids.pick(df) if ids.size else df.limit(0)
    return (
        matched.union(df.filter(F.isnull(table.business_id)))
        if ids.has_null
        else matched
    )


def _keys(table: StarTable) -> list[str]:
    return [parent.surrogate_key for parent in table.points_to]


def _get_value_columns(table: StarTable) -> list[str]:
    return [name for name in table.columns if name not in _keys(table)]


def _agent_name_column(table: StarTable) -> Column:
    is_per_agent = table == FACT_SHOP_TRANSACTIONS
    return F.col("delivery_agent_name") if is_per_agent else F.lit(None).cast("string")


def _hash_columns(columns: list[str]) -> Column:
    """Return the SHA-256 of the columns as strings, length-prefixed to avoid ambiguous boundaries."""
    string_cols = [F.col(name).cast("string") for name in columns]
    parts = [
        part
        for col in string_cols
        for part in (F.nvl(F.octet_length(col), F.lit(-1)), col)
    ]
    # Mark the hash non-nullable, or Spark hashes the whole table to filter nulls before a join.
    return F.coalesce(F.unhex(F.sha2(F.concat_ws(":", *parts), 256)), F.lit(b""))
