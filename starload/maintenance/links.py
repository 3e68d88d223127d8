"""SCD Type 2 history of the links from distributor shops to master shops.

Key repair overwrites links in place, so these jobs preserve the previous values.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.columns import first_matching_label
from starload.operators.history import as_of_join
from starload.operators.joins import attach, having, lookup
from starload.operators.running import (
    add_running_aggregates,
    running_count,
    running_max,
)
from starload.sources.operational import SourceLike, open_source
from starload.sources.outputs import publish
from starload.sources.scratch import materialize

RECORD_KEY = "distributor_shop_id"


def link_versions(distributor_shops: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row per distributor shop and link version, valid until the link next changes."""
    initial_links = distributor_shops.select(F.col("id").alias(RECORD_KEY), "shop_id")
    later_links = _link_changes(initial_links, changes).selectExpr(
        RECORD_KEY, "shop_id", "changed_at AS valid_from"
    )
    all_links = materialize(
        initial_links.unionByName(later_links, allowMissingColumns=True)
    )
    versions = add_running_aggregates(
        all_links, {"number": running_count()}, ["valid_from"], [RECORD_KEY]
    )
    next_versions = versions.select(
        RECORD_KEY,
        (F.col("number") - 1).alias("number"),
        F.col("valid_from").alias("valid_to"),
    )
    return versions.join(next_versions, [RECORD_KEY, "number"], "left").select(
        RECORD_KEY,
        F.col("number").cast("int").alias("version_number"),
        "shop_id",
        "valid_from",
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
    )


def _link_changes(initial_links: DataFrame, changes: DataFrame) -> DataFrame:
    """Keep the highest-id change per known distributor shop and timestamp, then drop no-ops."""
    deduplicated = changes.groupBy(RECORD_KEY, "changed_at").agg(
        F.max_by("shop_id", "id").alias("shop_id")
    )
    matched = materialize(
        attach(
            deduplicated,
            initial_links.withColumnRenamed("shop_id", "first_link"),
            RECORD_KEY,
        )
    )
    previous_change = running_max(F.struct("changed_at", "shop_id"), include_row=False)
    previous_link = F.when(F.isnull("before"), F.col("first_link")).otherwise(
        F.col("before.shop_id")
    )
    with_previous = add_running_aggregates(
        matched, {"before": previous_change}, ["changed_at"], [RECORD_KEY]
    )
    return with_previous.filter(~F.equal_null("shop_id", previous_link))


def shop_link_history(
    spark: SparkSession, source: SourceLike, output: str | None = None
) -> DataFrame:
    """Write and return the link history. A distributor shop's versions have no gaps or overlaps."""
    distributor_shops, changes = open_source(spark, source).require(
        "distributor_shops", "shop_link_changes"
    )
    return publish(link_versions(distributor_shops, changes), output)


def orders_with_link_in_force(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Look up each order's linked master shop as of order time and compare it to its ``shop_id``."""
    source = open_source(spark, source)
    initial_links = source["distributor_shops"].select(
        "id", F.col("shop_id").alias("first_link")
    )
    changes = having(source["shop_link_changes"], initial_links, "id", by=RECORD_KEY)
    orders = source["shop_orders"].select("id", RECORD_KEY, "shop_id", "order_date")
    events = changes.select(RECORD_KEY, "changed_at", "id", "shop_id").distinct()
    orders_with_change = as_of_join(
        orders, events, RECORD_KEY, time="order_date", row_id="id", name="edit"
    )

    linked_shop_id = F.when(F.isnull("edit"), F.col("first_link")).otherwise(
        F.col("edit.shop_id")
    )
    is_match = F.col("shop_id") == linked_shop_id
    return lookup(orders_with_change, initial_links, "id", by=RECORD_KEY).select(
        F.col("id").alias("shop_order_id"),
        RECORD_KEY,
        F.col("shop_id").alias("order_shop_id"),
        linked_shop_id.alias("linked_shop_id"),
        F.col("edit.changed_at").alias("link_changed_at"),
        first_matching_label(
            {"same": is_match, "different": ~is_match}, "unknown"
        ).alias("agreement"),
    )
