"""Update shop keys in the distributor shop dimension from a stream of link edits."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starload.operators.history import latest
from starload.operators.id_sets import IdSet
from starload.operators.joins import attach, having
from starload.operators.merge import replace_rows
from starload.operators.update import update_from
from starload.plans.star import DIM_DISTRIBUTOR_SHOP, DIM_SHOP, Warehouse
from starload.sources.frames import BIGINT, TIME, schema_of
from starload.sources.table import Table
from starload.streaming.runner import StreamJob, WrittenTables

DISTRIBUTOR_SHOP_ID_COLUMN = "distributor_shop_id"
LATEST_EDITS_SCHEMA = schema_of(
    distributor_shop_id=BIGINT, changed_at=TIME, id=BIGINT, shop_key=BIGINT
)


def repair_shop_keys(
    job: StreamJob, edits: DataFrame, warehouse: Warehouse
) -> StreamingQuery:
    """Set each distributor shop's shop key from its latest valid edit.

    An edit is valid if both of its shops exist in the warehouse, so a key is never set to null.
    The latest edit is persisted, so an older edit that arrives out of order has no effect.
    """

    def process_batch(batch_df: DataFrame) -> WrittenTables:
        dimension = warehouse.open(DIM_DISTRIBUTOR_SHOP)
        latest_edits = winning_edits(job)
        edited_ids = IdSet.of(batch_df, DISTRIBUTOR_SHOP_ID_COLUMN)
        valid_df = attach(
            batch_df, warehouse.narrowed_to(batch_df).keys(DIM_SHOP), "shop_id"
        )
        valid_df = having(
            valid_df, edited_ids.pick(dimension.read()), DISTRIBUTOR_SHOP_ID_COLUMN
        ).select(*LATEST_EDITS_SCHEMA.names)
        candidates_df = valid_df.union(edited_ids.pick(latest_edits.read()))
        existing_df = edited_ids.pick(latest_edits.read_tagged())
        replace_rows(
            latest_edits,
            [DISTRIBUTOR_SHOP_ID_COLUMN],
            existing_df,
            latest(candidates_df, DISTRIBUTOR_SHOP_ID_COLUMN, ["shop_key"]),
        )
        shop_keys_df = edited_ids.pick(latest_edits.read())
        update_from(
            dimension,
            shop_keys_df,
            DISTRIBUTOR_SHOP_ID_COLUMN,
            ["shop_key"],
            among=edited_ids.is_near,
        )
        return [dimension, latest_edits]

    return job.start("shop_keys", edits, process_batch)


def winning_edits(job: StreamJob) -> Table:
    """Return the table holding the latest valid edit for each distributor shop."""
    return job.table("winning_edits", LATEST_EDITS_SCHEMA)


def read_links_with_edits(job: StreamJob, warehouse: Warehouse) -> DataFrame:
    """Return each distributor shop's resolved shop ID and the edit that set it, if any."""
    links_df = warehouse.read_resolved(DIM_DISTRIBUTOR_SHOP).select(
        DISTRIBUTOR_SHOP_ID_COLUMN, "shop_id"
    )
    edits = (
        winning_edits(job)
        .read()
        .selectExpr(DISTRIBUTOR_SHOP_ID_COLUMN, "id AS change_id", "changed_at")
    )
    return links_df.join(edits, DISTRIBUTOR_SHOP_ID_COLUMN, "left")
