"""Change feed operators: latest edit per key and point-in-time (as-of) joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.operators.id_sets import IdSet
from starload.operators.joins import lookup
from starload.operators.running import add_running_aggregates, running_max
from starload.sources.scratch import materialize

EDIT_ORDER = ("changed_at", "id")
# Up to this many edited rows, edits are joined to the full table without pre-filtering.
FEW_EDITED = 20_000


def latest(changes: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return the ``changed_at``, ``id`` and ``columns`` of the latest edit for each ``key``.

    Timestamp ties are broken by the highest id. This uses an aggregation, so hot keys are
    partially aggregated before the shuffle.
    """
    latest_edit = F.max(F.struct(*EDIT_ORDER, *columns)).alias("newest")
    return changes.groupBy(key).agg(latest_edit).select(key, "newest.*")


def apply_latest_edits(
    df: DataFrame, changes: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Overwrite ``columns``, including with nulls, from the latest edit whose ``key`` is the row's id.

    When many rows are edited, a bitmap of their ids keeps unedited rows out of the join's shuffle.
    """
    edits = latest(changes, key, columns).select(key, F.struct(*columns).alias("_edit"))
    edit = F.col("_edit")
    updated_columns = {
        name: F.when(edit.isNull(), F.col(name)).otherwise(edit[name])
        for name in columns
    }

    def apply_edits(input_df: DataFrame) -> DataFrame:
        return (
            lookup(input_df, edits, key, by="id")
            .withColumns(updated_columns)
            .drop("_edit")
        )

    edited_ids = IdSet.of(changes.select(F.col(key).alias("id")), "id")
    if edited_ids.size <= FEW_EDITED or not edited_ids.is_broadcast:
        return apply_edits(df)
    return apply_edits(edited_ids.pick(df)).unionByName(edited_ids.omit(df))


def as_of_join(
    df: DataFrame, events: DataFrame, key: str, time: str, row_id: str, name: str
) -> DataFrame:
    """Add a struct column ``name`` with the latest event for each row's ``key`` as of its ``time``.

    ``events`` must have distinct rows containing the key, the event time, a numeric tie-breaker id
    and any other columns. All except the key go into the struct, which is null if no event occurs
    at or before the row's time, or if the row's key or time is null. Rows and events are sorted
    into one timeline and the latest event is forward-filled, avoiding a many-to-many join.
    """
    event_columns = [column for column in events.columns if column != key]
    event_time, event_id = event_columns[:2]
    valid_events = events.dropna(subset=[key, event_time]).select(
        key,
        F.col(event_time).alias(time),
        F.col(event_id).alias(row_id),
        F.struct(*event_columns).alias("_event"),
    )
    timeline = df.unionByName(valid_events, allowMissingColumns=True)
    timeline = materialize(timeline.withColumn("_is_row", F.isnull("_event")))
    filled_df = add_running_aggregates(
        timeline, {name: running_max("_event")}, [time, "_is_row", row_id], [key]
    )
    return filled_df.filter("_is_row").select(*df.columns, name)
