"""Sessionization: group each key's events into sessions using an inactivity gap.

A session has the columns ``start`` and ``end``, the timestamps of its first and last event, and
any number of additive measures.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from starload.functions.dates import epoch_seconds, seconds_between


def build_partial_sessions(
    events: DataFrame,
    key: str,
    time_col: str,
    gap_seconds: int,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Pre-aggregate events into one partial session per key and ``gap_seconds`` time bucket.

    A key's events in the same bucket always share a session. The result has at most one row per
    key and bucket, regardless of event volume.
    """
    time_bucket = F.floor(F.floor(epoch_seconds(time_col)).cast("long") / gap_seconds)
    intervals = events.withColumns({"start": F.col(time_col), "end": F.col(time_col)})
    return _aggregate_sessions(
        intervals.groupBy(key, time_bucket.alias("_part")), sum_cols
    )


def merge_sessions(
    sessions: DataFrame, key: str, gap_seconds: int, sum_cols: Sequence[str]
) -> DataFrame:
    """Merge full or partial sessions that overlap or are at most ``gap_seconds`` apart."""
    window = Window.partitionBy(key).orderBy("start", "end")
    max_previous_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = sessions.withColumn(
        "_opens", seconds_between(max_previous_end, "start") > gap_seconds
    )
    numbered_df = flagged_df.withColumn("_part", F.count_if("_opens").over(window))
    return _aggregate_sessions(numbered_df.groupBy(key, "_part"), sum_cols)


def _aggregate_sessions(groups: GroupedData, sum_cols: Sequence[str]) -> DataFrame:
    totals = [F.sum(name).alias(name) for name in sum_cols]
    sessions = groups.agg(
        F.min("start").alias("start"), F.max("end").alias("end"), *totals
    )
    return sessions.drop("_part")
