"""Sessionize payments by badge QR code into collection rounds, each remitted as a whole."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starload.functions.dates import HOUR, epoch_days, add_seconds
from starload.functions.money import as_total
from starload.functions.text import normalise_or_null
from starload.operators.joins import attach
from starload.operators.merge import replace_rows
from starload.operators.ranges import occupied_ranges, overlaps
from starload.operators.sessions import merge_sessions, build_partial_sessions
from starload.plans.rules import DEFAULT_RULES, Rules
from starload.sources.frames import (
    BIGINT,
    INT,
    MONEY,
    MONEY_TOTAL,
    TEXT,
    TIME,
    schema_of,
)
from starload.sources.scratch import cached
from starload.sources.table import Table
from starload.streaming.folding import merge_exactly_once
from starload.streaming.runner import StreamJob, WrittenTables

SESSION_GAP_SECONDS = 2 * HOUR

SCANS_SCHEMA = schema_of(
    id=BIGINT, qr_code=TEXT, created_date=TIME, amount=MONEY, version=INT
)
# first_day and last_day bound the epoch days on which a new scan could extend the session.
COLLECTION_ROUNDS_SCHEMA = schema_of(
    first_day=INT,
    last_day=INT,
    qr_code=TEXT,
    round_start=TIME,
    round_end=TIME,
    payment_count=BIGINT,
    collected=MONEY_TOTAL,
)

_OUTPUT_COLUMNS = COLLECTION_ROUNDS_SCHEMA.names[2:]
_SUM_COLUMNS = ["payment_count", "collected"]


def track_collection_rounds(
    job: StreamJob, payments: DataFrame, rules: Rules = DEFAULT_RULES
) -> StreamingQuery:
    """Maintain a table of payment sessions per badge. Late data can extend or merge sessions.

    The table is sorted by time, and each micro-batch reads only the days on which it has scans.
    """

    def process_batch(batch_df: DataFrame) -> WrittenTables:
        scans_table = job.table("scans", SCANS_SCHEMA)
        rounds_table = _get_rounds_table(job)
        merge_exactly_once(
            batch_df, scans_table, rounds_table, partial(_merge_scans, rounds_table)
        )
        return [scans_table, rounds_table]

    scans = (
        payments.filter(rules.is_paid())
        .withColumn("qr_code", normalise_or_null("delivery_qr_code"))
        .select("id", "qr_code", "created_date", "amount")
        .dropna(subset=["qr_code", "created_date"])
    )
    return job.start("collection_rounds", scans, process_batch)


def collection_rounds(job: StreamJob) -> DataFrame:
    """Return the current collection rounds."""
    return _get_rounds_table(job).read().select(_OUTPUT_COLUMNS)


def _get_rounds_table(job: StreamJob) -> Table:
    return job.table("collection_rounds", COLLECTION_ROUNDS_SCHEMA)


def _merge_scans(result: Table, scans: DataFrame, marks: Mapping[str, int]) -> None:
    events_df = scans.withColumns(
        {"payment_count": F.lit(1), "collected": F.col("amount")}
    )
    partial_df = build_partial_sessions(
        events_df, "qr_code", "created_date", SESSION_GAP_SECONDS, _SUM_COLUMNS
    )
    with cached(_find_adjacent_sessions(result.read_tagged(), scans)) as adjacent_df:
        sessions_df = partial_df.union(adjacent_df.select(_OUTPUT_COLUMNS))
        merged_df = merge_sessions(
            sessions_df, "qr_code", SESSION_GAP_SECONDS, _SUM_COLUMNS
        ).toDF(*_OUTPUT_COLUMNS)
        storage_exprs = {
            "collected": as_total("collected"),
            "first_day": epoch_days(add_seconds("round_start", -SESSION_GAP_SECONDS)),
            "last_day": epoch_days(add_seconds("round_end", SESSION_GAP_SECONDS)),
        }
        key_cols = ["qr_code", "round_start"]
        replace_rows(
            result, key_cols, adjacent_df, merged_df.withColumns(storage_exprs), marks
        )


def _find_adjacent_sessions(sessions_df: DataFrame, scans: DataFrame) -> DataFrame:
    """Return sessions within the session gap of any day on which their badge has a new scan.

    The set collected per badge is bounded by the number of calendar days, not the scan count.
    """
    scan_day = epoch_days("created_date")
    day_ranges = occupied_ranges(scans.select(scan_day))
    active_days_df = scans.groupBy("qr_code").agg(F.collect_set(scan_day).alias("days"))
    candidates_df = sessions_df.filter(overlaps(day_ranges, "first_day", "last_day"))
    overlaps_scan_day = F.arrays_overlap(F.sequence("first_day", "last_day"), "days")
    return (
        attach(candidates_df, active_days_df, "qr_code")
        .filter(overlaps_scan_day)
        .drop("days")
    )
