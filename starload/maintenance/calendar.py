"""The date dimension referenced by the signup date key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.dates import date_key, truncate_to_day
from starload.operators.joins import flag_matches
from starload.operators.running import add_running_aggregates, running_sum
from starload.operators.series import fill_missing_days
from starload.plans.entities import get_officer_ids
from starload.plans.rules import DEFAULT_RULES, Rules
from starload.sources.operational import SourceLike, open_source
from starload.sources.outputs import publish


def signup_calendar(
    spark: SparkSession,
    source: SourceLike,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write and return signup counts for every date from the first signup to the last."""
    source = open_source(spark, source)
    users = source["app_users"].filter(F.isnotnull("created_date"))
    daily_signups = (
        flag_matches(
            users, get_officer_ids(source, rules), "user_id", by="id", name="is_officer"
        )
        .groupBy(truncate_to_day("created_date").alias("calendar_date"))
        .agg(
            F.count("*").alias("signups"),
            F.count_if("is_officer").alias("officer_signups"),
        )
    )
    all_days = fill_missing_days(daily_signups, "calendar_date")
    running_totals = {"officers_to_date": running_sum("officer_signups")}
    calendar = add_running_aggregates(
        all_days, running_totals, ["calendar_date"]
    ).select(
        date_key("calendar_date").alias("date_key"),
        "calendar_date",
        (F.weekday("calendar_date") + 1).alias("weekday_number"),
        "signups",
        "officer_signups",
        "officers_to_date",
    )
    return publish(calendar, output)
