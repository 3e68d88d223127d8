"""Data quality reports on operational tables: column profiles, orphan rows and late arrivals."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from starload.functions.dates import DAY, truncate_to_day, seconds_between
from starload.functions.money import zero_if_null
from starload.functions.text import normalise
from starload.operators.joins import lookup
from starload.plans.entities import deduplicate_payments
from starload.sources.frames import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    INT,
    TEXT,
    TIME,
    schema_of,
    create_small_df,
)
from starload.sources.operational import Source, SourceLike, open_source
from starload.sources.schemas import FOREIGN_KEYS, OPERATIONAL_TABLES

# Operational columns keyed by an integer id, which is cheaper to shuffle than their names.
COLUMNS = dict(
    enumerate(
        (table, field)
        for table, schema in OPERATIONAL_TABLES.items()
        for field in schema
    )
)


def source_column_profile(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return exact row, null and distinct counts for every operational column.

    Text columns also get a blank count, a normalised distinct count (values as the loads compare
    them) and a maximum length. Each table is scanned once.
    """
    source = open_source(spark, source)
    unpivoted = reduce(
        DataFrame.union, (_unpivot_table(source, table) for table in OPERATIONAL_TABLES)
    )
    is_null = F.isnull("text") & F.isnull("number") & F.isnull("time")
    per_normalised_value = (
        unpivoted.groupBy(*unpivoted.columns)
        .count()
        .groupBy("column", normalise("text").alias("compared"))
        .agg(
            F.sum("count").alias("rows"),
            F.sum(F.when(is_null, F.col("count"))).alias("nulls"),
            F.count_if(~is_null).alias("values"),
            F.max(F.length("text")).alias("longest"),
        )
    )
    column_stats = per_normalised_value.groupBy("column").agg(
        F.sum("rows").alias("rows"),
        F.sum("nulls").alias("nulls"),
        F.sum("values").alias("values"),
        F.sum(F.when(F.col("compared") == "", F.col("rows"))).alias("blanks"),
        F.count("compared").alias("compared"),
        F.max("longest").alias("longest"),
    )
    column_metadata = create_small_df(
        spark,
        [
            (column_id, table, field.name, field.dataType == TEXT)
            for column_id, (table, field) in COLUMNS.items()
        ],
        schema_of(column=INT, table_name=TEXT, column_name=TEXT, is_text=BOOLEAN),
    )

    def text_only_metric(metric: str) -> Column:
        return F.when(F.col("is_text"), zero_if_null(metric))

    return column_metadata.join(column_stats, "column", "left").select(
        "table_name",
        "column_name",
        zero_if_null("rows").alias("row_count"),
        zero_if_null("nulls").alias("null_count"),
        zero_if_null("values").alias("distinct_count"),
        text_only_metric("blanks").alias("blank_count"),
        text_only_metric("compared").alias("normalised_distinct_count"),
        text_only_metric("longest").alias("max_length"),
    )


def _unpivot_table(source: Source, table: str) -> DataFrame:
    """Unpivot to one row per cell: a ``column`` id and a ``number``, ``time`` or ``text`` value."""

    def build_value_exprs(field: StructField) -> str:
        number = "bigint(NULL)"
        time = "CAST(NULL AS timestamp_ntz)"
        text = "string(NULL)"
        if field.dataType in (INT, BIGINT):
            number = f"bigint({field.name})"
        elif field.dataType == TIME:
            time = field.name
        else:
            # Adding 0 normalises -0.0 to 0.0.
            text = f"string({field.name}{' + 0' if field.dataType == DOUBLE else ''})"
        return f"{number}, {time}, {text}"

    stack_rows = [
        f"{column_id}, {build_value_exprs(field)}"
        for column_id, (name, field) in COLUMNS.items()
        if name == table
    ]
    stack_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (column, number, time, text)"
    return source[table].selectExpr(stack_expr)


def source_orphan_report(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count null keys, orphan rows and rows synced before their parent for each foreign key."""
    source = open_source(spark, source)
    child_rows = reduce(
        DataFrame.union, (_join_to_parent(source, *fk) for fk in FOREIGN_KEYS)
    )
    per_orphan = child_rows.groupBy("child_table", "child_column", "orphan_id").agg(
        F.count("*").alias("rows"),
        F.count_if("is_null").alias("nulls"),
        F.count_if("is_early").alias("early"),
    )
    counts = per_orphan.groupBy("child_table", "child_column").agg(
        F.sum("rows").alias("child_rows"),
        F.sum("nulls").alias("null_rows"),
        F.sum(F.when(F.isnotnull("orphan_id"), F.col("rows"))).alias("orphan_rows"),
        F.count("orphan_id").alias("orphan_ids"),
        F.sum("early").alias("early_rows"),
    )
    key_schema = schema_of(child_table=TEXT, child_column=TEXT)
    foreign_keys = create_small_df(spark, [fk[:2] for fk in FOREIGN_KEYS], key_schema)
    return foreign_keys.join(counts, key_schema.names, "left").fillna(0)


def _join_to_parent(source: Source, child: str, column: str, parent: str) -> DataFrame:
    parents = source[parent].selectExpr("id", "synced_at AS parent_synced_at")
    return lookup(source[child], parents, "id", by=column, skewed=True).selectExpr(
        f"'{child}' AS child_table",
        f"'{column}' AS child_column",
        f"IF(parent_synced_at IS NULL, {column}, NULL) AS orphan_id",
        f"{column} IS NULL AS is_null",
        "parent_synced_at > synced_at AS is_early",
    )


def late_arrival_report(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Report the arrival lag of orders and payments per sync date.

    ``below_high_id`` counts the rows that a nightly load using an id high-water mark would miss,
    which is why the loads look for missing ids instead.
    """
    orders, payments = open_source(spark, source).require(
        "shop_orders", "shop_order_transactions"
    )

    def select_arrivals(table: str, df: DataFrame, event_time_col: str) -> DataFrame:
        return df.select(
            F.lit(table).alias("table_name"),
            truncate_to_day("synced_at").alias("sync_date"),
            "id",
            seconds_between(event_time_col, "synced_at").alias("lag"),
        )

    def union_arrivals(payments_df: DataFrame) -> DataFrame:
        payment_arrivals = select_arrivals(
            "shop_order_transactions", payments_df, "created_date"
        )
        return select_arrivals("shop_orders", orders, "order_date").union(
            payment_arrivals
        )

    group_keys = ["table_name", "sync_date"]
    # This window runs over one row per calendar day.
    prior_days_window = Window.partitionBy("table_name").orderBy("sync_date")
    prior_days_window = prior_days_window.rowsBetween(Window.unboundedPreceding, -1)
    daily_max_ids = (
        union_arrivals(payments).groupBy(*group_keys).agg(F.max("id").alias("highest"))
    )
    high_water_marks = daily_max_ids.select(
        *group_keys, F.max("highest").over(prior_days_window).alias("high_id")
    )
    arrivals = union_arrivals(
        deduplicate_payments(payments, "created_date", "synced_at")
    )
    return (
        lookup(arrivals, high_water_marks, group_keys, skewed=True)
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.isnull("lag")).alias("undated_rows"),
            F.count_if(F.col("lag") > DAY).alias("over_one_day"),
            F.count_if(F.col("lag") > 30 * DAY).alias("over_thirty_days"),
            F.floor(F.max("lag")).cast("long").alias("max_lag_seconds"),
            F.count_if(F.col("id") < F.col("high_id")).alias("below_high_id"),
        )
    )
