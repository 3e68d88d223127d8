from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starload import TextMode
from starload.functions import dates
from starload.functions.columns import first_matching_label, yes_no_flag
from starload.functions.money import share, total
from starload.functions.text import full_name, normalise_or_null
from tests.builders import make_df


def values(df, column) -> list:
    return [value for (value,) in df.select(column).collect()]


def test_relaxed_mode_ignores_only_case_and_trailing_spaces(spark):
    texts = ["Paid", "pAID  ", " Paid", "Paid\t", "Páid", None]
    df = make_df(spark, "t string", zip(texts))
    assert values(df, TextMode.RELAXED.equals("t", "Paid")) == [1, 1, 0, 0, 0, None]
    assert values(df, TextMode.EXACT.equals("t", "Paid")) == [1, 0, 0, 0, 0, None]


def test_like_respects_text_mode(spark):
    df = make_df(spark, "t string", zip(["BIOTECHNICA", "A\nTech", "Téch", None]))
    assert values(df, TextMode.RELAXED.like("t", "%Tech%")) == [True, True, False, None]
    assert values(df, TextMode.EXACT.like("t", "%Tech%")) == [False, True, False, None]


def test_blank_text_becomes_null(spark):
    df = make_df(spark, "t string", zip(["", "  ", "\t", "A "]))
    assert values(df, normalise_or_null("t")) == [None, None, "\t", "a"]


def test_full_name_is_null_when_a_part_is_null(spark):
    df = make_df(
        spark,
        "first_name string, last_name string",
        [("A", "B"), ("A", None), ("", "")],
    )
    assert values(df, full_name()) == ["A B", None, " "]


def test_flags_and_labels_treat_null_as_false(spark):
    df = make_df(
        spark, "a boolean, b boolean", [(True, True), (None, True), (False, None)]
    )
    assert values(df, yes_no_flag("a")) == ["Yes", "No", "No"]
    assert values(
        df, first_matching_label({"a": F.col("a"), "b": F.col("b")}, "-")
    ) == ["a", "b", "-"]


def test_date_key_formats_as_yyyymmdd(spark):
    timestamps = [
        datetime(2024, 12, 30, 23, 59, 59, 997_000),
        datetime(987, 1, 2),
        None,
    ]
    df = make_df(spark, "t timestamp_ntz", zip(timestamps))
    assert values(df, dates.date_key("t")) == ["20241230", "09870102", None]


def test_timestamp_arithmetic_ignores_daylight_saving(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    df = make_df(
        spark,
        "a timestamp_ntz, b timestamp_ntz",
        [(dst_gap_time, datetime(2024, 3, 10, 1))],
    )
    assert values(df, dates.seconds_between("a", "b")) == [-5400]
    assert values(df, dates.add_seconds("b", 5400)) == [dst_gap_time]
    assert values(df, dates.truncate_to_hour("a")) == [datetime(2024, 3, 10, 2)]


def test_totals_are_exact_and_never_null(spark):
    max_amount = Decimal("999999999999999.9999")
    df = make_df(spark, "m decimal(19,4)", zip([max_amount, max_amount, None]))
    result_row = df.agg(
        total("m"), total("m", F.lit(False)), share(F.lit(1), F.lit(0))
    ).first()
    assert tuple(result_row) == (2 * max_amount, 0, None)
