from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from hashlib import md5

from pyspark.sql import functions as F

from chronomart.functions.clock import hour_start, hours_between, next_daily_run
from chronomart.functions.keys import NULL_PLACEHOLDER, surrogate_key
from chronomart.functions.money import ratio
from chronomart.session import create_literal_df
from tests.support import march

# This local time does not exist in the test session's time zone (daylight saving gap).
DST_GAP_TIME = datetime(2026, 3, 8, 2, 30)


def values(df, column):
    return [row[0] for row in df.select(column).collect()]


def test_surrogate_key_distinguishes_null_from_empty_and_trims_fractional_second_zeros(
    spark,
):
    rows = [
        ("é", DST_GAP_TIME),
        ("", DST_GAP_TIME + timedelta(milliseconds=250)),
        (None, None),
    ]
    hash_inputs = [
        "é||2026-03-08 02:30:00",
        "||2026-03-08 02:30:00.25",
        f"{NULL_PLACEHOLDER}||{NULL_PLACEHOLDER}",
    ]
    df = create_literal_df(spark, rows, "name STRING, moment TIMESTAMP_NTZ")
    assert values(df, surrogate_key("name", "moment")) == [
        md5(text.encode()).hexdigest() for text in hash_inputs
    ]


def test_surrogate_key_for_null_id_is_stable(spark):
    df = create_literal_df(spark, [(None,)], "id BIGINT")
    assert values(df, surrogate_key("id")) == ["a72467b2bfc14c35d4a07ee1dac7f209"]


def test_ratio_rounds_half_up_without_double_rounding(spark):
    just_below_half = ("49999999999.99", "1e15")
    large_quotient = ("1e18", "0.03")
    pairs = [
        tuple(map(Decimal, pair))
        for pair in [(1, 32), (-1, 32), (2, -3), just_below_half, large_quotient]
    ]
    df = create_literal_df(
        spark, [*pairs, (1, 0), (None, 1)], "a DECIMAL(28,2), b DECIMAL(28,2)"
    )
    expected = [(a / b).quantize(Decimal("0.0001"), ROUND_HALF_UP) for a, b in pairs]
    assert values(df, ratio("a", "b", places=4)) == [*expected, None, None]


def test_next_daily_run_boundary_is_inclusive(spark):
    timestamps = [march(1, 0), march(1, 7), march(1, 7) + timedelta(microseconds=1)]
    df = create_literal_df(spark, zip(timestamps), "moment TIMESTAMP_NTZ")
    assert values(df, next_daily_run("moment")) == [
        march(1, 7),
        march(1, 7),
        march(2, 7),
    ]


def test_timestamp_arithmetic_ignores_daylight_saving(spark):
    df = create_literal_df(
        spark, [(march(8, 1), DST_GAP_TIME)], "a TIMESTAMP_NTZ, b TIMESTAMP_NTZ"
    )
    assert values(df, hour_start("b")) == [march(8, 2)]
    assert values(df, hours_between(F.col("b"), F.col("a"))) == [-1.5]
