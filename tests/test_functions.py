"""Tests for exact arithmetic and for timestamp functions independent of the session time zone."""

import math
from datetime import UTC, datetime, timedelta, timezone
from decimal import Decimal
from fractions import Fraction

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tradetape.functions import times
from tradetape.functions.numbers import rounded_ratio

AMOUNTS = st.decimals(-(10**15), 10**15, places=6) | st.decimals(-3, 3, places=3)


def reference_rounded_ratio(
    numerator: Decimal, denominator: Decimal
) -> Fraction | None:
    if denominator == 0:
        return None
    quotient = Fraction(numerator) / Fraction(denominator)
    hundredths = math.floor(abs(quotient) * 100 + Fraction(1, 2))
    return Fraction(hundredths if quotient > 0 else -hundredths, 100)


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.tuples(AMOUNTS, AMOUNTS), min_size=30, max_size=60))
@example(
    [
        (Decimal(201), Decimal(200)),
        (Decimal(201), Decimal(-200)),
        (Decimal(1), Decimal(0)),
    ]
)
@example([(Decimal("1004999999999999.999999"), Decimal(10**15))])
def test_ratio_rounds_half_away_from_zero_without_double_rounding(spark, pairs):
    df = spark.createDataFrame(pairs, "n decimal(38,6), d decimal(38,6)")
    ratios = df.select(rounded_ratio(F.col("n"), F.col("d"))).collect()
    assert [ratio for (ratio,) in ratios] == [
        reference_rounded_ratio(*pair) for pair in pairs
    ]


def test_timestamps_in_dst_gap_and_before_epoch_are_exact(spark):
    for dt in (
        datetime(2023, 10, 1, 2, 30, 0, 1),
        datetime(1969, 12, 31, 23, 59, 59, 999999),
    ):
        timestamp_col = times.time_literal(dt)
        df = spark.range(1).select(
            times.from_epoch_micros(times.to_epoch_micros(timestamp_col)),
            times.to_utc_ntz(F.lit(dt.replace(tzinfo=UTC))),
            times.period_start(timestamp_col, times.HOUR),
        )
        assert df.first() == (dt, dt, dt.replace(minute=0, second=0, microsecond=0))


def test_timezone_aware_datetime_is_converted_to_utc():
    tz = timezone(timedelta(hours=2))
    assert times.to_naive_utc(datetime(2024, 1, 1, 1, tzinfo=tz)) == datetime(
        2023, 12, 31, 23
    )


def test_seconds_are_rounded_half_up(spark):
    seconds = [
        times.round_to_seconds(F.lit(micros))
        for micros in (1, 499_999, 500_000, 2_500_000)
    ]
    assert spark.range(1).select(seconds).first() == (0, 0, 1, 3)
