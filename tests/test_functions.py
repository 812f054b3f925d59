"""Tests for the shared column expressions."""

import math
import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

from pyspark.sql.functions import col

from hirelens.functions.dates import in_month, month_from_number, month_number, month_of
from hirelens.functions.numbers import MONEY, RATE, rounded_ratio
from hirelens.functions.text import has_status, is_missing, label
from tests.comparison import rows_of


def exact_quotient(numerator, denominator, scale):
    if denominator <= 0:
        return None
    unscaled = math.floor(
        abs(Fraction(numerator)) / denominator * 10**scale + Fraction(1, 2)
    )
    return Decimal(-unscaled if numerator < 0 else unscaled).scaleb(-scale)


def test_amounts_are_rounded_half_away_from_zero(spark):
    rng = random.Random(0)
    cases = [
        (Decimal("2.01"), 2),
        (Decimal("-2.01"), 2),
        (Decimal("5.00"), 0),
        (Decimal("5.00"), -1),
    ]
    cases += [(Decimal("9999999999999999.99"), 2)]
    cases += [
        (Decimal(rng.randint(-(10**6), 10**6)).scaleb(-2), rng.randint(1, 16))
        for _ in range(500)
    ]
    df = spark.createDataFrame(cases, "amount decimal(18,2), count bigint")
    for amount, count, quotient in df.select(
        "*", rounded_ratio("amount", "count", MONEY)
    ).collect():
        assert quotient == exact_quotient(amount, count, 2)


def test_rates_avoid_double_rounding_for_large_counts(spark):
    just_below_midpoint = (10**14, 2 * 10**18 + 1)
    df = spark.createDataFrame(
        [(1, 32), (100_000, 300_000), just_below_midpoint], "part bigint, whole bigint"
    )
    rates = rows_of(df.select(rounded_ratio("part", "whole", RATE)))
    assert rates == [(Decimal("0.0000"),), (Decimal("0.0313"),), (Decimal("0.3333"),)]


def test_only_spaces_are_trimmed(raw):
    facilities_df = raw("dim_facility", "region", " río ", "a\t", "\xa0", "  ", None)
    cleaned_rows = facilities_df.select(label("region"), is_missing("region")).collect()
    assert cleaned_rows == [
        ("RÍO", False),
        ("A\t", False),
        ("\xa0", False),
        (None, True),
        (None, True),
    ]


def test_status_matching_ignores_only_case_and_trailing_spaces(raw):
    requisitions_df = raw(
        "fact_requisition", "status", "closed  ", " Closed", "Closed\t", None
    )
    matches = requisitions_df.select(has_status("status", "Closed")).collect()
    assert matches == [(True,), (False,), (False,), (None,)]


def test_month_boundary_is_wall_clock_midnight(raw):
    events_df = raw(
        "fact_stage_event",
        "event_ts",
        "2024-02-29 23:59:59.999999",
        "2024-03-01 00:00:00",
    )
    months_df = events_df.select(
        month_of("event_ts"), in_month("event_ts", date(2024, 2, 10), "timestamp_ntz")
    )
    assert rows_of(months_df) == [(date(2024, 2, 1), True), (date(2024, 3, 1), False)]


def test_month_number_round_trips_to_month_start(raw):
    offers_df = raw(
        "fact_offer", "offer_date", "1969-12-31", "1970-01-01", "9999-12-31"
    )
    months_df = offers_df.select(month_from_number(month_number(col("offer_date"))))
    assert rows_of(months_df) == [
        (date(1969, 12, 1),),
        (date(1970, 1, 1),),
        (date(9999, 12, 1),),
    ]
