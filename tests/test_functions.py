"""Tests for column expressions, using Python's datetime and Fraction as reference implementations."""

import random
from datetime import datetime
from decimal import Decimal
from fractions import Fraction
from zoneinfo import ZoneInfo

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bordereau.functions import dates, text
from bordereau.functions.dates import DAY_MILLIS, Months, to_epoch_millis
from bordereau.functions.money import prorate
from tests.support.compare import create_df


def evaluate(spark, schema, rows, *expressions):
    results = create_df(spark, schema, rows).select(*expressions).collect()
    return [tuple(row) if len(row) > 1 else row[0] for row in results]


def reference_prorate(amount, numerator, denominator, places):
    if amount is None or not denominator:
        return None
    scaled = Fraction(amount) * numerator / denominator * 10**places
    return Decimal(
        int(abs(scaled) + Fraction(1, 2)) * (-1 if scaled < 0 else 1)
    ).scaleb(-places)


def assert_prorated_exactly(spark, cases, places):
    results = evaluate(
        spark,
        "amount decimal(18,4), part long, whole long",
        cases,
        prorate("amount", "part", "whole", places),
    )
    assert results == [reference_prorate(*case, places) for case in cases]


@settings(max_examples=15, deadline=None, database=None)
@given(
    cases=st.lists(
        st.tuples(
            st.none()
            | st.integers(-(10**15), 10**15).map(
                lambda unscaled: Decimal(unscaled).scaleb(-4)
            ),
            st.integers(0, 10**12),
            st.integers(-(10**12), 10**12),
        ),
        min_size=20,
        max_size=60,
    ),
    places=st.integers(0, 4),
)
def test_prorate_matches_exact_fraction(spark, cases, places):
    assert_prorated_exactly(spark, cases, places)


@pytest.mark.parametrize("places", [0, 2, 4])
def test_prorate_is_exact_at_and_near_rounding_midpoints(spark, places):
    rng, cases = random.Random(places), []
    for _ in range(1500):
        amount = Decimal(
            rng.choice([-1, 1]) * rng.randrange(1, 10 ** rng.randrange(3, 18))
        ).scaleb(-4)
        denominator = rng.choice([2, 8, 365, 365 * DAY_MILLIS, rng.randrange(1, 2**62)])
        midpoint = Fraction(
            2 * rng.randrange(int(abs(amount) * 10**places) + 1) + 1, 2 * 10**places
        )
        numerator = min(int(midpoint * denominator / abs(Fraction(amount))), 2**62)
        cases += [(amount, numerator + offset, denominator) for offset in (-1, 0, 1)]
    assert_prorated_exactly(spark, cases, places)


def test_prorate_avoids_double_rounding(spark):
    assert_prorated_exactly(
        spark, [(Decimal("1.00"), 157_679_999, 365 * DAY_MILLIS)], 2
    )


def test_prorate_rejects_places_exceeding_amount_scale():
    with pytest.raises(ValueError, match="0 to 4"):
        prorate("amount", 1, 2, places=5)


def test_to_epoch_millis_uses_given_timezone_unless_input_has_offset():
    assert to_epoch_millis("2022-11-22") == 1669100400000
    assert to_epoch_millis("2022-08-01", "America/New_York") == 1659326400000
    assert to_epoch_millis("1970-01-01T00:00:00.001+00:00") == 1


def test_day_starts_at_local_midnight(spark):
    timestamps = [(1669100399999,), (1669100400000,), (25_199_999,), (None,)]
    days = evaluate(spark, "at long", timestamps, dates.format_date("at", "yyyyMMdd"))
    assert days == ["20221121", "20221122", "19691231", None]


@pytest.mark.parametrize("zone", ["America/Denver", "Asia/Kathmandu", "UTC"])
def test_days_months_and_quarters_respect_timezone(spark, zone):
    rng = random.Random(zone)
    timestamps = [rng.randrange(-(10**11), 2 * 10**12) for _ in range(300)]
    timestamps += [
        to_epoch_millis(day, zone) + offset
        for day in ("2022-01-01", "2022-07-01")
        for offset in (-1, 0)
    ]
    labels = evaluate(
        spark,
        "at long",
        [(timestamp,) for timestamp in timestamps],
        dates.local_date("at", zone),
        dates.month_label(dates.month_number("at", zone)),
        dates.quarter_label(dates.quarter_number("at", zone)),
    )
    local_datetimes = [
        datetime.fromtimestamp(timestamp // 1000, ZoneInfo(zone))
        for timestamp in timestamps
    ]
    assert labels == [
        (dt.date(), f"{dt:%Y-%m}", f"{dt.year}-Q{(dt.month + 2) // 3}")
        for dt in local_datetimes
    ]


def test_whole_days_counts_complete_wall_clock_days(spark):
    # Daylight saving time starts in Denver between these two noon timestamps, so they are 23 hours apart.
    noon_timestamps = tuple(
        to_epoch_millis(f"2022-03-{day}T12:00", "America/Denver") for day in (12, 13)
    )
    day_count_exprs = (
        dates.whole_days("start", "end", zone) for zone in ("America/Denver", "-07:00")
    )
    assert evaluate(
        spark,
        "start long, end long",
        [noon_timestamps, (1, 2 * DAY_MILLIS)],
        *day_count_exprs,
    ) == [(1, 0), (1, 1)]


def test_month_close_lookup_supports_exclusive_and_inclusive_boundaries(spark):
    months = Months.between("2022-11", "2023-01")
    month_close = to_epoch_millis("2022-12-01")
    month_offsets = evaluate(
        spark,
        "at long",
        [
            (0,),
            (month_close - 1,),
            (month_close,),
            (month_close + 1,),
            (months.end,),
            (2**63 - 1,),
            (None,),
        ],
        months.first_closing_after("at") - months.first,
        months.first_closing_from("at") - months.first,
    )
    assert month_offsets == [
        (0, 0),
        (0, 0),
        (1, 0),
        (1, 1),
        (3, 2),
        (3, 3),
        (None, None),
    ]


def test_months_between_rejects_reversed_range():
    with pytest.raises(ValueError, match="before the first"):
        Months.between("2023-01", "2022-12")


def test_free_text_values_are_normalized(spark):
    values = [(" Zéphyr ",), ("  ",), (None,)]
    normalized = evaluate(
        spark, "value string", values, text.category("value"), text.identifier("value")
    )
    assert normalized == [("zéphyr", "ZéPHYR"), (None, None), (None, None)]


def test_readable_amount_parses_only_plain_decimals(spark):
    invalid_values = [
        "12,500",
        "n/a",
        "",
        "-5",
        "1.",
        "1.234",
        "1e3",
        "7\n",
        "٣",
        "1234567890123",
    ]
    values = [(value,) for value in [" 12.5 ", "999999999999.99", *invalid_values]]
    amounts = evaluate(spark, "value string", values, text.readable_amount("value"))
    assert amounts == [
        Decimal("12.5"),
        Decimal("999999999999.99"),
        *[None] * len(invalid_values),
    ]


@pytest.mark.parametrize("tz", ["-07:00", "America/Denver"])
def test_quarter_starts_at_local_midnight(spark, tz):
    quarter_starts = evaluate(
        spark,
        "n int",
        [(2022 * 4 + i,) for i in range(4)],
        dates.quarter_start("n", tz),
    )
    assert quarter_starts == [
        to_epoch_millis(f"2022-{month:02d}-01", tz) for month in (1, 4, 7, 10)
    ]
