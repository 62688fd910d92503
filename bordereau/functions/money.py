"""Exact decimal totals and proration."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, try_divide, try_mod, when

from bordereau.functions.columns import Operand, as_column
from bordereau.functions.dates import DEFAULT_ZONE, whole_days

MONEY = "decimal(18,4)"
TOTAL = "decimal(28,4)"


def total(amount: Operand) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return F.sum(amount).cast(TOTAL)


def or_zero(amount: Operand) -> Column:
    """Replace a null amount with 0."""
    return coalesce(amount, lit(0))


def total_or_zero(amount: Operand) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return or_zero(F.sum(amount)).cast(TOTAL)


def prorate(
    amount: Operand, numerator: Operand, denominator: Operand, places: int = 2
) -> Column:
    """Compute `amount * numerator / denominator`, rounded exactly, half away from zero; null if `denominator` is 0.

    High-precision decimal arithmetic is several times slower than floating point, so it is only a fallback. Below
    1e11 units of the last decimal place, the error of a double is less than 1e-4 units. If the value is also more
    than 1e-3 units from a rounding midpoint, it rounds to the same result as the exact quotient.
    """
    if not 0 <= places <= 4:
        raise ValueError(f"amounts have 0 to 4 decimal places, not {places}")
    amount = as_column(amount)
    numerator = as_column(numerator)
    denominator = as_column(denominator)
    estimate = try_divide(amount.cast("double") * numerator * 10**places, denominator)
    units = rint(estimate)
    is_safe = (F.abs(estimate) < 1e11) & (F.abs(estimate - units) < 0.499)
    fast_result = units.cast("bigint").cast("decimal(12,0)") * Decimal(1).scaleb(
        -places
    )
    return (
        when(is_safe, fast_result)
        .otherwise(_prorate_in_decimals(amount, numerator, denominator, places))
        .cast(TOTAL)
    )


def _prorate_in_decimals(
    amount: Column, numerator: Column, denominator: Column, places: int
) -> Column:
    """Prorate using decimal arithmetic, avoiding double rounding.

    Spark rounds a high-precision quotient to six places, and rounding that again can be off by a cent. Subtracting
    the remainder first truncates the quotient to five places instead, which never crosses a rounding midpoint.
    """
    dividend = amount * numerator.cast("decimal(19,0)")
    divisor = denominator.cast("decimal(19,0)")
    remainder = try_mod(dividend, divisor * Decimal("0.00001"))
    return F.round(try_divide(dividend - remainder, divisor), places)


def unearned_amount(as_of: Operand, places: int = 2, clamp: bool = False) -> Column:
    """Return the portion of a ledger line's `amount` that is unearned at `as_of`, prorated by millisecond.

    Before coverage starts, the remaining time exceeds the line's period, so the result exceeds the amount
    unless `clamp` is set. The result is null if the amount or either bound is null, or the period has zero length.
    """
    amount = col("amount")
    start = col("start_timestamp")
    end = col("end_timestamp")
    as_of = as_column(as_of)
    unearned = when(end <= as_of, 0)
    if clamp:
        unearned = unearned.when(start >= as_of, F.round(amount, places))
    unearned = unearned.otherwise(prorate(amount, end - as_of, end - start, places))
    return when(amount.isNotNull() & (start != end), unearned)


def earned_premium_unrounded(as_of: Operand, tz: str = DEFAULT_ZONE) -> Column:
    """Return the `premium` a started segment has earned by `as_of`, prorated by whole days, as a double.

    Expired and open-ended segments are fully earned. An unexpired segment shorter than a day returns null.
    """
    premium = col("premium").cast("double")
    elapsed_days, term_days = _days_elapsed_and_term(as_of, tz)
    return when(
        _is_unexpired(as_of), try_divide(premium * elapsed_days, term_days)
    ).otherwise(premium)


def earned_premium_booked(as_of: Operand, tz: str = DEFAULT_ZONE) -> Column:
    """Return the booked equivalent of `earned_premium_unrounded`: rounded exactly to cents, with 0 for null."""
    prorated_premium = prorate("premium", *_days_elapsed_and_term(as_of, tz))
    return or_zero(
        when(_is_unexpired(as_of), prorated_premium).otherwise(F.round("premium", 2))
    )


def _is_unexpired(as_of: Operand) -> Column:
    return col("end_timestamp") > as_column(as_of)


def _days_elapsed_and_term(as_of: Operand, tz: str) -> tuple[Column, Column]:
    return whole_days("start_timestamp", as_of, tz), whole_days(
        "start_timestamp", "end_timestamp", tz
    )
