"""Loss development triangles and reserve estimates by accident quarter.

Each product and currency has a triangle, with a row per accident quarter and a column per development age in quarters.
Development factors are volume-weighted and default to 1 when the denominator is zero or null. There is no tail factor.
Claims are aggregated into triangles first, so window partitions hold at most one row per calendar quarter.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    product,
    sequence,
    try_divide,
)

from bordereau.functions.dates import (
    DEFAULT_ZONE,
    quarter_label,
    quarter_number,
    quarter_start,
)
from bordereau.functions.money import TOTAL, prorate
from bordereau.functions.validity import in_period, is_issued_and_current
from bordereau.operators.joins import balanced_lookup, lookup
from bordereau.operators.latest import latest_per_group
from bordereau.operators.periods import totals_by_period
from bordereau.plans.books import BOOK_KEYS, policy_books
from bordereau.plans.claims import latest_incident_timestamps
from bordereau.plans.incurred import reserve_versions
from bordereau.plans.losses import paid_per_sub_claim
from bordereau.sources.mart import Mart
from bordereau.sources.scratch import materialize


def loss_triangle(
    mart: Mart, start: int, end: int, tz: str = DEFAULT_ZONE
) -> DataFrame:
    """Return losses paid before `end` for incidents in the period, by accident quarter and age in quarters.

    There is one triangle per product and currency. Expenses are excluded, and ages with no payments are zero-filled.
    """
    return _build_triangle(
        _losses_by_age(mart, start, end, tz), ["paid"], end, tz
    ).select(
        *BOOK_KEYS,
        quarter_label("accident").alias("accident_quarter"),
        "age",
        col("paid").cast(TOTAL),
        col("paid_to_date").cast(TOTAL).alias("cumulative_paid"),
    )


def incurred_loss_triangle(
    mart: Mart, start: int, end: int, tz: str = DEFAULT_ZONE
) -> DataFrame:
    """Return the `loss_triangle` rows with outstanding case reserves and incurred losses (paid plus reserves).

    A reserve carries forward until it is changed. `incurred` is the change from the previous age and may be negative.
    """
    return _build_paid_and_reserved_triangle(mart, start, end, tz).select(
        *BOOK_KEYS,
        quarter_label("accident").alias("accident_quarter"),
        "age",
        col("paid_to_date").cast(TOTAL).alias("cumulative_paid"),
        col("reserved_to_date").cast(TOTAL).alias("case_reserve"),
        expr("paid_to_date + reserved_to_date")
        .cast(TOTAL)
        .alias("cumulative_incurred"),
        expr("paid + reserved").cast(TOTAL).alias("incurred"),
    )


def chain_ladder_reserves(
    mart: Mart, start: int, end: int, tz: str = DEFAULT_ZONE
) -> DataFrame:
    """Estimate the ultimate loss and unpaid reserve for each accident quarter of `loss_triangle`.

    Development factors are volume-weighted and default to 1 where nothing had been paid. There is no tail factor.
    """
    triangle = _build_triangle(_losses_by_age(mart, start, end, tz), ["paid"], end, tz)
    return (
        _project_to_ultimate(triangle, "paid_to_date")
        .select(
            *BOOK_KEYS,
            "accident_quarter",
            col("paid_to_date").cast(TOTAL),
            "factor_to_ultimate",
        )
        .withColumn("ultimate", expr("paid_to_date * factor_to_ultimate"))
        .withColumn("reserve", expr("round(ultimate - paid_to_date, 2)"))
    )


def incurred_chain_ladder(
    mart: Mart, start: int, end: int, tz: str = DEFAULT_ZONE
) -> DataFrame:
    """Estimate the ultimate loss for each accident quarter of `incurred_loss_triangle`.

    Case reserves are set long before claims are paid, so this gives immature quarters a reserve where the paid chain
    ladder gives none. The unpaid `reserve` is the `case_reserve` plus a `bulk_reserve` for unreported claims and
    development on known claims. The bulk reserve is negative where case reserves tend to be overestimated.
    """
    triangle = _build_paid_and_reserved_triangle(mart, start, end, tz)
    incurred = triangle.withColumn(
        "incurred_to_date", expr("paid_to_date + reserved_to_date").cast(TOTAL)
    )
    return (
        _project_to_ultimate(
            incurred, "incurred_to_date", "paid_to_date", "reserved_to_date"
        )
        .select(
            *BOOK_KEYS,
            "accident_quarter",
            col("paid_to_date").cast(TOTAL),
            col("reserved_to_date").cast(TOTAL).alias("case_reserve"),
            "factor_to_ultimate",
            expr("incurred_to_date * factor_to_ultimate AS ultimate"),
            expr("incurred_to_date * (factor_to_ultimate - 1) AS bulk_reserve"),
        )
        .withColumn("reserve", expr("case_reserve + bulk_reserve"))
    )


def cape_cod_reserves(
    mart: Mart, start: int, end: int, tz: str = DEFAULT_ZONE
) -> DataFrame:
    """Estimate each accident quarter's reserve from its earned premium, using the Cape Cod method.

    The chain ladder scales paid losses, so it is volatile for immature quarters and gives no reserve to
    those without payments. Here a quarter's `reserve` is the undeveloped share of its earned premium times the
    book's `expected_loss_ratio`: total paid losses divided by total developed premium. Values are null
    where reversals or missing premium would cause division by zero.
    """
    earned = _earned_by_quarter(mart, start, end, tz).withColumn("age", lit(0))
    amounts = _losses_by_age(mart, start, end, tz).unionByName(
        earned, allowMissingColumns=True
    )
    book_window = Window.partitionBy(*BOOK_KEYS)
    developed_premium = F.sum(col("earned_to_date") * col("developed")).over(
        book_window
    )
    return (
        _project_to_ultimate(
            _build_triangle(amounts, ["paid", "earned"], end, tz),
            "paid_to_date",
            "earned_to_date",
        )
        .withColumn("developed", expr("try_divide(1, factor_to_ultimate)"))
        .withColumn(
            "expected_loss_ratio",
            try_divide(F.sum("paid_to_date").over(book_window), developed_premium),
        )
        .selectExpr(
            *BOOK_KEYS,
            "accident_quarter",
            f"CAST(earned_to_date AS {TOTAL}) AS earned_premium",
            f"CAST(paid_to_date AS {TOTAL}) AS paid_to_date",
            "developed",
            "expected_loss_ratio",
            "earned_to_date * (1 - developed) * expected_loss_ratio AS reserve",
        )
    )


def unreported_claims(
    mart: Mart, start: int, end: int, tz: str = DEFAULT_ZONE
) -> DataFrame:
    """Estimate incurred but not reported (IBNR) claim counts per accident quarter as of `end`.

    Applies the chain ladder to counts of non-discarded claims, using each claim's creation quarter to derive its age.
    """
    reported_claims = (
        mart.keyed(
            "claim", "policy_locator", "created_timestamp", where="discarded = false"
        )
        .where(col("created_timestamp") < end)
        .join(_claim_accident_quarters(mart, start, end, tz), "claim_locator")
        .transform(lookup, policy_books(mart), "policy_locator")
        .withColumn("made_in", quarter_number("created_timestamp", tz))
        .selectExpr(
            *BOOK_KEYS,
            "accident",
            "greatest(made_in - accident, 0) AS age",
            "1 AS claims",
        )
    )
    return _project_to_ultimate(
        _build_triangle(reported_claims, ["claims"], end, tz), "claims_to_date"
    ).selectExpr(
        *BOOK_KEYS,
        "accident_quarter",
        "claims_to_date AS reported_claims",
        "factor_to_ultimate",
        "claims_to_date * (factor_to_ultimate - 1) AS unreported_claims",
    )


def _claim_accident_quarters(mart: Mart, start: int, end: int, tz: str) -> DataFrame:
    """Return the `accident` quarter number of each claim whose incident falls in the period."""
    incidents = latest_incident_timestamps(mart).where(
        in_period("incident_timestamp", start, end)
    )
    return incidents.select(
        "claim_locator", quarter_number("incident_timestamp", tz).alias("accident")
    )


def _accident_claim_lines(mart: Mart, start: int, end: int, tz: str) -> DataFrame:
    """Return the period's sub-claims by book and `accident`. Claims with none keep a row so their quarter appears."""
    return (
        mart.claim_lines(keep_empty_claims=True)
        .where("discarded = false")
        .transform(
            lookup, _claim_accident_quarters(mart, start, end, tz), "claim_locator"
        )
        .transform(lookup, policy_books(mart), "policy_locator")
        .select(
            *BOOK_KEYS,
            "accident",
            "claim_locator",
            "sub_claim_locator",
            "loss_reserve_id",
        )
    )


def _losses_by_age(mart: Mart, start: int, end: int, tz: str) -> DataFrame:
    return _paid_by_age(_accident_claim_lines(mart, start, end, tz), mart, end, tz)


def _paid_by_age(claim_lines: DataFrame, mart: Mart, end: int, tz: str) -> DataFrame:
    """Return `paid` losses by age for each `_accident_claim_lines` row, keeping rows with no payments."""
    losses = mart["claim_payable"].where(
        (col("reserve_type") == "loss") & (col("created_timestamp") < end)
    )
    payments = paid_per_sub_claim(
        losses, quarter_number("created_timestamp", tz).alias("paid_in")
    )
    joined = lookup(
        claim_lines, payments, "sub_claim_locator", "left", spread_by="claim_locator"
    )
    return joined.selectExpr(
        *BOOK_KEYS, "accident", "greatest(paid_in - accident, 0) AS age", "paid"
    )


def _reserve_changes_by_age(
    claim_lines: DataFrame, mart: Mart, end: int, tz: str
) -> DataFrame:
    """Return the net reserve change (`reserved`) by age for each `_accident_claim_lines` row."""
    versions = reserve_versions(mart, end).withColumn(
        "set_in", quarter_number("created_timestamp", tz)
    )
    # Deduplicate to the latest version per reserve and quarter before applying the lag.
    prev_amount = lag("amount", default=0).over(
        Window.partitionBy("reserve_id").orderBy("set_in")
    )
    changes = latest_per_group(
        versions, ["reserve_id", "set_in"], ["created_timestamp", "id"]
    ).select(
        col("reserve_id").alias("loss_reserve_id"),
        "set_in",
        (col("amount") - prev_amount).alias("reserved"),
    )
    joined = lookup(claim_lines, changes, "loss_reserve_id")
    return joined.selectExpr(
        *BOOK_KEYS, "accident", "greatest(set_in - accident, 0) AS age", "reserved"
    )


def _build_paid_and_reserved_triangle(
    mart: Mart, start: int, end: int, tz: str
) -> DataFrame:
    """Build a development triangle of the `paid` and `reserved` measures."""
    claim_lines = materialize(
        _accident_claim_lines(mart, start, end, tz), "accident-lines"
    )
    paid = _paid_by_age(claim_lines, mart, end, tz)
    reserved = _reserve_changes_by_age(claim_lines, mart, end, tz)
    return _build_triangle(
        paid.unionByName(reserved, allowMissingColumns=True),
        ["paid", "reserved"],
        end,
        tz,
    )


def _earned_by_quarter(mart: Mart, start: int, end: int, tz: str) -> DataFrame:
    """Return each current segment's `earned` premium per `accident` quarter in the period, prorated by millisecond."""
    earn_start = greatest("start_timestamp", lit(start))
    earn_end = least("end_timestamp", lit(end))
    quarter = col("accident")
    overlap_ms = least(earn_end, quarter_start(quarter + 1, tz)) - greatest(
        earn_start, quarter_start(quarter, tz)
    )
    return (
        mart["peril_characteristics"]
        .where(
            is_issued_and_current()
            & expr("start_timestamp < end_timestamp")
            & (earn_start < earn_end)
        )
        .transform(
            balanced_lookup,
            policy_books(mart),
            "policy_locator",
            "locator",
            like=mart["peril_characteristics"],
        )
        .withColumn(
            "accident",
            explode(
                sequence(
                    quarter_number(earn_start, tz), quarter_number(earn_end - 1, tz)
                )
            ),
        )
        .withColumn(
            "earned",
            prorate("premium", overlap_ms, expr("end_timestamp - start_timestamp")),
        )
        .select(*BOOK_KEYS, "accident", "earned")
    )


def _build_triangle(
    amounts_by_age: DataFrame, measures: Sequence[str], end: int, tz: str
) -> DataFrame:
    """Sum each measure per book, `accident` quarter and `age` up to `end`, with a `_to_date` running total."""
    latest_age = quarter_number(end - 1, tz) - col("accident")
    return totals_by_period(
        amounts_by_age, [*BOOK_KEYS, "accident"], "age", measures, 0, latest_age
    )


def _project_to_ultimate(
    triangle: DataFrame, measure: str, *extra_columns: str
) -> DataFrame:
    """Return each `accident_quarter` at its latest age, with the `factor_to_ultimate` of the cumulative `measure`."""
    accident_window = Window.partitionBy(*BOOK_KEYS, "accident").orderBy("age")
    age_desc_window = Window.partitionBy(*BOOK_KEYS).orderBy(desc("age"))
    # The latest diagonal has at most one accident quarter per age, so max() picks that row's values.
    diagonal = (
        f"max({name}) FILTER (WHERE later IS NULL) AS {name}"
        for name in ("accident", measure, *extra_columns)
    )
    return (
        triangle.withColumn("later", lead(measure).over(accident_window))
        .groupBy(*BOOK_KEYS, "age")
        .agg(
            expr("double(sum(later)) AS after"),
            expr(f"double(sum({measure}) FILTER (WHERE later IS NOT NULL)) AS before"),
            *map(expr, diagonal),
        )
        .withColumn("factor", expr("coalesce(try_divide(after, before), 1)"))
        .withColumn("factor_to_ultimate", product("factor").over(age_desc_window))
        .where("accident IS NOT NULL")
        .withColumn("accident_quarter", quarter_label("accident"))
    )
