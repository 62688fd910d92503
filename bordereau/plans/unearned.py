"""Unearned premium reports: premium invoiced for future coverage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, greatest, lag, sequence

from bordereau.functions.dates import Months, month_label
from bordereau.functions.money import TOTAL, total, total_or_zero, unearned_amount
from bordereau.operators.joins import lookup
from bordereau.operators.periods import totals_by_period
from bordereau.plans.books import BOOK_KEYS, policy_books
from bordereau.sources.mart import Mart

_AMOUNT_COLUMNS = ("total_amount", "earned_amount", "unearned_amount")


def unearned_premium(
    mart: Mart,
    as_of: int,
    currency_decimals: int = 2,
    include_fully_earned: bool = False,
    clamp: bool = False,
) -> DataFrame:
    """Split each policy's premium invoiced by `as_of` into earned and unearned amounts, sorted by policy.

    Each ledger line is prorated and rounded to `currency_decimals` individually. For coverage billed in advance,
    the unearned amount exceeds the total and the earned amount is negative, unless `clamp` is set. Lines with a
    zero-length period contribute only to the total. Policies with no unearned premium are excluded unless
    `include_fully_earned` is set.
    """
    sum_exprs = [total(column).alias(column) for column in _AMOUNT_COLUMNS]
    invoices = mart.keyed(
        "invoice", "policy_locator", where=col("created_timestamp") <= as_of
    )
    policy_totals = (
        _premium_lines(mart)
        .withColumn("unearned_amount", unearned_amount(as_of, currency_decimals, clamp))
        .selectExpr(
            "*", "amount AS total_amount", "amount - unearned_amount AS earned_amount"
        )
        .groupBy("invoice_locator")
        .agg(*sum_exprs)
        .join(invoices, "invoice_locator")
        .groupBy("policy_locator")
        .agg(*sum_exprs)
    )
    if not include_fully_earned:
        policy_totals = policy_totals.where("unearned_amount != 0")
    return (
        policy_totals.join(mart.keyed("policy", "product_name"), "policy_locator")
        .select("policy_locator", "product_name", *_AMOUNT_COLUMNS)
        .orderBy("policy_locator")
    )


def unearned_premium_rollforward(mart: Mart, months: Months) -> DataFrame:
    """Return the monthly reserve rollforward per product and currency: `opening + billed - earned = closing`.

    Each line is valued only at the month ends between its invoice date and the end of its coverage, so a monthly
    instalment explodes to just one or two rows.
    """
    # An extra leading month collects all earlier activity; its closing balance is the first opening balance.
    periods = Months(months.first - 1, months.last, months.tz)
    invoices = lookup(
        mart.keyed(
            "invoice",
            "policy_locator",
            "created_timestamp",
            where="created_timestamp IS NOT NULL",
        ),
        policy_books(mart),
        "policy_locator",
    ).select(
        "invoice_locator",
        *BOOK_KEYS,
        periods.first_closing_after("created_timestamp").alias("billed_in"),
    )
    last_reserve_month = greatest(
        "billed_in", periods.first_closing_from("end_timestamp") - 1
    )
    monthly_amounts = (
        _premium_lines(mart)
        .where("amount IS NOT NULL AND start_timestamp < end_timestamp")
        .transform(lookup, invoices, "invoice_locator")
        .withColumn("month", explode(sequence("billed_in", last_reserve_month)))
        .withColumn("close", periods.close("month"))
        .withColumn("billed", expr("if(month = billed_in, amount, NULL)"))
        .withColumn("closing", unearned_amount("close", clamp=True))
    )
    return (
        totals_by_period(
            monthly_amounts,
            BOOK_KEYS,
            "month",
            ["billed", "closing"],
            periods.first,
            periods.last,
        )
        .withColumn(
            "opening",
            lag("closing").over(Window.partitionBy(*BOOK_KEYS).orderBy("month")),
        )
        .where(col("month") >= months.first)
        .withColumn("earned", expr("opening + billed - closing"))
        .select(
            month_label("month").alias("month"),
            *BOOK_KEYS,
            *(
                col(column).cast(TOTAL)
                for column in ("opening", "billed", "earned", "closing")
            ),
        )
    )


def unbilled_premium(mart: Mart, as_of: int) -> DataFrame:
    """Return premium posted but not yet invoiced at `as_of`, per product and currency.

    These are the lines that `unearned_premium` excludes. Their `earned_amount` is earned but unbilled premium,
    which is accrued as an asset.
    """
    invoices = mart.keyed("invoice", where=col("created_timestamp") <= as_of)
    return (
        _premium_lines(mart)
        .where(col("posted_timestamp") <= as_of)
        .transform(lookup, invoices, "invoice_locator", "left_anti", spread_by="id")
        .withColumn("earned_amount", col("amount") - unearned_amount(as_of, clamp=True))
        .groupBy("policy_locator")
        .agg(
            count("*").alias("lines"),
            F.sum("amount").alias("amount"),
            total("earned_amount").alias("earned"),
        )
        .join(policy_books(mart), "policy_locator")
        .groupBy(*BOOK_KEYS)
        .agg(
            count("*").alias("policies"),
            F.sum("lines").alias("lines"),
            total_or_zero("amount").alias("unbilled_amount"),
            total_or_zero("earned").alias("earned_amount"),
        )
    )


def _premium_lines(mart: Mart) -> DataFrame:
    return mart["financial_transaction"].where("type = 'premium'")
