"""Agent commission reports. Commission becomes payable when its invoice is paid."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from bordereau.functions.dates import DEFAULT_ZONE, Months, month_label, month_number
from bordereau.functions.money import TOTAL, total, total_or_zero
from bordereau.functions.validity import in_period
from bordereau.operators.joins import lookup
from bordereau.operators.ordered import OrderedGroups
from bordereau.sources.mart import Mart
from bordereau.sources.scratch import materialize


def payable_commissions(mart: Mart, start: int, end: int) -> DataFrame:
    """Sum commission per peril and recipient for paid invoices last updated in the period.

    `peril_premium` is the peril's premium on those invoices, repeated for each recipient. Perils with no premium
    lines are excluded. Premium and commission are aggregated in a single ledger scan.
    """
    invoices = mart.keyed(
        "invoice",
        where=(col("status") == "paid") & in_period("updated_timestamp", start, end),
    )
    peril_window = Window.partitionBy("peril_locator")
    is_premium = col("type") == "premium"
    return (
        mart.invoiced_lines(invoices)
        .where("type IN ('premium', 'commission')")
        .transform(
            lookup,
            mart.keyed("peril_characteristics", "peril_locator"),
            "peril_characteristics_locator",
        )
        .groupBy("peril_locator", "type", "commission_recipient")
        .agg(total("amount").alias("amount"))
        .withColumns(
            {
                "has_premium": F.max(is_premium).over(peril_window),
                "peril_premium": F.sum(when(is_premium, col("amount")))
                .over(peril_window)
                .cast(TOTAL),
            }
        )
        .where("type = 'commission' AND has_premium")
        .join(
            mart.keyed("peril", "exposure_locator", "name AS peril_name"),
            "peril_locator",
        )
        .transform(
            lookup,
            mart.keyed("exposure", "policy_locator", "name AS exposure_name"),
            "exposure_locator",
        )
        .transform(lookup, mart.keyed("policy", "product_name"), "policy_locator")
        .selectExpr(
            "policy_locator",
            "product_name",
            "exposure_locator",
            "exposure_name",
            "peril_locator",
            "peril_name",
            "commission_recipient",
            "peril_premium",
            "-amount AS commission_amount",
        )
    )


def commission_statements(
    mart: Mart, month: str | None = None, tz: str = DEFAULT_ZONE
) -> DataFrame:
    """Return commission per recipient, currency and month, with the year-to-date total and monthly rank.

    If `month` (`yyyy-MM`) is given, return only its statements, using that year's invoices up to the month end.
    """
    invoice_filter = expr("status = 'paid' AND updated_timestamp IS NOT NULL")
    if month is not None:
        ytd_months = Months.between(f"{month[:4]}-01", month, tz)
        invoice_filter &= in_period(
            "updated_timestamp", ytd_months.start, ytd_months.end
        )
    ytd_window = Window.partitionBy(
        "commission_recipient", "currency", expr("month div 12")
    ).orderBy("month")
    totals = (
        mart.invoiced_lines(
            mart.keyed("invoice", "updated_timestamp", where=invoice_filter)
        )
        .where("type = 'commission'")
        .groupBy(
            "policy_locator",
            "commission_recipient",
            month_number("updated_timestamp", tz).alias("month"),
        )
        .agg(F.sum("amount").alias("amount"))
        .transform(lookup, mart.keyed("policy", "currency"), "policy_locator")
        .groupBy("commission_recipient", "currency", "month")
        .agg(
            count("*").alias("policies"), (-total_or_zero("amount")).alias("commission")
        )
        .withColumn("year_to_date", F.sum("commission").over(ytd_window).cast(TOTAL))
        .transform(materialize, "monthly-commission")
        .withColumn("largest_first", -col("commission"))
    )
    # Recipients are free text, so a month's cardinality may be too high to rank in a single task.
    statements = (
        OrderedGroups.of(
            totals, ["currency", "month"], ["largest_first", "commission_recipient"]
        )
        .rank("month_rank")
        .to_frame()
        .drop("largest_first")
        .withColumn("month_rank", col("month_rank").cast("int"))
        .withColumn("month", month_label("month"))
    )
    return statements if month is None else statements.where(col("month") == month)
