"""Running totals for the ledger and written premium."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from bordereau.functions.dates import DEFAULT_ZONE, format_date, local_date
from bordereau.functions.money import TOTAL
from bordereau.operators.joins import balanced_lookup, lookup
from bordereau.plans.books import BOOK_KEYS, policy_books
from bordereau.plans.written import premium_movements
from bordereau.sources.keyed_table import TableSpec
from bordereau.sources.mart import Mart
from bordereau.streaming.live_table import LiveTable

_DAILY_TOTALS_SPEC = TableSpec(
    keys={
        "day": "date",
        "product_name": "string",
        "currency": "string",
        "type": "string",
    },
    values={
        "transactions": ("bigint", "sum(transactions)"),
        "amount": (TOTAL, "coalesce(sum(amount), 0)"),
    },
)
_WRITTEN_PREMIUM_SPEC = TableSpec(
    keys={"month": "string", "product_name": "string", "currency": "string"},
    values={
        "booked": (TOTAL, "coalesce(sum(booked), 0)"),
        "released": (TOTAL, "coalesce(sum(released), 0)"),
    },
)


def ledger_daily_totals(
    postings: DataFrame, mart: Mart, output: str, tz: str = DEFAULT_ZONE
) -> LiveTable:
    """Count and sum a stream of ledger postings by posting date, product, currency and type.

    Late-arriving rows count toward their posting date. Rows with a null posted timestamp or no matching policy
    in `mart` are quarantined.
    """
    policies = mart.keyed("policy", *BOOK_KEYS, "true AS has_policy")

    def prepare_batch(batch_df: DataFrame) -> DataFrame:
        return (
            batch_df.where("posted_timestamp IS NOT NULL")
            .groupBy(
                "policy_locator",
                local_date("posted_timestamp", tz).alias("day"),
                "type",
            )
            .agg(count("*").alias("transactions"), F.sum("amount").alias("amount"))
            .transform(lookup, policies, "policy_locator")
        )

    def select_invalid_rows(batch_df: DataFrame) -> DataFrame:
        reason_expr = "if(posted_timestamp IS NULL, 'no posted time', 'no such policy') AS quarantine_reason"
        joined_df = balanced_lookup(batch_df, policies, "policy_locator", "id", "left")
        return joined_df.where(
            "posted_timestamp IS NULL OR has_policy IS NULL"
        ).selectExpr(*batch_df.columns, reason_expr)

    return LiveTable(
        postings,
        output,
        _DAILY_TOTALS_SPEC,
        prepare_batch,
        select_invalid_rows,
        parameters={"tz": tz},
    )


def written_premium(
    segments: DataFrame, mart: Mart, output: str, tz: str = DEFAULT_ZONE
) -> LiveTable:
    """Sum booked and released premium from a stream of peril segments by month, product and currency.

    Assumes each segment arrives exactly once. Unissued segments and those with no policy in `mart` are ignored.
    """
    policies = policy_books(mart)

    def prepare_batch(batch_df: DataFrame) -> DataFrame:
        return (
            premium_movements(batch_df)
            .groupBy(
                "policy_locator",
                format_date("movement_timestamp", "yyyy-MM", tz).alias("month"),
            )
            .agg(F.sum("booked").alias("booked"), F.sum("released").alias("released"))
            .transform(lookup, policies, "policy_locator")
        )

    def add_net_written(stored_df: DataFrame) -> DataFrame:
        return stored_df.selectExpr(
            "*", f"CAST(booked - released AS {TOTAL}) AS net_written"
        )

    projected_df = segments.select(
        "policy_locator", "premium", "issued_timestamp", "replaced_timestamp"
    )
    return LiveTable(
        projected_df,
        output,
        _WRITTEN_PREMIUM_SPEC,
        prepare_batch,
        present=add_net_written,
        parameters={"tz": tz},
    )
