"""Tests that tasks stay balanced without adaptive query execution when one policy has a third of the ledger rows."""

from unittest.mock import patch

import pytest

from bordereau.operators.joins import balanced_lookup, lookup
from bordereau.plans import ledger
from bordereau.streaming import totals
from tests.support.book import INVOICE, POLICY, make_transaction
from tests.support.compare import max_task_row_share, collect_sorted_rows, settings


@pytest.fixture
def skewed(spark, book, as_on_a_cluster):
    def get_policy_locator(index: int) -> str | None:
        return (
            "P0" if index % 3 == 0 else None if index % 10 == 1 else f"P{index % 499}"
        )

    invoice_locators = [f"I{i}" for i in range(401)]
    foreign_keys = (
        {
            "policy_locator": get_policy_locator(i),
            "invoice_locator": invoice_locators[i % 401],
        }
        for i in range(9000)
    )
    mart = book(
        insurance_policy=[POLICY | {"locator": f"P{i}"} for i in range(499)],
        financial_transaction=[
            make_transaction(i, 1, posted_timestamp=5, **keys)
            for i, keys in enumerate(foreign_keys)
        ],
        invoice=[
            INVOICE | {"locator": locator, "id": i}
            for i, locator in enumerate(invoice_locators)
        ],
        invoice_payment=[
            {"invoice_locator": locator, "posted_timestamp": 5}
            for locator in invoice_locators
        ],
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield mart


def quarantined_by_the_stream(mart):
    with patch.object(totals, "LiveTable") as mock_live_table:
        totals.ledger_daily_totals(mart["financial_transaction"], mart, "unused")
    *_, get_rejected_rows = mock_live_table.call_args.args
    return get_rejected_rows(mart["financial_transaction"])


@pytest.mark.parametrize(
    ("module", "report"),
    [
        (ledger, lambda mart: ledger.financial_transactions(mart, 0, 9)),
        (ledger, lambda mart: ledger.paid_financial_transactions(mart, 0, 9)),
        (totals, quarantined_by_the_stream),
    ],
)
def test_policy_join_mitigates_skew_and_preserves_results(skewed, module, report):
    def run_report(join_fn) -> tuple[float, list]:
        joined_dfs = []
        with patch.object(
            module,
            "balanced_lookup",
            lambda *args, **kwargs: joined_dfs.append(join_fn(*args, **kwargs))
            or joined_dfs[0],
        ):
            rows = collect_sorted_rows(report(skewed))
        return max_task_row_share(*joined_dfs), rows

    baseline_share, baseline_rows = run_report(
        lambda df, lookup_df, on, _, how="inner", like=None: lookup(
            df, lookup_df, on, how
        )
    )
    balanced_share, balanced_rows = run_report(balanced_lookup)
    assert (
        balanced_share < 1.6 / 8 < 1 / 3 < baseline_share
        and balanced_rows == baseline_rows != []
    )
