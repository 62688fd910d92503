"""Hand-computed tests for case reserves, the journal and the pricing table over one claim's lifecycle."""

import pytest

from bordereau import read_tables
from bordereau.functions.dates import Months, to_epoch_millis
from bordereau.jobs import journal
from bordereau.jobs.exports import export_loss_run
from bordereau.jobs.load import mart_load
from bordereau.jobs.pricing_experience import pricing_experience_table
from bordereau.plans.incurred import (
    case_reserve_rollforward,
    reserve_runoff,
    stale_reserves,
)
from bordereau.plans.reserving import incurred_chain_ladder, incurred_loss_triangle
from bordereau.sources.run_log import RunLog
from tests.support.book import (
    CLAIM,
    POLICY,
    SUB_CLAIM,
    make_transaction,
    payable,
    make_reserve,
    make_segment,
    version,
)
from tests.support.compare import collect_sorted_rows

JAN, FEB, MAR, APR, JUL = (
    to_epoch_millis(f"2022-0{month}-01") for month in (1, 2, 3, 4, 7)
)


@pytest.fixture
def mart(book):
    return book(
        insurance_policy=[POLICY | {"policyholder_locator": "H"}],
        peril_characteristics=[make_segment("A", 181, JAN, JUL)],
        claim=[
            CLAIM
            | {
                "sub_claims": [
                    SUB_CLAIM | {"loss_reserve_id": 1, "expense_reserve_id": 2}
                ]
            },
            CLAIM
            | {
                "locator": "D",
                "policy_locator": None,
                "sub_claims": [SUB_CLAIM | {"locator": "T"}],
            },
        ],
        claim_version=[
            version(1, "open", JAN, incident=JAN),
            version(2, "closed", APR + 1, incident=JAN),
        ],
        # The 9,000 is a data entry error, corrected by the next version with the same timestamp.
        reserve_version=[
            make_reserve(1, 1, 500, JAN),
            make_reserve(2, 1, 9000, FEB),
            make_reserve(3, 1, 900, FEB),
            make_reserve(4, 1, 300, APR),
            make_reserve(5, 1, None, APR),
            make_reserve(6, 2, 40, MAR),
            make_reserve(7, 2, 77, None),
        ],
        claim_payable=[
            payable("X", 650, APR),
            payable("Y", 10, MAR, reserve_type="expense"),
            payable("Z", 5, MAR, sub_claim_locator="T"),
        ],
        financial_transaction=[
            make_transaction(1, 181, posted_timestamp=FEB - 1),
            make_transaction(2, -20, "commission", posted_timestamp=JAN),
            make_transaction(3, -31, posted_timestamp=FEB),
            make_transaction(4, 1, None),
        ],
    )


def test_case_reserve_rollforward_on_loaded_mart(spark, mart, tmp_path):
    mart_load(mart, str(tmp_path), with_reserves=True)
    loaded_mart = read_tables(spark, str(tmp_path))
    assert collect_sorted_rows(
        case_reserve_rollforward(loaded_mart, Months.between("2022-02", "2022-03"))
    ) == [
        ("2022-02", "auto", "USD", "expense", 0, 0, 0, 0, 0),
        ("2022-02", "auto", "USD", "loss", 500, 0, 8500, 8100, 900),
        ("2022-03", "auto", "USD", "expense", 0, 40, 0, 0, 40),
        ("2022-03", "auto", "USD", "loss", 900, 0, 0, 0, 900),
    ]


def test_incurred_loss_triangle_excludes_expenses(mart):
    assert collect_sorted_rows(incurred_loss_triangle(mart, JAN, JUL)) == [
        ("auto", "USD", "2022-Q1", 0, 0, 900, 900, 900),
        ("auto", "USD", "2022-Q1", 1, 650, 300, 950, 50),
    ]


def test_reserve_is_stale_after_idle_threshold_or_claim_closure(mart):
    assert collect_sorted_rows(stale_reserves(mart, APR, idle_days=31)) == []
    assert collect_sorted_rows(stale_reserves(mart, APR, idle_days=30)) == [
        ("C", "P", "expense", 2, 40, MAR, "open", "idle")
    ]
    assert collect_sorted_rows(stale_reserves(mart, APR + 1), "balance", "finding") == [
        (40, "left on a finished claim"),
        (300, "left on a finished claim"),
    ]


def test_reserve_runoff_reports_adverse_development(mart):
    assert collect_sorted_rows(reserve_runoff(mart, MAR, APR)) == [
        ("auto", "USD", 1, 940, 650, 340, 50)
    ]


def test_loss_run_as_of_timestamp_is_inclusive(mart, tmp_path):
    export_loss_run(mart, JUL, str(tmp_path))
    assert collect_sorted_rows(export_loss_run(mart, APR, str(tmp_path))) == [
        ("C", "H", "P", "auto", "USD", "open", JAN, 650, 10, 300, 40, 1000)
    ]


def test_rerun_overwrites_pricing_table_and_unmatched_sub_claims(spark, mart, tmp_path):
    assert collect_sorted_rows(
        pricing_experience_table(mart, JAN, JUL, str(tmp_path))
    ) == [
        ("A", "2022-Q1", "P", "auto", "USD", 90 / 365, 90, 1, 660, 340),
        ("A", "2022-Q2", "P", "auto", "USD", 91 / 365, 91, 0, 0, 0),
    ]
    assert collect_sorted_rows(
        pricing_experience_table(mart, APR, JUL, str(tmp_path)), "quarter"
    ) == [("2022-Q2",)]
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "unmatched"))) == [
        ("C", "S", "A", 660, 340, "outside the period"),
        ("D", "T", None, 5, 0, "no incident time or peril"),
    ]


def test_journal_balances_and_quarantines_invalid_rows_without_duplicates_on_rerun(
    spark, mart, tmp_path
):
    journal.general_ledger_journal(mart, str(tmp_path), tz="UTC")
    assert collect_sorted_rows(
        journal.general_ledger_journal(mart, str(tmp_path)).drop("currency")
    ) == [
        ("2022-01", "commission", 20, 0, 20),
        ("2022-01", "commission_payable", 0, 20, -20),
        ("2022-01", "premium", 0, 181, -181),
        ("2022-01", "receivable", 181, 0, 181),
        ("2022-02", "premium", 31, 0, -150),
        ("2022-02", "receivable", 0, 31, 150),
        ("2022-03", "cash", 0, 10, -10),
        ("2022-03", "claims", 10, 0, 10),
        ("2022-04", "cash", 0, 650, -660),
        ("2022-04", "claims", 650, 0, 660),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "lines" / "month=2022-04")), "source_key"
    ) == [("X",), ("X",)]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "quarantine")),
        "source_key",
        "quarantine_reason",
    ) == [
        ("4", "no month; no counter account"),
        ("Z", "no currency"),
    ]


@pytest.mark.parametrize(
    ("damage", "message"),
    [
        ("SELECT * FROM {rows} WHERE amount != 10", "gave 9 lines"),
        ("SELECT * EXCEPT (amount), 1 AS amount FROM {rows}", "debits exceed credits"),
    ],
)
def test_corrupted_journal_is_not_marked_complete(
    spark, mart, tmp_path, monkeypatch, damage, message
):
    original_replace_parquet = journal.replace_parquet
    # Intentionally corrupt the journal lines as they are read back from storage.
    monkeypatch.setattr(
        journal,
        "replace_parquet",
        lambda *args, **kwargs: spark.sql(
            damage, rows=original_replace_parquet(*args, **kwargs)
        ),
    )
    with pytest.raises(journal.JournalError, match=message):
        journal.general_ledger_journal(mart, str(tmp_path))
    assert RunLog(spark, str(tmp_path)).interrupted() == 1


def test_incurred_chain_ladder_estimates_reserve_for_quarter_without_payments(book):
    mart = book(
        claim=[
            CLAIM | {"sub_claims": [SUB_CLAIM | {"loss_reserve_id": 1}]},
            CLAIM
            | {
                "locator": "D",
                "sub_claims": [SUB_CLAIM | {"locator": "T", "loss_reserve_id": 2}],
            },
        ],
        claim_version=[
            version(1, "open", JAN, incident=JAN),
            version(2, "open", APR, incident=APR) | {"claim_locator": "D"},
        ],
        reserve_version=[
            make_reserve(1, 1, 400, JAN),
            make_reserve(2, 1, 100, APR),
            make_reserve(3, 2, 200, APR),
            make_reserve(4, 2, None, APR + 1),
            make_reserve(5, 2, 999, JUL),
        ],
        claim_payable=[payable("X", 500, APR)],
    )
    # Q1 incurred losses develop from 400 to 600 (500 paid, 100 reserved), a development factor of 1.5.
    assert collect_sorted_rows(incurred_chain_ladder(mart, JAN, JUL)) == [
        ("auto", "USD", "2022-Q1", 500, 100, 1.0, 600.0, 0.0, 100.0),
        ("auto", "USD", "2022-Q2", 0, 200, 1.5, 300.0, 100.0, 300.0),
    ]
