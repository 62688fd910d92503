"""Test each report's boundary conditions and edge cases on datasets small enough to verify by hand."""

import time

import pytest

from bordereau.functions.dates import DAY_MILLIS as DAY
from bordereau.functions.dates import Months, to_epoch_millis
from bordereau.plans import (
    accumulation,
    audits,
    billing,
    claims,
    commissions,
    coverage,
    custom_fields,
    earned,
    ledger,
    lifecycle,
    losses,
    policies,
    reserving,
    unearned,
    written,
)
from tests.support.book import (
    CLAIM,
    INVOICE,
    POLICY,
    SUB_CLAIM,
    make_transaction,
    money,
    payable,
    make_segment,
    timestamp_fields,
    upper_segments,
    version,
)
from tests.support.compare import collect_sorted_rows


def test_on_risk_includes_coverage_start_and_excludes_end(book):
    mart = book()
    assert [coverage.on_risk(mart, "auto", as_of).count() for as_of in (0, 10)] == [
        1,
        0,
    ]


@pytest.mark.parametrize("level", ["policy", "exposure"])
def test_on_risk_excludes_coverage_replaced_at_any_level(book, level):
    assert coverage.on_risk(
        book(policy_exposure_characteristics=upper_segments(level)), "auto", 5
    ).isEmpty()


def test_field_list_is_null_for_segment_with_only_group_markers(book):
    group_marker = {
        "id": 1,
        "entity": "policy",
        "characteristics_locator": "PS",
        "is_group": True,
    }
    assert collect_sorted_rows(
        coverage.on_risk(book(characteristics_fields=[group_marker]), "auto", 5),
        "policy_fields",
    ) == [(None,)]


def test_all_policies_includes_coverage_on_period_boundaries(book):
    mart = book(
        peril_characteristics=[
            make_segment("A", 1, 0, 10),
            make_segment("B", 2, 20, 30),
            make_segment("C", 3, 21, 30),
        ]
    )
    assert collect_sorted_rows(
        coverage.all_policies(mart, "auto", 10, 20), "premium"
    ) == [money(1), money(2)]


def test_ledger_period_end_is_exclusive(book):
    mart = book(
        financial_transaction=[
            make_transaction(1, 5, posted_timestamp=10),
            make_transaction(2, 5, posted_timestamp=20),
        ]
    )
    assert collect_sorted_rows(ledger.financial_transactions(mart, 10, 20), "id") == [
        (1,)
    ]


@pytest.mark.parametrize(
    "lines, as_of, options, total_earned_unearned",
    [
        pytest.param([("1000", 0, 3)], 1, {}, (1000, 333.33, 666.67), id="pro rata"),
        pytest.param(
            [("1000", 0, 3)],
            1,
            {"currency_decimals": 0},
            (1000, 333, 667),
            id="currency without cents",
        ),
        pytest.param([("100", 10, 20)], 5, {}, (100, -50, 150), id="billed in advance"),
        pytest.param(
            [("100", 10, 20)],
            5,
            {"clamp": True},
            (100, 0, 100),
            id="billed in advance, clamped",
        ),
        pytest.param(
            [("0.05", 0, 2)] * 2, 1, {}, (0.1, 0.04, 0.06), id="rounded line by line"
        ),
        pytest.param(
            [("-0.05", 0, 2)],
            1,
            {},
            (-0.05, -0.02, -0.03),
            id="refund rounded away from zero",
        ),
        pytest.param(
            [("100", 0, 2), ("7", 1, 1)],
            1,
            {},
            (107, 50, 50),
            id="period without length",
        ),
        pytest.param(
            [("100", 0, 2)],
            2,
            {"include_fully_earned": True},
            (100, 100, 0),
            id="fully earned",
        ),
    ],
)
def test_unearned_premium(book, lines, as_of, options, total_earned_unearned):
    transactions = [
        make_transaction(n, amount, **timestamp_fields(start=start, end=end))
        for n, (amount, start, end) in enumerate(lines)
    ]
    result_df = unearned.unearned_premium(
        book(financial_transaction=transactions), as_of, **options
    )
    assert collect_sorted_rows(result_df) == [
        ("P", "auto", *money(*total_earned_unearned))
    ]


def test_rollforward_opening_balance_includes_prior_invoice(book):
    term = timestamp_fields(
        start=to_epoch_millis("2022-04-21"), end=to_epoch_millis("2022-05-21")
    )
    mart = book(financial_transaction=[make_transaction(1, 90, **term)])
    rollforward_df = unearned.unearned_premium_rollforward(
        mart, Months.between("2022-03", "2022-05")
    )
    assert collect_sorted_rows(
        rollforward_df, "month", "opening", "billed", "earned", "closing"
    ) == [
        ("2022-03", *money(90, 0, 0, 90)),
        ("2022-04", *money(90, 0, 30, 60)),
        ("2022-05", *money(60, 0, 60, 0)),
    ]


def test_paid_transactions_repeat_per_unreversed_payment_and_require_modification(book):
    payments = [
        {"invoice_locator": "I"} | timestamp_fields(posted=15, reverse=reversed_at)
        for reversed_at in (None, None, 16)
    ]
    mart = book(
        financial_transaction=[
            make_transaction(1, 5),
            make_transaction(2, 5, policy_modification_locator=None),
        ],
        invoice_payment=payments,
    )
    assert collect_sorted_rows(
        ledger.paid_financial_transactions(mart, 10, 20), "id", "exposure_id"
    ) == [(1, "E"), (1, "E")]


def test_commissions_require_premium_and_show_full_premium_per_recipient(book):
    commission_rows = [
        make_transaction(1, -10, "commission", commission_recipient="A"),
        make_transaction(2, -5, "commission", commission_recipient="B"),
    ]
    commissions_df = commissions.payable_commissions(
        book(financial_transaction=[*commission_rows, make_transaction(3, 100)]), 10, 20
    )
    assert collect_sorted_rows(
        commissions_df, "commission_recipient", "peril_premium", "commission_amount"
    ) == [
        ("A", *money(100, 10)),
        ("B", *money(100, 5)),
    ]
    assert commissions.payable_commissions(
        book(financial_transaction=commission_rows), 10, 20
    ).isEmpty()


def test_claims_use_latest_timestamp_and_reserves_use_highest_version_id(book):
    mart = book(
        claim_version=[
            version(1, "open", 5),
            version(2, "closed", 3),
            version(3, "reopened", 10),
        ]
    )
    assert collect_sorted_rows(claims.claims_as_of(mart, 9), "claim_status") == [
        ("open",)
    ]
    assert collect_sorted_rows(claims.claim_reserves(mart, 9), "claim_status") == [
        ("closed",)
    ]


def test_tied_versions_duplicate_sub_claim_rows(book):
    mart = book(
        claim=[CLAIM | {"sub_claims": [SUB_CLAIM] * 2}],
        claim_version=[version(1, "a", 5), version(2, "b", 5)],
    )
    assert claims.claims_as_of(mart, 9).count() == 4


@pytest.mark.parametrize(
    "period, restricted, flags",
    [
        ((10, 20), False, [("X", "false"), ("Y", "false")]),
        ((10, 20), True, []),
        ((0, 10), False, [("X", "true"), ("Y", "false")]),
        ((0, 10), True, [("X", "true")]),
    ],
)
def test_reversal_flag_is_set_only_for_payables_in_period(
    book, period, restricted, flags
):
    mart = book(
        claim_payable=[payable("X", 9, 5), payable("Y", -9, 12, reversed_locator="X")]
    )
    assert (
        collect_sorted_rows(
            claims.claim_payables(mart, *period, restricted),
            "payable_id",
            "was_reversed",
        )
        == flags
    )


def test_earned_premium_uses_whole_days_and_point_in_time_segments(book):
    as_of = 100 * DAY + DAY // 2
    replaced_segments = [
        make_segment("A", 365, 0, 365 * DAY, replaced=as_of + 1),
        make_segment("B", 730, 0, 365 * DAY, replaced=as_of),
    ]
    mart = book(
        peril_characteristics=[
            *replaced_segments,
            make_segment("C", 1095, 0, 365 * DAY, issued=as_of),
        ]
    )
    assert collect_sorted_rows(earned.earned_premium(mart, as_of)) == [
        ("P", "R", 100.0)
    ]
    assert collect_sorted_rows(earned.earned_premium_restated(mart, as_of)) == [
        ("P", "R", *money(100, 300, 200))
    ]


def test_gross_written_premium_sums_current_segments_issued_in_period(book):
    segments = [
        make_segment("A", 100, 0, 1, 10),
        make_segment("B", 50, 0, 1, 20),
        make_segment("C", 70, 0, 1, 15, replaced=99),
    ]
    assert collect_sorted_rows(
        written.gwp_by_product(book(peril_characteristics=segments), 10, 20)
    ) == [("auto", *money(100))]


def test_written_premium_includes_policy_issued_at_period_end(book):
    mart = book(insurance_policy=[POLICY | timestamp_fields(issued=20)])
    assert collect_sorted_rows(
        written.written_premium(mart, 10, 20, 20, tz="UTC"), "effective_date"
    ) == [("1970-01-01",)]


def test_renewal_rate_change_compares_annualized_premiums(book):
    expiring = make_segment("A", 20, 0, 73 * DAY)
    renewing = make_segment(
        "B",
        110,
        73 * DAY,
        438 * DAY,
        replaced=99 * DAY,
        policy_modification_locator="N",
    )
    mart = book(
        peril_characteristics=[expiring, renewing],
        policy_modification=[{"locator": "N", "type": "renew"}],
    )
    (change,) = written.renewal_rate_change(mart).collect()
    assert (change.expiring_price, change.renewing_price, change.rate_change) == (
        100,
        110,
        pytest.approx(0.1),
    )


def test_in_effect_policies_uses_exclusive_bounds_and_defaults_to_now(book):
    term = timestamp_fields(policy_start=0, policy_end=int(time.time() * 1000) + DAY)
    mart = book(insurance_policy=[POLICY | term | {"payment_schedule_name": "Monthly"}])
    assert [
        policies.in_effect_policies(mart, as_of).count() for as_of in (0, 5, None)
    ] == [0, 1, 1]


def test_modification_count_is_zero_for_null_type(book):
    modifications = [
        {"locator": str(n), "policy_locator": "P", "type": mod_type}
        for n, mod_type in enumerate(["create", None, None])
    ]
    assert collect_sorted_rows(
        policies.modification_counts(book(policy_modification=modifications), "P")
    ) == [(None, 0), ("create", 1)]


def test_field_group_summary_accepts_arbitrary_group_and_fields(book):
    base_row = {
        "entity": "policy",
        "characteristics_locator": "PS",
        "parent_name": "pets",
    }
    values = [
        ("a", "kind", "cat"),
        ("a", "kind", "dog"),
        ("a", "chip.no", "7"),
        ("b", "colour", "grey"),
    ]
    fields = [
        base_row
        | {"id": n, "parent_locator": pet, "field_name": name, "field_value": value}
        for n, (pet, name, value) in enumerate(values)
    ]
    summary_df = custom_fields.field_group_summary(
        book(characteristics_fields=fields), "pets", ["kind", "chip.no"]
    )
    assert [row[4:] for row in summary_df.collect()] == [
        ("a", "dog", "7"),
        ("b", None, None),
    ]


@pytest.mark.parametrize(
    "grace_periods, statuses", [(0, ["reinstated"]), (2, ["in grace period"] * 2)]
)
def test_policy_status_uses_latest_issued_modification_unless_in_grace_period(
    book, grace_periods, statuses
):
    modifications = [
        {"locator": locator, "policy_locator": "P", "type": mod_type}
        | timestamp_fields(effective=5, issued=issued_at)
        for locator, mod_type, issued_at in (
            ("Z", "cancel", None),
            ("Y", "lapse", 1),
            ("X", "reinstate", 2),
        )
    ]
    policy = POLICY | {
        "grace_periods": [timestamp_fields(start=0, end=5)] * grace_periods
    }
    result_df = lifecycle.policy_status(
        book(insurance_policy=[policy], policy_modification=modifications), 5
    )
    assert [row.current_status for row in result_df.collect()] == statuses


def test_receivables_aging_buckets_by_whole_days_overdue(book):
    as_of = 100 * DAY
    overdue_millis = [0, 1, 30 * DAY - 1, 30 * DAY, 90 * DAY - 1, 90 * DAY]
    invoices = [
        INVOICE | {"locator": str(offset), "due_timestamp": as_of - offset}
        for offset in overdue_millis
    ]
    aging_df = billing.receivables_aging(book(invoice=invoices), as_of)
    assert dict(collect_sorted_rows(aging_df, "bucket", "invoices")) == {
        "not due": 1,
        "0-29": 2,
        "30-59": 1,
        "60-89": 1,
        "90+": 1,
    }


def test_chain_ladder_applies_historical_development_factor_to_recent_quarter(book):
    q1_start, q2_start, q3_start = (
        to_epoch_millis(f"2022-{month}-01") for month in ("01", "04", "07")
    )
    recent_claim = CLAIM | {
        "locator": "D",
        "sub_claims": [SUB_CLAIM | {"locator": "T"}],
    }
    mart = book(
        claim=[CLAIM, recent_claim],
        claim_version=[
            version(1, "open", 0, q1_start),
            version(2, "open", 0, q2_start) | {"claim_locator": "D"},
        ],
        claim_payable=[
            payable("X", 100, q1_start),
            payable("Y", 50, q2_start),
            payable("Z", 80, q2_start, sub_claim_locator="T"),
        ],
    )
    assert collect_sorted_rows(
        reserving.chain_ladder_reserves(mart, q1_start, q3_start).drop(
            "product_name", "currency"
        )
    ) == [
        ("2022-Q1", 150, 1.0, 150.0, 0.0),
        ("2022-Q2", 80, 1.5, 120.0, 40.0),
    ]


def test_cape_cod_estimates_reserve_for_quarter_without_payments(book):
    q1_start, q2_start, q3_start = (
        to_epoch_millis(f"2022-{month}-01") for month in ("01", "04", "07")
    )
    mart = book(
        peril_characteristics=[
            make_segment("A", 1810, q1_start, q3_start),
            make_segment("B", 999, q1_start, q3_start, replaced=1),
        ],
        claim=[CLAIM],
        claim_version=[version(1, "open", 0, q1_start)],
        claim_payable=[payable("X", 271, q1_start), payable("Y", 271, q2_start)],
    )
    # Cumulative paid losses double in Q2, so used-up premium is 900 + 910 / 2 and 542 paid gives a 0.4 loss ratio.
    assert collect_sorted_rows(
        reserving.cape_cod_reserves(mart, q1_start, q3_start).drop(
            "product_name", "currency"
        )
    ) == [
        ("2022-Q1", 900, 542, 1.0, pytest.approx(0.4), 0.0),
        ("2022-Q2", 910, 0, 0.5, pytest.approx(0.4), pytest.approx(182)),
    ]


def test_unreported_claims_are_estimated_from_historical_reporting_lag(book):
    q1_start, q2_start, q3_start = (
        to_epoch_millis(f"2022-{month}-01") for month in ("01", "04", "07")
    )
    incident_and_report_times = [
        (q1_start, q1_start),
        (q1_start, q2_start - 1),
        (q1_start, q2_start),
        (q2_start, q2_start),
        (q2_start, q3_start),
    ]
    indexed_times = list(enumerate(incident_and_report_times))
    mart = book(
        claim=[
            CLAIM | {"locator": f"C{n}", "created_timestamp": reported_at}
            for n, (_, reported_at) in indexed_times
        ],
        claim_version=[
            version(n, "open", 0, occurred_at) | {"claim_locator": f"C{n}"}
            for n, (occurred_at, _) in indexed_times
        ],
    )
    assert collect_sorted_rows(
        reserving.unreported_claims(mart, q1_start, q3_start).drop(
            "product_name", "currency"
        )
    ) == [
        ("2022-Q1", 3, 1.0, 0.0),
        ("2022-Q2", 1, 1.5, 0.5),
    ]


def test_ceded_losses_are_limited_to_layer_and_reduced_by_reversals(book):
    paid_by_month = {1: 100, 2: 30, 3: 500, 4: 10, 5: -530}
    payables = [
        payable(f"X{month}", amount, to_epoch_millis(f"2022-0{month}-01"))
        for month, amount in paid_by_month.items()
    ]
    ceded_df = losses.ceded_losses(
        book(claim=[CLAIM], claim_payable=payables), retention=100, limit=200
    )
    assert collect_sorted_rows(ceded_df, "month", "ceded", "ceded_to_date") == [
        ("2022-02", 30, 30),
        ("2022-03", 170, 200),
        ("2022-05", -190, 10),
    ]


def test_duplicate_claims_match_earlier_claim_on_peril_and_local_date(book):
    midnight = to_epoch_millis("2022-03-01")
    cases = {
        "original": (midnight, {"sub_claims": [SUB_CLAIM, SUB_CLAIM]}),
        "evening": (midnight + DAY - 1, {"created_timestamp": 1}),
        "dateless": (midnight, {"created_timestamp": None}),
        "next day": (midnight + DAY, {}),
        "discarded": (midnight, {"discarded": True}),
        "other peril": (midnight, {"sub_claims": [SUB_CLAIM | {"peril_locator": "Q"}]}),
    }
    mart = book(
        claim=[
            CLAIM | {"locator": name} | overrides
            for name, (_, overrides) in cases.items()
        ],
        claim_version=[
            version(n, "open", 0, cases[name][0]) | {"claim_locator": name}
            for n, name in enumerate(cases)
        ],
    )
    assert collect_sorted_rows(
        audits.duplicate_claims(mart), "claim_locator", "first_claim_locator", "claims"
    ) == [
        ("dateless", "original", 3),
        ("evening", "original", 3),
    ]


def test_claim_surges_detects_spike_above_baseline(mart_of):
    monday = to_epoch_millis("2022-01-03")
    baseline = [(territory, week) for territory in "abcdefgh" for week in range(40)] * 2
    incidents = list(enumerate(baseline + [("c", 5)] * 20))
    mart = mart_of(
        policy_exposure_characteristics=[
            {"locator": territory, "entity": "policy", "owner_locator": territory}
            for territory in "abcdefgh"
        ],
        characteristics_fields=[
            {
                "id": n,
                "entity": "policy",
                "characteristics_locator": territory,
                "is_group": False,
            }
            | {"field_name": "territory", "field_value": territory}
            for n, territory in enumerate("abcdefgh")
        ],
        claim=[
            CLAIM | {"locator": str(n), "policy_locator": territory}
            for n, (territory, _) in incidents
        ],
        claim_version=[
            version(n, "open", 0, monday + 7 * DAY * week) | {"claim_locator": str(n)}
            for n, (_, week) in incidents
        ],
    )
    (surge,) = accumulation.claim_surges(mart).collect()
    assert (surge.territory, str(surge.week), surge.claims) == ("c", "2022-02-07", 22)
