"""Test full query results against hand-calculated values. Each example includes a boundary case and a null."""

from datetime import date
from decimal import Decimal

from bordereau.functions.dates import DAY_MILLIS as DAY
from bordereau.functions.dates import Months, to_epoch_millis
from bordereau.plans import (
    accumulation,
    audits,
    billing,
    claims,
    coverage,
    custom_fields,
    earned,
    estimates,
    ledger,
    lifecycle,
    losses,
    policies,
    unearned,
    written,
)
from tests.support.book import (
    CLAIM,
    INVOICE,
    POLICY,
    SUB_CLAIM,
    field,
    make_transaction,
    payable,
    make_segment,
    timestamp_fields,
    version,
)
from tests.support.compare import collect_sorted_rows

JAN, FEB, MAR, APR = (to_epoch_millis(f"2022-0{month}-01") for month in range(1, 5))
WINTER = Months.between("2022-01", "2022-02")


def invoice(locator, **overrides):
    return INVOICE | {"locator": locator, "id": ord(locator)} | overrides


def test_gwp_by_characteristics_includes_period_start_and_excludes_end(book):
    issue_times = {"A": 5, "B": 9, "C": None, "D": 4}
    segments = [
        make_segment(locator, 7, 0, 10, issued=ts)
        for locator, ts in issue_times.items()
    ] + [make_segment("F", 1, 0, 10, 6, 99)]
    assert collect_sorted_rows(
        written.gwp_by_characteristics(book(peril_characteristics=segments), 5, 9)
    ) == [(7, "auto", "P", "car", "fire", "A")]


def test_policy_grace_periods_filters_by_policy(book):
    periods = [
        {"locator": "G"} | timestamp_fields(start=1, end=1),
        {"locator": None} | timestamp_fields(settled=3),
    ]
    mart = book(
        insurance_policy=[
            {"locator": locator, "grace_periods": periods} for locator in "Pp"
        ]
        + [{"locator": "Q"}]
    )
    assert collect_sorted_rows(policies.policy_grace_periods(mart, "P")) == [
        (None, "P", None, None, 3),
        ("G", "P", 1, 1, None),
    ]
    assert collect_sorted_rows(policies.policy_grace_periods(mart, "Q")) == []


def test_filters_invoiced_transactions_by_policy_invoice_and_period(book):
    mart = book(
        invoice=[invoice("I", due_timestamp=30, settlement_status="settled")],
        financial_transaction=[
            make_transaction(1, 10, **timestamp_fields(posted=5, start=0)),
            make_transaction(2, 20, "tax", **timestamp_fields(posted=9)),
            make_transaction(3, 30, invoice_locator=None, **timestamp_fields(posted=6)),
            make_transaction(
                4, 40, invoice_locator="lost", **timestamp_fields(posted=8)
            ),
            make_transaction(5, 50, policy_locator=None, **timestamp_fields(posted=6)),
        ],
    )
    by_policy_df = billing.policy_invoice_transactions(mart, "P")
    assert collect_sorted_rows(by_policy_df) == [
        ("premium", 10, "A", "I", 30, "settled", None),
        ("tax", 20, "A", "I", 30, "settled", None),
    ]
    by_invoice_df = billing.invoice_premium_transactions(mart, "I")
    assert collect_sorted_rows(by_invoice_df) == [
        (10, "USD", 0, None, 30, 0),
        (50, "USD", None, None, 30, 0),
    ]
    by_period_df = ledger.financial_transactions(mart, 5, 9, invoiced_only=True)
    assert collect_sorted_rows(
        by_period_df, "id", "amount", "currency", "tax_name"
    ) == [(1, 10, "USD", None), (4, 40, "USD", None)]


def test_invoice_has_unearned_premium_until_coverage_ends(book):
    creation_times = {"I": 5, "J": 0, "K": 0, "L": 6}
    coverage_ends = [("I", 6), ("I", 7), ("J", 5), ("K", None), ("L", 9)]
    mart = book(
        invoice=[
            invoice(locator, created_timestamp=ts)
            for locator, ts in creation_times.items()
        ],
        financial_transaction=[
            make_transaction(i, 1, invoice_locator=locator, end_timestamp=end)
            for i, (locator, end) in enumerate(coverage_ends)
        ],
    )
    assert collect_sorted_rows(billing.invoices_as_of(mart, 5, unearned_only=True)) == [
        ("I", "P")
    ]


def test_amount_due_excludes_commission(book):
    amounts = {"premium": 100, "tax": 8, "fee": 2, "commission": -15, None: -1}
    transactions = [
        make_transaction(i, amount, txn_type)
        for i, (txn_type, amount) in enumerate(amounts.items())
    ]
    assert collect_sorted_rows(
        billing.invoice_totals(
            book(
                invoice=[invoice("I"), invoice("J")], financial_transaction=transactions
            )
        )
    ) == [
        ("I", "P", "paid", None, 5, 100, 8, 2, -15, -1, 109),
        ("J", "P", "paid", None, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_premium_is_unbilled_until_invoice_is_created(book):
    postings = [(100, None, 5), (40, "J", 0), (1000, "I", 0), (2000, None, 6)]
    mart = book(
        invoice=[invoice("I", created_timestamp=5), invoice("J", created_timestamp=6)],
        financial_transaction=[
            make_transaction(
                i,
                amount,
                invoice_locator=locator,
                **timestamp_fields(posted=ts, start=0, end=20),
            )
            for i, (amount, locator, ts) in enumerate(postings)
        ],
    )
    assert collect_sorted_rows(unearned.unbilled_premium(mart, 5)) == [
        ("auto", "USD", 1, 2, 140, 35)
    ]


def test_segment_audit_flags_out_of_range_dates_and_policy_mismatches(book):
    segments = [
        make_segment("A", 1, 0, 10),
        make_segment("B", 2, -1, None, policy_characteristics_locator=None),
    ]
    segments += [
        make_segment(
            "C", 3, 0, 11, exposure_characteristics_locator="lost", policy_locator="Q"
        )
    ]
    assert collect_sorted_rows(
        audits.segment_consistency_audit(book(peril_characteristics=segments))
    ) == [
        ("B", "P", 2, "starts before exposure segment"),
        ("C", "Q", 3, "ends after policy segment"),
        ("C", "Q", 3, "policy segment belongs to another policy"),
    ]


def test_payment_exceptions_deduplicates_by_invoice_and_posted_timestamp(book):
    payments = [
        ("I", 1, None),
        ("I", 1, 2),
        ("J", 1, None),
        ("J", 1, None),
        ("K", 1, None),
        ("K", 2, None),
    ]
    mart = book(
        invoice=[
            invoice("I", settlement_type="payment"),
            invoice("J", status=None),
            invoice("K"),
        ],
        invoice_payment=[
            {"invoice_locator": locator}
            | timestamp_fields(posted=posted_ts, reverse=reversed_ts)
            for locator, posted_ts, reversed_ts in [
                *payments,
                ("X", None, None),
                (None, 1, None),
            ]
        ],
    )
    assert collect_sorted_rows(audits.payment_exceptions(mart)) == [
        ("I", "P", "paid", 0, "paid without a payment"),
        ("J", "P", None, 1, "payment on an invoice not marked paid"),
        ("K", "P", "paid", 2, "paid more than once"),
        ("X", None, None, 1, "payment on an unknown invoice"),
    ]


def test_on_risk_as_known_ignores_later_issuance_and_replacement(book):
    validity_intervals = {
        "A": (19, None),
        "B": (21, None),
        "C": (None, None),
        "D": (0, 20),
        "F": (0, 21),
    }
    segments = [
        make_segment(locator, 1, 5, 10, *interval)
        for locator, interval in validity_intervals.items()
    ] + [make_segment("G", 1, 0, 5)]
    assert collect_sorted_rows(
        coverage.on_risk_as_known(book(peril_characteristics=segments), 5, 20)
    ) == [
        ("A", "P", "auto", "E", "R", 1, False),
        ("F", "P", "auto", "E", "R", 1, True),
    ]


def test_on_risk_movement_reports_added_dropped_and_changed_perils(book):
    terms = [
        ("R", 1, 0, 5),
        ("R", 2, 5, 9),
        ("S", 3, 0, 5),
        ("T", 4, 5, 9),
        ("U", 5, 0, 6),
        (None, 6, 5, 9),
    ]
    segments = [
        make_segment(str(i), *term, peril_locator=peril)
        for i, (peril, *term) in enumerate(terms)
    ]
    assert collect_sorted_rows(
        coverage.on_risk_movement(book(peril_characteristics=segments), 0, 5)
    ) == [
        ("P", "R", "auto", "changed", 1, 2),
        ("P", "S", "auto", "dropped", 3, None),
        ("P", "T", "auto", "added", None, 4),
    ]


def test_on_risk_daily_counts_coverage_at_start_of_day(book):
    segments = [
        make_segment("A", 1, JAN, JAN + 2 * DAY),
        make_segment("B", 2, JAN + 1, JAN + 2 * DAY + 1),
    ]
    segments += [make_segment("C", 4, JAN, None)]
    assert collect_sorted_rows(
        coverage.on_risk_daily(
            book(peril_characteristics=segments), "2021-12-31", "2022-01-04"
        )
    ) == [
        (date(2022, 1, 1), "auto", "USD", 1, 1, 1),
        (date(2022, 1, 2), "auto", "USD", 1, 2, 3),
        (date(2022, 1, 3), "auto", "USD", 1, 1, 2),
    ]


def test_accumulation_counts_latest_insured_value_once_per_risk(book):
    other_exposure = {
        "policy_characteristics_locator": None,
        "exposure_characteristics_locator": "ET",
    }
    field_values = [
        ("PS", "territory", " North"),
        ("ES", "insured_value", "9"),
        ("ES", "insured_value", "700"),
    ]
    mart = book(
        peril_characteristics=[
            make_segment("A", 1, 5, 9),
            make_segment("B", 1, 0, 9),
            make_segment("C", 1, 0, 9, **other_exposure),
            make_segment("D", 1, 0, 5, exposure_characteristics_locator="EU"),
        ],
        characteristics_fields=[
            field(i, *row)
            for i, row in enumerate([*field_values, ("ET", "insured_value", "n/a")])
        ],
    )
    assert collect_sorted_rows(accumulation.insured_value_accumulation(mart, 5)) == [
        (None, "USD", 1, 1, None, None),
        ("north", "USD", 1, 0, 700, 700),
    ]


def test_policyholder_summary_has_one_row_per_currency(book):
    policy_rows = [("P", "USD", 7), ("Q", "USD", 3), ("R", None, None)]
    mart = book(
        insurance_policy=[
            {"locator": locator, "policyholder_locator": "H", "currency": currency}
            | timestamp_fields(policy_start=start)
            for locator, currency, start in policy_rows
        ]
        + [{"locator": "unowned"}],
        peril_characteristics=[
            make_segment("A", 5, 0, 9),
            make_segment("B", 6, 0, 9),
            make_segment("C", 9, 0, 9, issued=None),
        ],
        invoice=[
            invoice("I", status="unpaid"),
            invoice("J", status="unpaid"),
            invoice("K"),
        ],
    )
    assert collect_sorted_rows(policies.policyholder_summary(mart)) == [
        ("H", None, 1, None, 0, 0, 0),
        ("H", "USD", 2, 3, 11, 2, 1),
    ]


def test_grace_period_outcomes_includes_lapse_at_period_end(book):
    terms = {
        "G": (0, 5, None),
        "H": (6, 19, None),
        "I": (6, 20, None),
        "J": (6, 9, 7),
        "K": (None, None, None),
    }
    periods = [
        {"locator": locator} | timestamp_fields(start=start, end=end, settled=settled)
        for locator, (start, end, settled) in terms.items()
    ]
    modifications = [
        ("reinstate", 4, 0),
        ("lapse", 5, 0),
        ("reinstate", 8, 0),
        ("lapse", 7, None),
    ]
    mart = book(
        insurance_policy=[POLICY | {"grace_periods": periods}],
        policy_modification=[
            {"locator": str(effective_ts), "policy_locator": "P", "type": mod_type}
            | timestamp_fields(effective=effective_ts, issued=issued_ts)
            for mod_type, effective_ts, issued_ts in modifications
        ],
    )
    assert collect_sorted_rows(lifecycle.grace_period_outcomes(mart, 20)) == [
        ("P", "G", "lapsed", 5, 8),
        ("P", "H", "expired", None, None),
        ("P", "I", "open", None, None),
        ("P", "J", "settled", None, None),
        ("P", "K", "open", None, None),
    ]


def test_retention_excludes_policy_ending_at_month_end(book):
    terms = [
        (JAN, APR, None),
        (FEB - 1, APR, MAR),
        (JAN, FEB, None),
        (JAN, FEB + 1, None),
        (None, APR, None),
    ]
    cohort = [
        POLICY
        | {"locator": str(i)}
        | timestamp_fields(policy_start=start, policy_end=end, cancellation=cancelled)
        for i, (start, end, cancelled) in enumerate(terms)
    ]
    assert collect_sorted_rows(
        lifecycle.retention_cohorts(book(insurance_policy=cohort), WINTER)
    ) == [
        ("auto", "2022-01", 0, 4, 3, 0.75),
        ("auto", "2022-01", 1, 4, 1, 0.25),
    ]


def test_custom_field_catalog_and_change_history(book):
    field_values = [
        ("P1", "tag", "b"),
        ("P1", "tag", "aé"),
        ("P1", "tag", "b"),
        ("P2", "tag", None),
        ("P2", "zone", ""),
    ]
    owner = {"entity": "policy", "owner_locator": "P"}
    mart = book(
        policy_exposure_characteristics=[
            {"locator": f"P{ts}"} | owner | timestamp_fields(start=ts)
            for ts in (1, 2, None)
        ],
        characteristics_fields=[field(i, *row) for i, row in enumerate(field_values)]
        + [field(9, "P2", "x", "", is_group=True)],
    )
    assert collect_sorted_rows(custom_fields.field_catalog(mart)) == [
        ("policy", None, "tag", 4, 2, 1, 2, 3, 2),
        ("policy", None, "zone", 1, 1, 0, 1, 1, 0),
    ]
    assert collect_sorted_rows(custom_fields.field_changes(mart)) == [
        ("policy", "P", "P2", "P1", 2, "tag", "aé;b", None),
        ("policy", "P", "P2", "P1", 2, "zone", None, ""),
    ]


def test_premium_movements_net_replaced_segment_against_successor(book):
    segments = [
        make_segment("A", 100, 0, 9, 1, 5),
        make_segment("B", 130, 0, 9, 5),
        make_segment("C", 7, 0, 9, None, 6),
    ]
    assert collect_sorted_rows(
        written.written_premium_movements(book(peril_characteristics=segments))
    ) == [
        ("P", 1, 100, 0, 100, 100),
        ("P", 5, 130, 100, 30, 130),
    ]


def test_backdated_segment_issued_at_month_end_is_earned_in_next_month(book):
    segments = [
        make_segment("A", 90, JAN, APR),
        make_segment("B", 500, JAN, FEB, issued=FEB),
        make_segment("C", 7, JAN, FEB, None),
    ]
    assert collect_sorted_rows(
        earned.earned_premium_monthly(book(peril_characteristics=segments), WINTER)
    ) == [
        ("2022-01", "auto", "USD", 31, 31),
        ("2022-02", "auto", "USD", 559, 528),
    ]


def test_tax_and_fee_summary_totals_posted_billed_and_collected_amounts(book):
    charges = [(1, "tax", "I", JAN), (2, "tax", "J", APR - 1), (4, "tax", None, FEB)]
    charges += [(8, "fee", "I", APR), (9, "tax", "I", None)]
    mart = book(
        invoice=[invoice("I"), invoice("J", status="unpaid")],
        financial_transaction=[
            make_transaction(
                amount,
                amount,
                txn_type,
                invoice_locator=locator,
                posted_timestamp=ts,
                tax_name="state",
            )
            for amount, txn_type, locator, ts in charges
        ],
    )
    assert collect_sorted_rows(ledger.tax_and_fee_summary(mart)) == [
        ("2022-Q1", "USD", "tax", "state", 7, 3, 1),
        ("2022-Q2", "USD", "fee", None, 8, 8, 8),
    ]


def test_payment_one_millisecond_past_due_is_late(book):
    payments = [
        ("I", JAN - 1, None),
        ("J", JAN, None),
        ("K", JAN + 1, None),
        ("L", JAN + 3 * DAY, None),
        ("M", JAN, FEB),
    ]
    mart = book(
        invoice=[invoice(locator, due_timestamp=JAN) for locator in "IJKLM"]
        + [invoice("N")],
        invoice_payment=[
            {"invoice_locator": locator}
            | timestamp_fields(posted=posted_ts, reverse=reversed_ts)
            for locator, posted_ts, reversed_ts in payments
        ],
    )
    assert collect_sorted_rows(billing.payment_timeliness(mart)) == [
        ("auto", "2022-01", 5, 4, 2, 0, 3)
    ]


def test_claim_backlog_includes_version_saved_at_month_end(book):
    mart = book(
        claim=[
            CLAIM | timestamp_fields(created=JAN + DAY),
            CLAIM | {"locator": "D"} | timestamp_fields(created=MAR),
        ],
        claim_version=[
            version(1, "open", FEB),
            version(2, "closed", FEB + 1),
            version(3, "undated", None),
        ],
    )
    assert collect_sorted_rows(claims.claim_backlog_monthly(mart, WINTER)) == [
        ("2022-01", None, "open", 1, 30.0),
        ("2022-02", None, None, 1, 0.0),
        ("2022-02", None, "closed", 1, 58.0),
    ]


def test_loss_ratio_uses_net_payments_before_as_of(book):
    payables = [
        payable("X", 30, 0),
        payable("Y", -10, 1),
        payable("Z", 99, 5 * DAY),
        payable("N", 99, None),
    ]
    mart = book(
        peril_characteristics=[make_segment("A", 100, DAY, 11 * DAY)],
        claim_payable=payables,
    )
    assert collect_sorted_rows(losses.loss_ratio(mart, 5 * DAY)) == [
        ("auto", "USD", "fire", 40, 20, 0.5)
    ]
    assert collect_sorted_rows(losses.loss_ratio(mart, DAY)) == [
        ("auto", "USD", "fire", 0, 20, None)
    ]


def test_largest_claims_breaks_ties_by_locator_and_computes_share_before_limit(book):
    costs = {
        "C": (30, False),
        "D": (30, False),
        "E": (40, False),
        "F": (0, False),
        "G": (99, None),
    }
    mart = book(
        claim=[
            CLAIM
            | {
                "locator": locator,
                "discarded": discarded,
                "sub_claims": [SUB_CLAIM | {"locator": locator}],
            }
            for locator, (_, discarded) in costs.items()
        ],
        claim_payable=[
            payable(locator, cost, 0, sub_claim_locator=locator)
            for locator, (cost, _) in costs.items()
        ],
    )
    assert collect_sorted_rows(losses.largest_claims(mart, limit=2)) == [
        ("auto", "USD", 1, "E", "P", 40, 0.4),
        ("auto", "USD", 2, "C", "P", 30, 0.3),
    ]


def test_reference_audit_counts_null_and_dangling_foreign_keys(book):
    segments = [
        make_segment(str(i), 1, 0, 9, peril_locator=peril)
        for i, peril in enumerate(["R", None, "E", "E", "r"])
    ]
    audit_df = audits.reference_audit(book(peril_characteristics=segments))
    assert collect_sorted_rows(audit_df.where("null_rows + dangling_rows > 0")) == [
        ("peril_characteristics", "peril_locator", 5, 1, 3, 2),
        ("policy_modification", "policy_locator", 1, 1, 0, 0),
    ]


def test_duplicate_postings_ignores_id_and_treats_nulls_as_equal(book):
    transactions = [
        make_transaction(7, 5),
        make_transaction(3, 5),
        make_transaction(9, 5),
        make_transaction(4, "5.0001"),
        make_transaction(5, 5, tax_name=""),
    ]
    assert collect_sorted_rows(
        audits.duplicate_postings(book(financial_transaction=transactions))
    ) == [
        (7, 3, "P", "premium", 5, 3),
        (9, 3, "P", "premium", 5, 3),
    ]


def test_reconciliation_reports_smallest_difference_and_unmatched_premium(book):
    segments = [
        make_segment("A", 10, 0, 9, replaced=1),
        make_segment("B", 10, 0, 9),
        make_segment("C", 3, 0, 9, peril_locator="S"),
    ]
    posted_amounts = {"A": "10.0001", "C": 3, None: 4, "lost": 5}
    transactions = [
        make_transaction(i, amount, peril_characteristics_locator=locator)
        for i, (locator, amount) in enumerate(posted_amounts.items())
    ]
    mart = book(peril_characteristics=segments, financial_transaction=transactions)
    assert collect_sorted_rows(audits.premium_reconciliation(mart)) == [
        (None, 0, 9, 9),
        ("R", 10, Decimal("10.0001"), Decimal("0.0001")),
    ]


def test_approx_premium_quantiles_preserves_decimal_precision(book):
    premiums = (
        ["12345678901234.5678"] * 5
        + ["99999999999999.9998"] * 4
        + ["99999999999999.9999"]
    )
    mart = book(
        peril_characteristics=[
            make_segment(str(i), premium, 0, 9) for i, premium in enumerate(premiums)
        ]
    )
    assert collect_sorted_rows(estimates.approx_premium_quantiles(mart)) == [
        ("auto", "USD", "fire", 10, *map(Decimal, dict.fromkeys(premiums)))
    ]
