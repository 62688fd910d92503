"""Presets for every report. Each takes a Spark session and an extract folder and returns the report DataFrame.

They use the values in `bordereau.sample_parameters`. For other dates or products, call the report function directly.
"""

from pyspark.sql import DataFrame, SparkSession

from bordereau.plans import (
    accumulation,
    audits,
    billing,
    claims,
    commissions,
    coverage,
    custom_fields,
    earned,
    estimates,
    incurred,
    ledger,
    lifecycle,
    losses,
    policies,
    reserving,
    unearned,
    written,
)
from bordereau.sample_parameters import (
    AS_OF,
    FIELD_COLUMNS,
    FIRST_DAY,
    HISTORY,
    INVOICE_LOCATOR,
    LAST_DAY,
    LAYER_LIMIT,
    MIDDLE_OF_2022,
    PERIOD_END,
    POLICY_LOCATOR,
    PRODUCT,
    RETENTION,
    START_OF_2022,
)
from bordereau.sources.extract import read_extract


def on_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Return personal auto coverage in force on the reporting date."""
    return coverage.on_risk(read_extract(spark, folder), PRODUCT, AS_OF)


def all_policies(spark: SparkSession, folder: str) -> DataFrame:
    """Return personal auto coverage that overlaps the reporting period."""
    return coverage.all_policies(
        read_extract(spark, folder), PRODUCT, AS_OF, PERIOD_END
    )


def on_risk_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """Return coverage in force on the reporting date, as known thirty days later."""
    return coverage.on_risk_as_known(
        read_extract(spark, folder), AS_OF, known_at=PERIOD_END
    )


def on_risk_movement(spark: SparkSession, folder: str) -> DataFrame:
    """Return perils added, dropped or repriced during the reporting period."""
    return coverage.on_risk_movement(read_extract(spark, folder), AS_OF, PERIOD_END)


def on_risk_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily on-risk policy counts and premium over the full history."""
    return coverage.on_risk_daily(read_extract(spark, folder), FIRST_DAY, LAST_DAY)


def coverage_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return the continuous coverage intervals of each peril."""
    return coverage.coverage_spans(read_extract(spark, folder))


def insured_value_accumulation(spark: SparkSession, folder: str) -> DataFrame:
    """Return insured value per territory on the reporting date."""
    return accumulation.insured_value_accumulation(read_extract(spark, folder), AS_OF)


def claim_surges(spark: SparkSession, folder: str) -> DataFrame:
    """Find weeks with a spike in a territory's claim count."""
    return accumulation.claim_surges(read_extract(spark, folder))


def double_insured_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """Find vehicles with overlapping coverage under two policies."""
    return accumulation.double_insured_vehicles(read_extract(spark, folder))


def linked_policy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group policies linked by a shared policyholder or licence."""
    return accumulation.linked_policy_groups(read_extract(spark, folder))


def policyholder_count(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of policyholders."""
    return policies.policyholder_count(read_extract(spark, folder))


def policy_count(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of policies."""
    return policies.policy_count(read_extract(spark, folder))


def in_effect_policies(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly-paid policies in effect on the reporting date."""
    return policies.in_effect_policies(read_extract(spark, folder), AS_OF)


def modification_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the sample policy's modifications by type."""
    return policies.modification_counts(read_extract(spark, folder), POLICY_LOCATOR)


def policy_grace_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sample policy's grace periods."""
    return policies.policy_grace_periods(read_extract(spark, folder), POLICY_LOCATOR)


def policyholder_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize policies, premium, unpaid invoices and claims per policyholder."""
    return policies.policyholder_summary(read_extract(spark, folder))


def policy_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return each policy's status on the reporting date."""
    return lifecycle.policy_status(read_extract(spark, folder), AS_OF)


def policy_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each policy's status periods."""
    return lifecycle.policy_status_history(read_extract(spark, folder))


def grace_period_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outcome of each grace period as of the extract cutoff."""
    return lifecycle.grace_period_outcomes(read_extract(spark, folder), HISTORY.end)


def retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Return retention by monthly cohort of new policies over the full history."""
    return lifecycle.retention_cohorts(read_extract(spark, folder), HISTORY)


def field_group_summary(spark: SparkSession, folder: str) -> DataFrame:
    """List the people named in the `drivers` group of each policy segment."""
    return custom_fields.field_group_summary(read_extract(spark, folder))


def flatten_selected_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Return each peril segment with eight sample custom fields flattened into columns."""
    return custom_fields.flatten_selected_fields(
        read_extract(spark, folder), FIELD_COLUMNS
    )


def field_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """List the custom fields in use."""
    return custom_fields.field_catalog(read_extract(spark, folder))


def field_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return field values that changed between consecutive segments."""
    return custom_fields.field_changes(read_extract(spark, folder))


def gwp_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Return gross written premium per product for the reporting period."""
    return written.gwp_by_product(read_extract(spark, folder), AS_OF, PERIOD_END)


def gwp_by_policy(spark: SparkSession, folder: str) -> DataFrame:
    """Return gross written premium per policy for the reporting period."""
    return written.gwp_by_policy(read_extract(spark, folder), AS_OF, PERIOD_END)


def gwp_by_characteristics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the peril segments written in the reporting period."""
    return written.gwp_by_characteristics(
        read_extract(spark, folder), AS_OF, PERIOD_END
    )


def gwp_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return gross written premium by currency, product and month, with subtotals."""
    return written.gwp_rollup(read_extract(spark, folder))


def written_premium(spark: SparkSession, folder: str) -> DataFrame:
    """Return premium per peril for policies issued in the first half of 2022, as of mid-2022."""
    return written.written_premium(
        read_extract(spark, folder), START_OF_2022, MIDDLE_OF_2022, MIDDLE_OF_2022
    )


def renewal_rate_change(spark: SparkSession, folder: str) -> DataFrame:
    """Return renewal rate changes per product, currency and quarter."""
    return written.renewal_rate_change(read_extract(spark, folder))


def written_premium_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Return written premium bookings and releases per policy."""
    return written.written_premium_movements(read_extract(spark, folder))


def earned_premium(spark: SparkSession, folder: str) -> DataFrame:
    """Return earned premium per peril as of the reporting date."""
    return earned.earned_premium(read_extract(spark, folder), AS_OF)


def earned_premium_restated(spark: SparkSession, folder: str) -> DataFrame:
    """Return later restatements of the premium earned by the reporting date."""
    return earned.earned_premium_restated(read_extract(spark, folder), AS_OF)


def earned_premium_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Return earned premium at each month end over the full history."""
    return earned.earned_premium_monthly(read_extract(spark, folder), HISTORY)


def unearned_premium(spark: SparkSession, folder: str) -> DataFrame:
    """Return policies with unearned premium on the reporting date."""
    return unearned.unearned_premium(read_extract(spark, folder), AS_OF)


def unearned_premium_with_fully_earned(spark: SparkSession, folder: str) -> DataFrame:
    """Return earned and unearned premium for all invoiced policies on the reporting date."""
    return unearned.unearned_premium(
        read_extract(spark, folder), AS_OF, include_fully_earned=True
    )


def unearned_premium_clamped(spark: SparkSession, folder: str) -> DataFrame:
    """Return unearned premium for the balance sheet, capped at the billed amount."""
    return unearned.unearned_premium(read_extract(spark, folder), AS_OF, clamp=True)


def unearned_premium_rollforward(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly unearned premium reserve rollforward over the full history."""
    return unearned.unearned_premium_rollforward(read_extract(spark, folder), HISTORY)


def unbilled_premium(spark: SparkSession, folder: str) -> DataFrame:
    """Return premium posted but not invoiced as of the reporting date."""
    return unearned.unbilled_premium(read_extract(spark, folder), AS_OF)


def financial_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ledger lines for the reporting period."""
    return ledger.financial_transactions(read_extract(spark, folder), AS_OF, PERIOD_END)


def financial_transactions_invoiced(spark: SparkSession, folder: str) -> DataFrame:
    """Return the invoiced ledger lines for the reporting period."""
    return ledger.financial_transactions(
        read_extract(spark, folder), AS_OF, PERIOD_END, invoiced_only=True
    )


def paid_financial_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ledger lines of invoices paid in the reporting period."""
    return ledger.paid_financial_transactions(
        read_extract(spark, folder), AS_OF, PERIOD_END
    )


def ledger_running_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ledger line with its policy's running balance."""
    return ledger.ledger_running_balance(read_extract(spark, folder))


def tax_and_fee_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize taxes and fees per quarter."""
    return ledger.tax_and_fee_summary(read_extract(spark, folder))


def invoices_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return the invoices created by the start of 2022."""
    return billing.invoices_as_of(read_extract(spark, folder), START_OF_2022)


def invoices_with_unearned_premium(spark: SparkSession, folder: str) -> DataFrame:
    """Return the invoices with unearned premium at the start of 2022."""
    return billing.invoices_as_of(
        read_extract(spark, folder), START_OF_2022, unearned_only=True
    )


def policy_invoice_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sample policy's invoiced ledger lines."""
    return billing.policy_invoice_transactions(
        read_extract(spark, folder), POLICY_LOCATOR
    )


def invoice_premium_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sample invoice's premium lines."""
    return billing.invoice_premium_transactions(
        read_extract(spark, folder), INVOICE_LOCATOR
    )


def invoice_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each invoice with its totals by line type."""
    return billing.invoice_totals(read_extract(spark, folder))


def receivables_aging(spark: SparkSession, folder: str) -> DataFrame:
    """Return open invoices by age on the reporting date."""
    return billing.receivables_aging(read_extract(spark, folder), AS_OF)


def payment_timeliness(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize invoice payment delays per product and due month."""
    return billing.payment_timeliness(read_extract(spark, folder))


def payable_commissions(spark: SparkSession, folder: str) -> DataFrame:
    """Return commission on invoices paid in the reporting period."""
    return commissions.payable_commissions(
        read_extract(spark, folder), AS_OF, PERIOD_END
    )


def claims_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return a snapshot of claims as of the reporting date."""
    return claims.claims_as_of(read_extract(spark, folder), AS_OF)


def claim_reserves(spark: SparkSession, folder: str) -> DataFrame:
    """Return sub-claims and their reserve IDs as of the reporting date."""
    return claims.claim_reserves(read_extract(spark, folder), AS_OF)


def claim_payables(spark: SparkSession, folder: str) -> DataFrame:
    """Return all claim payments, with those in the reporting period flagged if reversed."""
    return claims.claim_payables(read_extract(spark, folder), AS_OF, PERIOD_END)


def claim_payables_in_window(spark: SparkSession, folder: str) -> DataFrame:
    """Return the original claim payments in the reporting period, flagged if reversed."""
    return claims.claim_payables(
        read_extract(spark, folder), AS_OF, PERIOD_END, restrict_to_window=True
    )


def reversal_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each claim payment through its reversal chain to the original payment."""
    return claims.reversal_chains(read_extract(spark, folder))


def claim_coverage_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each sub-claim's peril was covered at the time of the incident."""
    return claims.claim_coverage_check(read_extract(spark, folder))


def claim_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each claim's status periods."""
    return claims.claim_status_history(read_extract(spark, folder))


def claim_backlog_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Count claims by status at each month end over the full history."""
    return claims.claim_backlog_monthly(read_extract(spark, folder), HISTORY)


def loss_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Return loss ratios as of the reporting date."""
    return losses.loss_ratio(read_extract(spark, folder), AS_OF)


def loss_triangle(spark: SparkSession, folder: str) -> DataFrame:
    """Build paid loss triangles over the full history."""
    return reserving.loss_triangle(
        read_extract(spark, folder), HISTORY.start, HISTORY.end
    )


def incurred_loss_triangle(spark: SparkSession, folder: str) -> DataFrame:
    """Build incurred loss triangles (paid losses plus case reserves) over the full history."""
    return reserving.incurred_loss_triangle(
        read_extract(spark, folder), HISTORY.start, HISTORY.end
    )


def case_reserve_rollforward(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly case reserve rollforward over the full history."""
    return incurred.case_reserve_rollforward(read_extract(spark, folder), HISTORY)


def stale_reserves(spark: SparkSession, folder: str) -> DataFrame:
    """Find reserves that need review by a claims handler as of the reporting date."""
    return incurred.stale_reserves(read_extract(spark, folder), AS_OF)


def reserve_runoff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the runoff of mid-2022 case reserves up to the extract cutoff."""
    return incurred.reserve_runoff(
        read_extract(spark, folder), MIDDLE_OF_2022, HISTORY.end
    )


def chain_ladder_reserves(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate chain-ladder reserves as of the extract cutoff."""
    return reserving.chain_ladder_reserves(
        read_extract(spark, folder), HISTORY.start, HISTORY.end
    )


def incurred_chain_ladder(spark: SparkSession, folder: str) -> DataFrame:
    """Return case and bulk reserves as of the extract cutoff."""
    return reserving.incurred_chain_ladder(
        read_extract(spark, folder), HISTORY.start, HISTORY.end
    )


def cape_cod_reserves(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate Cape Cod (premium-based) reserves as of the extract cutoff."""
    return reserving.cape_cod_reserves(
        read_extract(spark, folder), HISTORY.start, HISTORY.end
    )


def unreported_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate unreported claim counts as of the extract cutoff."""
    return reserving.unreported_claims(
        read_extract(spark, folder), HISTORY.start, HISTORY.end
    )


def ceded_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly losses ceded to the sample reinsurance layer."""
    return losses.ceded_losses(read_extract(spark, folder), RETENTION, LAYER_LIMIT)


def largest_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten claims by cost per product and currency."""
    return losses.largest_claims(read_extract(spark, folder))


def approx_active_policies(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate distinct counts of policies and invoices in the ledger per period."""
    return estimates.approx_active_policies(read_extract(spark, folder))


def approx_premium_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate premium percentiles per product, currency and peril."""
    return estimates.approx_premium_quantiles(read_extract(spark, folder))


def approx_ledger_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Find policies and commission recipients that appear on at least 1% of ledger lines."""
    return estimates.approx_ledger_heavy_hitters(read_extract(spark, folder))


def reference_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report null and orphaned foreign keys."""
    return audits.reference_audit(read_extract(spark, folder))


def segment_consistency_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find peril segments that are inconsistent with their exposure or policy segment."""
    return audits.segment_consistency_audit(read_extract(spark, folder))


def payment_exceptions(spark: SparkSession, folder: str) -> DataFrame:
    """Find invoices whose status is inconsistent with their payments."""
    return audits.payment_exceptions(read_extract(spark, folder))


def duplicate_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Find ledger lines that were posted more than once."""
    return audits.duplicate_postings(read_extract(spark, folder))


def duplicate_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate claims for the same peril and day."""
    return audits.duplicate_claims(read_extract(spark, folder))


def premium_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find perils whose ledger premium does not match their written premium."""
    return audits.premium_reconciliation(read_extract(spark, folder))


def ledger_audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a random sample of 200 ledger lines per type."""
    return audits.ledger_audit_sample(read_extract(spark, folder))
