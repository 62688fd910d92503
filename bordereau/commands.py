"""Registry of the reports, jobs, models and streams available as CLI commands."""

from collections.abc import Callable

from bordereau.jobs import (
    catalog,
    database_extract,
    exports,
    field_files,
    journal,
    ledger_archive,
    load,
    masking,
    pricing_experience,
    renewal_features,
    retention,
    segment_history,
    star_schema,
    statements,
)
from bordereau.models import predictions, relativities, unusual_payments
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
from bordereau.streaming import payments, status, totals

REPORTS = (
    coverage.on_risk,
    coverage.all_policies,
    coverage.on_risk_as_known,
    coverage.on_risk_movement,
    coverage.on_risk_daily,
    coverage.coverage_spans,
    accumulation.insured_value_accumulation,
    accumulation.claim_surges,
    accumulation.double_insured_vehicles,
    accumulation.linked_policy_groups,
    policies.policyholder_count,
    policies.policy_count,
    policies.in_effect_policies,
    policies.modification_counts,
    policies.policy_grace_periods,
    policies.policyholder_summary,
    lifecycle.policy_status,
    lifecycle.policy_status_history,
    lifecycle.grace_period_outcomes,
    lifecycle.retention_cohorts,
    custom_fields.field_group_summary,
    custom_fields.flatten_selected_fields,
    custom_fields.field_catalog,
    custom_fields.field_changes,
    written.gwp_by_product,
    written.gwp_by_policy,
    written.gwp_by_characteristics,
    written.gwp_rollup,
    written.written_premium,
    written.renewal_rate_change,
    written.written_premium_movements,
    earned.earned_premium,
    earned.earned_premium_restated,
    earned.earned_premium_monthly,
    unearned.unearned_premium,
    unearned.unearned_premium_rollforward,
    unearned.unbilled_premium,
    ledger.financial_transactions,
    ledger.paid_financial_transactions,
    ledger.ledger_running_balance,
    ledger.tax_and_fee_summary,
    billing.invoices_as_of,
    billing.policy_invoice_transactions,
    billing.invoice_premium_transactions,
    billing.invoice_totals,
    billing.receivables_aging,
    billing.payment_timeliness,
    commissions.payable_commissions,
    commissions.commission_statements,
    claims.claims_as_of,
    claims.claim_reserves,
    claims.claim_payables,
    claims.reversal_chains,
    claims.claim_coverage_check,
    claims.claim_status_history,
    claims.claim_backlog_monthly,
    losses.loss_ratio,
    losses.largest_claims,
    losses.ceded_losses,
    incurred.loss_run,
    incurred.case_reserve_rollforward,
    incurred.stale_reserves,
    incurred.reserve_runoff,
    reserving.loss_triangle,
    reserving.incurred_loss_triangle,
    reserving.chain_ladder_reserves,
    reserving.incurred_chain_ladder,
    reserving.cape_cod_reserves,
    reserving.unreported_claims,
    estimates.approx_active_policies,
    estimates.approx_premium_quantiles,
    estimates.approx_ledger_heavy_hitters,
    audits.reference_audit,
    audits.segment_consistency_audit,
    audits.payment_exceptions,
    audits.duplicate_postings,
    audits.duplicate_claims,
    audits.premium_reconciliation,
    audits.ledger_audit_sample,
)
JOBS = (
    exports.export_on_risk,
    exports.export_all_policies,
    exports.export_transaction_financial_impact,
    exports.export_financial_transactions,
    exports.export_loss_run,
    exports.export_report_batch,
    journal.general_ledger_journal,
    pricing_experience.pricing_experience_table,
    star_schema.ledger_star_schema,
    renewal_features.renewal_feature_table,
    retention.mart_retention_archive,
    masking.masked_mart_copy,
    load.mart_load,
    catalog.publish_catalog,
    database_extract.database_table_extract,
    field_files.write_field_lists,
    field_files.field_json_unpack,
    statements.publish_commission_statements,
    ledger_archive.ledger_incremental_export,
    segment_history.segment_history_upsert,
)
MODELS = (
    predictions.claim_frequency_model,
    predictions.claim_severity_model,
    predictions.lapse_model,
    relativities.rating_relativities,
    unusual_payments.unusual_claim_payables,
)
STREAMS = (
    totals.ledger_daily_totals,
    totals.written_premium,
    status.claim_status,
    status.policy_status,
    payments.payment_dedup,
    payments.invoice_payment_match,
)

COMMANDS: dict[str, Callable] = {
    **{command.__name__: command for command in (*REPORTS, *JOBS, *MODELS)},
    **{f"stream_{stream.__name__}": stream for stream in STREAMS},
}
