-- The rows read, loaded and quarantined per mart table.
WITH graces AS (
    SELECT locator AS policy_locator, unnest(grace_periods) AS grace FROM insurance_policy
),
subs AS (
    SELECT * EXCLUDE (sub_claims), unnest(sub_claims) AS sub FROM claim
),
verdicts(table_name, unusable) AS (
    SELECT 'policy', policyholder_locator IS NULL OR policy_end_timestamp < policy_start_timestamp FROM insurance_policy
    UNION ALL SELECT 'grace_period', grace.end_timestamp < grace.start_timestamp FROM graces
    UNION ALL SELECT entity, owner_locator IS NULL FROM exposure_peril WHERE entity IN ('exposure', 'peril')
    UNION ALL SELECT entity || '_characteristics', owner_locator IS NULL OR end_timestamp < start_timestamp
              FROM policy_exposure_characteristics WHERE entity IN ('policy', 'exposure')
    UNION ALL SELECT 'peril_characteristics', policy_locator IS NULL OR end_timestamp < start_timestamp
              FROM peril_characteristics
    UNION ALL SELECT entity || '_characteristics_fields', characteristics_locator IS NULL FROM characteristics_fields
    UNION ALL SELECT 'policy_modification', policy_locator IS NULL FROM policy_modification
    UNION ALL SELECT 'invoice', policy_locator IS NULL FROM invoice
    UNION ALL SELECT 'invoice_payment', invoice_locator IS NULL FROM invoice_payment
    UNION ALL SELECT 'financial_transaction', policy_locator IS NULL OR end_timestamp < start_timestamp
              FROM financial_transaction
    UNION ALL SELECT 'claim', policy_locator IS NULL FROM claim
    UNION ALL SELECT 'sub_claim', sub.policy_locator IS NULL FROM subs
    UNION ALL SELECT 'claim_version', claim_locator IS NULL FROM claim_version
    UNION ALL SELECT 'claim_payable', sub_claim_locator IS NULL FROM claim_payable
),
names AS (
    SELECT unnest([
        'policy', 'grace_period', 'exposure', 'peril', 'policy_characteristics', 'exposure_characteristics',
        'peril_characteristics', 'policy_characteristics_fields', 'exposure_characteristics_fields',
        'peril_characteristics_fields', 'policy_modification', 'invoice', 'invoice_payment', 'financial_transaction',
        'claim', 'sub_claim', 'claim_version', 'claim_payable']) AS table_name
)
SELECT names.table_name, count(verdicts.table_name) AS rows_read,
       count(verdicts.table_name) FILTER (unusable IS NOT TRUE) AS rows_loaded,
       count(*) FILTER (unusable) AS rows_quarantined
FROM names LEFT JOIN verdicts ON verdicts.table_name = names.table_name
GROUP BY ALL
