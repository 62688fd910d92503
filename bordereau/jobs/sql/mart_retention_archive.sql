WITH settled_claims AS (
    SELECT claim_locator
    FROM claim_version
    QUALIFY row_number() OVER (PARTITION BY claim_locator ORDER BY id DESC) = 1 AND claim_status IN ('closed', 'denied')
), policies AS (
    SELECT locator
    FROM insurance_policy
    WHERE cancellation_timestamp < 1656658800000 OR policy_end_timestamp < 1656658800000
    EXCEPT
    SELECT policy_locator FROM invoice WHERE status = 'unpaid'
    EXCEPT
    SELECT policy_locator FROM claim ANTI JOIN settled_claims ON claim_locator = locator
), exposures AS (
    SELECT locator FROM exposure_peril WHERE entity = 'exposure' AND owner_locator IN (FROM policies)
), segments AS (
    SELECT locator, entity
    FROM policy_exposure_characteristics
    WHERE entity = 'policy' AND owner_locator IN (FROM policies)
       OR entity = 'exposure' AND owner_locator IN (FROM exposures)
    UNION ALL
    SELECT locator, 'peril' FROM peril_characteristics WHERE policy_locator IN (FROM policies)
), entries AS (
    SELECT unnest(sub_claims) AS entry, (policy_locator IN (FROM policies)) IS TRUE AS archived FROM claim
), reserves AS (
    SELECT unnest([entry.loss_reserve_id, entry.expense_reserve_id]) AS id, archived FROM entries
), verdicts (table_name, archived) AS (
    SELECT 'insurance_policy', list(locator IN (FROM policies)) FROM insurance_policy
    UNION ALL
    SELECT 'exposure_peril', list(
        entity = 'exposure' AND owner_locator IN (FROM policies)
        OR entity = 'peril' AND owner_locator IN (FROM exposures)
    )
    FROM exposure_peril
    UNION ALL
    SELECT 'policy_exposure_characteristics', list(locator IN (SELECT locator FROM segments WHERE entity != 'peril'))
    FROM policy_exposure_characteristics
    UNION ALL
    SELECT 'peril_characteristics', list(policy_locator IN (FROM policies)) FROM peril_characteristics
    UNION ALL
    SELECT 'characteristics_fields', list(s.locator IS NOT NULL)
    FROM characteristics_fields f
    LEFT JOIN segments s ON s.locator = f.characteristics_locator AND s.entity = f.entity
    UNION ALL
    SELECT 'policy_modification', list(policy_locator IN (FROM policies)) FROM policy_modification
    UNION ALL
    SELECT 'invoice', list(policy_locator IN (FROM policies)) FROM invoice
    UNION ALL
    SELECT 'invoice_payment',
           list(invoice_locator IN (SELECT locator FROM invoice WHERE policy_locator IN (FROM policies)))
    FROM invoice_payment
    UNION ALL
    SELECT 'financial_transaction', list(policy_locator IN (FROM policies)) FROM financial_transaction
    UNION ALL
    SELECT 'claim', list(policy_locator IN (FROM policies)) FROM claim
    UNION ALL
    SELECT 'claim_version', list(claim_locator IN (SELECT locator FROM claim WHERE policy_locator IN (FROM policies)))
    FROM claim_version
    UNION ALL
    SELECT 'claim_payable',
           list(sub_claim_locator IN (SELECT entry.locator FROM entries GROUP BY 1 HAVING min(archived)))
    FROM claim_payable
    UNION ALL
    SELECT 'reserve_version', list(reserve_id IN (SELECT id FROM reserves GROUP BY id HAVING min(archived)))
    FROM reserve_version
), counts AS (
    SELECT table_name, coalesce(len(archived), 0) AS rows_read,
           coalesce(len(list_filter(archived, lambda is_archived: is_archived)), 0) AS rows_archived
    FROM verdicts
)
SELECT table_name, rows_read, rows_read - rows_archived AS rows_live, rows_archived FROM counts
