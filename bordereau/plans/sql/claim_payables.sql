-- All claim payments; originals from 2022-11-22 to 2022-12-22 are flagged if reversed.
WITH subs AS (
    SELECT * EXCLUDE (sub_claims), unnest(sub_claims) AS sub FROM claim
),
payments AS (
    SELECT *, reversed_locator IS NULL AND created_timestamp BETWEEN 1669100400000 AND 1671692400000 - 1 AS of_period
    FROM claim_payable
)
SELECT policyholder_locator, subs.policy_locator, currency, subs.product_name,
       item.locator AS exposure_locator, item.name AS exposure_name, sub.peril_locator, cover.name,
       subs.locator AS claim_id, sub.locator AS subclaim_id, sub.created_timestamp AS subclaim_created_timestamp,
       paid.locator AS payable_id, paid.amount AS payable_amount, paid.reserve_type, paid.recipient, paid.comment,
       (undo.locator IS NOT NULL)::VARCHAR AS was_reversed, undo.comment AS reversal_comment
FROM payments paid
JOIN subs ON sub.locator = paid.sub_claim_locator
JOIN insurance_policy pol ON pol.locator = subs.policy_locator
JOIN exposure_peril cover ON cover.entity = 'peril' AND cover.locator = sub.peril_locator
JOIN exposure_peril item ON item.entity = 'exposure' AND item.locator = cover.owner_locator
LEFT JOIN claim_payable undo ON undo.reversed_locator = if(paid.of_period, paid.locator, NULL)
ORDER BY paid.created_timestamp NULLS FIRST
