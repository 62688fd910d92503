-- Sub-claims with their reserve ids and claim status on 2022-11-22.
WITH subs AS (
    SELECT * EXCLUDE (sub_claims), unnest(sub_claims) AS sub FROM claim
),
last_saved AS (
    SELECT * FROM claim_version WHERE created_timestamp <= 1669100400000
    QUALIFY id = max(id) OVER (PARTITION BY claim_locator)
)
SELECT policyholder_locator, sub.policy_locator, subs.locator AS claim_locator, sub.locator AS sub_claim_locator,
       sub.loss_reserve_id, sub.expense_reserve_id, pol.product_name, sub.peril_locator, cover.name AS peril_name,
       claim_status
FROM subs
JOIN insurance_policy pol ON pol.locator = sub.policy_locator
JOIN exposure_peril cover ON cover.entity = 'peril' AND cover.locator = sub.peril_locator
LEFT JOIN last_saved ON last_saved.claim_locator = subs.locator
WHERE sub.created_timestamp <= 1669100400000
