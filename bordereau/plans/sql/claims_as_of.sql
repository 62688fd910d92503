-- Undiscarded claims with their status and reserve ids on 2022-11-22.
WITH subs AS (
    SELECT * EXCLUDE (sub_claims), unnest(sub_claims) AS sub FROM claim
),
newest AS (
    SELECT * FROM claim_version
    WHERE created_timestamp <= 1669100400000
    QUALIFY created_timestamp = max(created_timestamp) OVER (PARTITION BY claim_locator)
)
SELECT policyholder_locator, claim.policy_locator, claim_locator, claim.created_timestamp, claim.product_name,
       sub.loss_reserve_id, sub.expense_reserve_id, claim_status, incident_timestamp, notification_timestamp
FROM claim
JOIN insurance_policy pol ON pol.locator = claim.policy_locator
JOIN newest ON claim_locator = claim.locator
LEFT JOIN subs ON subs.locator = claim.locator
WHERE NOT claim.discarded AND claim.created_timestamp <= 1669100400000
ORDER BY claim.created_timestamp
