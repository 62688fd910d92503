-- Claims on a peril and incident day for which an earlier claim exists.
WITH subs AS (
    SELECT * EXCLUDE (sub_claims), unnest(sub_claims) AS sub FROM claim WHERE NOT discarded
),
last_saved AS (
    SELECT * FROM claim_version
    QUALIFY id = max(id) OVER (PARTITION BY claim_locator)
),
claimed AS (
    SELECT DISTINCT claim_locator, subs.policy_locator, sub.peril_locator AS peril_locator, subs.created_timestamp,
           epoch_ms(incident_timestamp - 25200000)::DATE AS incident_day
    FROM subs JOIN last_saved ON claim_locator = subs.locator
    WHERE sub.peril_locator IS NOT NULL AND incident_timestamp IS NOT NULL
)
SELECT claim_locator, policy_locator, peril_locator, incident_day,
       first(claim_locator) OVER (loss ORDER BY created_timestamp NULLS LAST, claim_locator) AS first_claim_locator,
       count(*) OVER loss AS claims
FROM claimed
WINDOW loss AS (PARTITION BY peril_locator, incident_day)
QUALIFY claim_locator != first_claim_locator
