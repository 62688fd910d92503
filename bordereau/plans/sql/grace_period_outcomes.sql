-- How each grace period had ended by 2023-07-01.
WITH graces AS (
    SELECT locator AS policy_locator, unnest(grace_periods) AS grace FROM insurance_policy
),
issued AS (
    SELECT policy_locator AS policy, type, effective_timestamp AS effective
    FROM policy_modification
    WHERE issued_timestamp IS NOT NULL
),
with_lapse AS (
    SELECT *, (SELECT min(effective) FROM issued
               WHERE policy = policy_locator AND type = 'lapse'
                 AND effective BETWEEN grace.start_timestamp AND grace.end_timestamp) AS lapse_timestamp
    FROM graces
)
SELECT policy_locator, grace.locator AS grace_locator,
       CASE WHEN grace.settled_timestamp IS NOT NULL THEN 'settled'
            WHEN lapse_timestamp IS NOT NULL THEN 'lapsed'
            WHEN grace.end_timestamp IS NULL OR grace.end_timestamp >= 1688194800000 THEN 'open'
            ELSE 'expired' END AS outcome,
       lapse_timestamp,
       (SELECT min(effective) FROM issued
        WHERE policy = policy_locator AND type = 'reinstate' AND effective >= lapse_timestamp) AS reinstate_timestamp
FROM with_lapse
