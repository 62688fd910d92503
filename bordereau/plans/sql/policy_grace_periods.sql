-- The sample policy's grace periods.
WITH graces AS (
    SELECT locator AS policy_locator, unnest(grace_periods) AS grace FROM insurance_policy
)
SELECT grace.locator, policy_locator, grace.start_timestamp, grace.end_timestamp, grace.settled_timestamp
FROM graces
WHERE policy_locator = 'POL-007d24d1a9'
