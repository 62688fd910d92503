-- Each policy's status on 2022-11-22, once per active grace period.
WITH meanings(type, status) AS (
    VALUES ('create', 'issued'), ('cancel', 'cancelled'), ('lapse', 'lapsed'), ('reinstate', 'reinstated')
),
prevailing AS (
    SELECT policy_locator, locator, status
    FROM policy_modification JOIN meanings USING (type)
    WHERE effective_timestamp <= 1669100400000
    QUALIFY 1 = row_number() OVER (
        PARTITION BY policy_locator ORDER BY effective_timestamp DESC, issued_timestamp DESC NULLS LAST, locator DESC)
),
graces AS (
    SELECT locator AS policy_locator, unnest(grace_periods) AS grace FROM insurance_policy
),
in_grace AS (
    SELECT policy_locator, 'in grace period' AS status
    FROM graces
    WHERE grace.settled_timestamp IS NULL AND 1669100400000 BETWEEN grace.start_timestamp AND grace.end_timestamp
)
SELECT prevailing.policy_locator, coalesce(in_grace.status, prevailing.status) AS current_status
FROM prevailing LEFT JOIN in_grace USING (policy_locator)
