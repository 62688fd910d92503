-- Each policy's status periods.
WITH meanings(type, status) AS (
    VALUES ('create', 'issued'), ('cancel', 'cancelled'), ('lapse', 'lapsed'), ('reinstate', 'reinstated')
),
counted AS (
    SELECT policy_locator, status, effective_timestamp AS valid_from
    FROM policy_modification JOIN meanings USING (type)
    WHERE policy_locator IS NOT NULL AND effective_timestamp IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY policy_locator, effective_timestamp ORDER BY issued_timestamp DESC NULLS LAST, locator DESC)
),
changes AS (
    SELECT * FROM counted
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY policy_locator ORDER BY valid_from)
)
SELECT *, lead(valid_from) OVER (PARTITION BY policy_locator ORDER BY valid_from) AS valid_to FROM changes
