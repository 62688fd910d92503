-- Each claim's status periods.
WITH counted AS (
    SELECT claim_locator, claim_status, created_timestamp AS valid_from
    FROM claim_version
    WHERE claim_locator IS NOT NULL AND created_timestamp IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY claim_locator, created_timestamp)
),
changes AS (
    SELECT * FROM counted
    WINDOW log AS (PARTITION BY claim_locator ORDER BY valid_from)
    QUALIFY row_number() OVER log = 1 OR claim_status IS DISTINCT FROM lag(claim_status) OVER log
)
SELECT claim_locator, (row_number() OVER timeline)::INTEGER AS period_number, claim_status, valid_from,
       lead(valid_from) OVER timeline AS valid_to, lead(valid_from) OVER timeline - valid_from AS duration_millis
FROM changes
WINDOW timeline AS (PARTITION BY claim_locator ORDER BY valid_from)
