-- Each claim's state once every version has arrived.
SELECT claim_locator, id AS version_id, claim_status, incident_timestamp, notification_timestamp,
       count(*) OVER log AS versions,
       min(if(claim_status = 'closed', created_timestamp, NULL)) OVER log AS first_closed_timestamp
FROM claim_version
WHERE claim_locator IS NOT NULL
WINDOW log AS (PARTITION BY claim_locator)
QUALIFY id = max(id) OVER log
