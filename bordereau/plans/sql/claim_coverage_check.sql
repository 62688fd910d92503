-- Whether each sub-claim's peril was covered at the incident.
WITH subs AS (
    SELECT * EXCLUDE (sub_claims), unnest(sub_claims) AS sub FROM claim
),
last_saved AS (
    SELECT * FROM claim_version
    QUALIFY id = max(id) OVER (PARTITION BY claim_locator)
),
checked AS (
    SELECT subs.locator AS claim_locator, sub.locator AS sub_claim_locator, sub.peril_locator, incident_timestamp,
           (SELECT list(seg.locator ORDER BY seg.issued_timestamp DESC, seg.locator DESC)
            FROM peril_characteristics seg
            WHERE seg.peril_locator = sub.peril_locator
              AND seg.issued_timestamp IS NOT NULL AND seg.replaced_timestamp IS NULL
              AND seg.start_timestamp <= incident_timestamp AND incident_timestamp < seg.end_timestamp) AS found
    FROM subs LEFT JOIN last_saved ON last_saved.claim_locator = subs.locator
    WHERE NOT discarded
)
SELECT * EXCLUDE (found), ifnull(len(found), 0) AS covering_segments, found[1] AS peril_characteristics_locator,
       if(incident_timestamp IS NULL OR peril_locator IS NULL, 'unknown', if(found IS NULL, 'not covered', 'covered'))
           AS verdict
FROM checked
