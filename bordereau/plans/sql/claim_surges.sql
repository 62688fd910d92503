-- Weeks in which a territory had far more than its usual share of the incidents.
WITH places AS (
    SELECT seg.owner_locator AS policy_locator, arg_max(lower(trim(field_value, ' ')), id) AS territory
    FROM characteristics_fields field
    JOIN policy_exposure_characteristics seg ON seg.entity = 'policy' AND seg.locator = field.characteristics_locator
    WHERE field.entity = 'policy' AND field_name = 'territory' AND NOT is_group AND trim(field_value, ' ') <> ''
    GROUP BY ALL
),
last_saved AS (
    SELECT * FROM claim_version
    QUALIFY id = max(id) OVER (PARTITION BY claim_locator)
),
weekly AS (
    SELECT territory, date_trunc('week', epoch_ms(incident_timestamp - 25200000))::DATE AS week, count(*) AS claims
    FROM claim JOIN last_saved ON claim_locator = locator JOIN places USING (policy_locator)
    WHERE NOT discarded AND incident_timestamp IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT *, sum(claims) OVER (PARTITION BY week) * sum(claims) OVER (PARTITION BY territory) / sum(claims) OVER ()
               AS expected
    FROM weekly
)
SELECT *, claims * ln(claims / expected) - claims + expected AS evidence
FROM compared
WHERE claims > expected AND evidence >= 8
