-- Plain field values that differ from one current segment of an owner to the next.
WITH steps AS (
    SELECT entity, owner_locator, locator, start_timestamp,
           lag(locator) OVER (PARTITION BY entity, owner_locator ORDER BY start_timestamp, locator) AS previous_locator
    FROM policy_exposure_characteristics
    WHERE entity IN ('policy', 'exposure')
      AND replaced_timestamp IS NULL AND owner_locator IS NOT NULL AND start_timestamp IS NOT NULL
    QUALIFY previous_locator IS NOT NULL
),
texts AS (
    SELECT entity, characteristics_locator AS segment, field_name,
           string_agg(DISTINCT field_value, ';' ORDER BY field_value) AS text
    FROM characteristics_fields
    WHERE NOT is_group AND parent_name IS NULL AND field_name IS NOT NULL AND field_value IS NOT NULL
    GROUP BY ALL
)
SELECT steps.entity, owner_locator, locator AS characteristics_locator, previous_locator, start_timestamp,
       known.field_name, was.text AS old_value, became.text AS new_value
FROM steps
JOIN (SELECT DISTINCT entity, field_name FROM texts) known ON known.entity = steps.entity
LEFT JOIN texts was
    ON was.entity = steps.entity AND was.segment = previous_locator AND was.field_name = known.field_name
LEFT JOIN texts became
    ON became.entity = steps.entity AND became.segment = locator AND became.field_name = known.field_name
WHERE was.text IS DISTINCT FROM became.text
