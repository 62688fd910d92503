-- Insured value on risk on 2022-11-22 per territory and currency.
WITH risks AS (
    SELECT DISTINCT seg.policy_locator, pol.currency,
           seg.policy_characteristics_locator, seg.exposure_characteristics_locator
    FROM peril_characteristics seg
    JOIN insurance_policy pol ON pol.locator = seg.policy_locator
    WHERE seg.issued_timestamp IS NOT NULL AND seg.replaced_timestamp IS NULL
      AND 1669100400000 BETWEEN seg.start_timestamp AND seg.end_timestamp - 1
      AND seg.exposure_characteristics_locator IS NOT NULL
),
saved AS (
    SELECT entity, characteristics_locator AS segment, field_name, trim(field_value, ' ') AS text
    FROM characteristics_fields
    WHERE NOT is_group
    QUALIFY id = max(id) OVER (PARTITION BY entity, characteristics_locator, field_name)
),
valued AS (
    SELECT nullif(lower(place.text), '') AS territory, currency,
           if(regexp_full_match(worth.text, '[0-9]{1,12}([.][0-9]{1,2})?'), TRY_CAST(worth.text AS DECIMAL(18,4)), NULL)
               AS amount
    FROM risks
    LEFT JOIN saved place
        ON place.entity = 'policy' AND place.field_name = 'territory' AND place.segment = policy_characteristics_locator
    LEFT JOIN saved worth
        ON worth.entity = 'exposure' AND worth.field_name = 'insured_value'
        AND worth.segment = exposure_characteristics_locator
)
SELECT territory, currency, count(*) AS risks, count(*) - count(amount) AS unreadable,
       sum(amount)::DECIMAL(28,4) AS total_value, max(amount) AS largest_value
FROM valued
GROUP BY ALL
