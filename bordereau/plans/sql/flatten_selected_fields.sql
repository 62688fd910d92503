-- Every peril segment with eight custom field columns.
WITH usable AS (
    SELECT *, min(id) OVER (PARTITION BY entity, characteristics_locator, parent_name, parent_locator) AS first_id
    FROM characteristics_fields
    WHERE NOT is_group AND field_name IS NOT NULL AND field_value IS NOT NULL
),
numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY entity, characteristics_locator, parent_name ORDER BY first_id) AS n
    FROM usable
),
cells AS (
    SELECT entity, characteristics_locator AS segment,
           entity || '_' || coalesce(parent_name || '_' || n || '_', '') || field_name AS heading,
           string_agg(field_value, ';' ORDER BY id) AS text
    FROM numbered
    GROUP BY ALL
),
levels(locator, entity, segment) AS (
    SELECT locator, 'policy', policy_characteristics_locator FROM peril_characteristics
    UNION ALL SELECT locator, 'exposure', exposure_characteristics_locator FROM peril_characteristics
    UNION ALL SELECT locator, 'peril', locator FROM peril_characteristics
)
SELECT locator AS peril_characteristics_locator,
       any_value(text) FILTER (heading = 'policy_channel') AS policy_channel,
       any_value(text) FILTER (heading = 'policy_discount') AS policy_discount,
       any_value(text) FILTER (heading = 'policy_drivers_1_driver_lastname') AS policy_drivers_1_driver_lastname,
       any_value(text) FILTER (heading = 'policy_drivers_2_driver_lastname') AS policy_drivers_2_driver_lastname,
       any_value(text) FILTER (heading = 'exposure_make') AS exposure_make,
       any_value(text) FILTER (heading = 'exposure_lienholders_1_lender') AS exposure_lienholders_1_lender,
       any_value(text) FILTER (heading = 'peril_deductible') AS peril_deductible,
       any_value(text) FILTER (heading = 'peril_limit') AS peril_limit
FROM levels LEFT JOIN cells USING (entity, segment)
GROUP BY ALL
