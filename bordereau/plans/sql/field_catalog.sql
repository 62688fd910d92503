-- The custom fields in use.
WITH named AS (
    SELECT *, count(*) OVER (PARTITION BY entity, parent_name, field_name, characteristics_locator) AS on_segment
    FROM characteristics_fields
    WHERE NOT is_group AND field_name IS NOT NULL AND characteristics_locator IS NOT NULL
)
SELECT entity, parent_name, field_name, count(*) AS field_rows, count(DISTINCT characteristics_locator) AS segments,
       count(*) - count(field_value) AS null_values, count(DISTINCT field_value) AS distinct_values,
       max(on_segment) AS max_per_segment, max(length(field_value))::INTEGER AS max_length
FROM named
GROUP BY ALL
