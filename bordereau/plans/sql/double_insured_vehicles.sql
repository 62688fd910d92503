-- Pairs of issued policies that cover one VIN at the same time.
WITH cover AS (
    SELECT DISTINCT pol.locator AS policy, seg.start_timestamp AS starts, seg.end_timestamp AS ends,
           translate(trim(field.field_value, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS vin
    FROM characteristics_fields field
    JOIN policy_exposure_characteristics seg ON seg.entity = 'exposure' AND seg.locator = field.characteristics_locator
    JOIN exposure_peril item ON item.entity = 'exposure' AND item.locator = seg.owner_locator
    JOIN insurance_policy pol ON pol.locator = item.owner_locator
    WHERE field.entity = 'exposure' AND field.field_name = 'vin' AND NOT field.is_group
      AND seg.replaced_timestamp IS NULL AND pol.issued_timestamp IS NOT NULL
)
SELECT a.vin, a.policy AS policy_a, b.policy AS policy_b,
       min(greatest(a.starts, b.starts)) AS overlap_start, max(least(a.ends, b.ends)) AS overlap_end
FROM cover a
JOIN cover b ON a.vin = b.vin AND a.policy < b.policy
WHERE a.vin <> '' AND a.starts < a.ends AND b.starts < b.ends AND a.starts < b.ends AND b.starts < a.ends
GROUP BY ALL
