-- Names and designation of each member of the drivers group on every policy segment.
SELECT seg.owner_locator AS policy_locator, seg.start_timestamp, seg.end_timestamp,
       seg.locator AS policy_characteristics_locator, parent_locator,
       max(field_value) FILTER (field_name = 'driver_firstname') AS driver_firstname,
       max(field_value) FILTER (field_name = 'driver_lastname') AS driver_lastname,
       max(field_value) FILTER (field_name = 'driver_designation') AS driver_designation
FROM policy_exposure_characteristics seg
JOIN characteristics_fields field ON field.entity = seg.entity AND field.characteristics_locator = seg.locator
WHERE seg.entity = 'policy' AND parent_name = 'drivers'
GROUP BY ALL
ORDER BY seg.locator, parent_locator NULLS FIRST
