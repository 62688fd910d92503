-- Current personal auto cover that touches 2022-11-22 to 2022-12-22, with custom fields as JSON.
WITH lists AS (
    SELECT entity, characteristics_locator AS segment,
           to_json(list({
               parent_name: ifnull(parent_name, ''),
               parent_locator: ifnull(parent_locator, ''),
               field_name: field_name,
               id: id,
               field_value: field_value
           } ORDER BY id))::VARCHAR AS text
    FROM characteristics_fields
    WHERE NOT is_group
    GROUP BY ALL
)
SELECT pol.product_name, seg.policy_locator AS policy_id, pol.payment_schedule_name,
       item.locator AS exposure_locator, item.name AS exposure_name, seg.peril_locator, cover.name AS peril_name,
       strftime(epoch_ms(seg.issued_timestamp - 25200000), '%Y%m%d') AS issued_date,
       seg.premium,
       strftime(epoch_ms(seg.start_timestamp - 25200000), '%Y%m%d') AS coverage_start,
       strftime(epoch_ms(seg.end_timestamp - 25200000), '%Y%m%d') AS coverage_end,
       change.name AS modification_name,
       of_policy.text AS policy_fields, of_item.text AS exposure_fields, of_cover.text AS peril_fields
FROM insurance_policy pol
JOIN peril_characteristics seg ON seg.policy_locator = pol.locator
JOIN policy_exposure_characteristics pol_seg
    ON pol_seg.entity = 'policy' AND pol_seg.locator = seg.policy_characteristics_locator
JOIN policy_exposure_characteristics item_seg
    ON item_seg.entity = 'exposure' AND item_seg.locator = seg.exposure_characteristics_locator
JOIN exposure_peril item ON item.entity = 'exposure' AND item.locator = item_seg.owner_locator
JOIN exposure_peril cover ON cover.entity = 'peril' AND cover.locator = seg.peril_locator
JOIN policy_modification change ON change.locator = seg.policy_modification_locator
LEFT JOIN lists of_policy ON of_policy.entity = 'policy' AND of_policy.segment = pol_seg.locator
LEFT JOIN lists of_item ON of_item.entity = 'exposure' AND of_item.segment = item_seg.locator
LEFT JOIN lists of_cover ON of_cover.entity = 'peril' AND of_cover.segment = seg.locator
WHERE pol.product_name = 'personal-auto'
  AND seg.replaced_timestamp IS NULL AND seg.end_timestamp >= 1669100400000 AND seg.start_timestamp <= 1671692400000
