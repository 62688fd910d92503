-- The records of the all-policies export, with the field columns folded into one list.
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
folded AS (
    SELECT entity, segment, list(heading || '=' || text) AS pairs FROM cells WHERE text <> '' GROUP BY ALL
)
SELECT pol.product_name, seg.policy_locator AS policy_id, pol.payment_schedule_name,
       item.locator AS exposure_locator, item.name AS exposure_name, seg.peril_locator, cover.name AS peril_name,
       strftime(epoch_ms(seg.issued_timestamp - 25200000), '%Y%m%d') AS issued_date,
       seg.premium,
       strftime(epoch_ms(seg.start_timestamp - 25200000), '%Y%m%d') AS coverage_start,
       strftime(epoch_ms(seg.end_timestamp - 25200000), '%Y%m%d') AS coverage_end,
       change.name AS modification_name,
       list_sort(ifnull(of_policy.pairs, []) || ifnull(of_item.pairs, []) || ifnull(of_cover.pairs, [])) AS field_cells
FROM insurance_policy pol
JOIN peril_characteristics seg ON seg.policy_locator = pol.locator
JOIN policy_exposure_characteristics pol_seg
    ON pol_seg.entity = 'policy' AND pol_seg.locator = seg.policy_characteristics_locator
JOIN policy_exposure_characteristics item_seg
    ON item_seg.entity = 'exposure' AND item_seg.locator = seg.exposure_characteristics_locator
JOIN exposure_peril item ON item.entity = 'exposure' AND item.locator = item_seg.owner_locator
JOIN exposure_peril cover ON cover.entity = 'peril' AND cover.locator = seg.peril_locator
JOIN policy_modification change ON change.locator = seg.policy_modification_locator
LEFT JOIN folded of_policy ON of_policy.entity = 'policy' AND of_policy.segment = pol_seg.locator
LEFT JOIN folded of_item ON of_item.entity = 'exposure' AND of_item.segment = item_seg.locator
LEFT JOIN folded of_cover ON of_cover.entity = 'peril' AND of_cover.segment = seg.locator
WHERE pol.product_name = 'personal-auto'
  AND seg.replaced_timestamp IS NULL AND seg.end_timestamp >= 1659326400000 AND seg.start_timestamp <= 1864596800000
