-- Cover in force on 2022-11-22 as the books showed it on 2022-12-22.
WITH believed AS (
    SELECT * FROM policy_exposure_characteristics
    WHERE 1669100400000 BETWEEN start_timestamp AND end_timestamp - 1
      AND ifnull(replaced_timestamp > 1671692400000, true)
)
SELECT seg.locator AS peril_characteristics_locator, seg.policy_locator, pol.product_name,
       item_seg.owner_locator AS exposure_locator, seg.peril_locator, seg.premium,
       coalesce(seg.replaced_timestamp, item_seg.replaced_timestamp, pol_seg.replaced_timestamp) IS NOT NULL
           AS replaced_since
FROM peril_characteristics seg
JOIN insurance_policy pol ON pol.locator = seg.policy_locator
JOIN believed pol_seg ON pol_seg.entity = 'policy' AND pol_seg.locator = seg.policy_characteristics_locator
JOIN believed item_seg ON item_seg.entity = 'exposure' AND item_seg.locator = seg.exposure_characteristics_locator
WHERE seg.issued_timestamp < 1671692400000
  AND 1669100400000 BETWEEN seg.start_timestamp AND seg.end_timestamp - 1
  AND ifnull(seg.replaced_timestamp > 1671692400000, true)
