-- The peril segments written from 2022-11-22 to 2022-12-22.
SELECT seg.premium, pol.product_name AS productName, pol.locator AS policyLocator, item.name AS exposureName,
       cover.name AS perilName, seg.locator AS perilCharacteristicsLocator
FROM insurance_policy pol
JOIN peril_characteristics seg ON seg.policy_locator = pol.locator
JOIN policy_exposure_characteristics item_seg
    ON item_seg.entity = 'exposure' AND item_seg.locator = seg.exposure_characteristics_locator
JOIN exposure_peril item ON item.entity = 'exposure' AND item.locator = item_seg.owner_locator
JOIN exposure_peril cover ON cover.entity = 'peril' AND cover.locator = seg.peril_locator
WHERE seg.replaced_timestamp IS NULL AND seg.issued_timestamp BETWEEN 1669100400000 AND 1671692400000 - 1
