-- Premium and cover dates per peril of the policies issued in the first half of 2022, as known at its end.
SELECT pol.locator, item.name AS exp_name, item.locator AS exp_locator,
       cover.name AS per_name, cover.locator AS per_locator,
       strftime(epoch_ms(min(seg.start_timestamp) - 25200000), '%Y-%m-%d') AS effective_date,
       strftime(epoch_ms(max(seg.end_timestamp) - 25200000), '%Y-%m-%d') AS expiry_date,
       sum(seg.premium)::DECIMAL(28,4) AS premium
FROM peril_characteristics seg
JOIN exposure_peril cover ON cover.entity = 'peril' AND cover.locator = seg.peril_locator
JOIN exposure_peril item ON item.entity = 'exposure' AND item.locator = cover.owner_locator
JOIN insurance_policy pol ON pol.locator = item.owner_locator
WHERE pol.issued_timestamp BETWEEN 1641020400000 AND 1656658800000
  AND seg.created_timestamp <= 1656658800000 AND ifnull(seg.replaced_timestamp > 1656658800000, true)
GROUP BY ALL
ORDER BY pol.locator
