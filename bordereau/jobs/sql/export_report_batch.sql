-- The name and record count of each of the four exports.
WITH cover AS (
    SELECT seg.*,
           coalesce(seg.replaced_timestamp, item_seg.replaced_timestamp, pol_seg.replaced_timestamp) IS NULL
               AND 1659326400000 BETWEEN seg.start_timestamp AND seg.end_timestamp - 1
               AND 1659326400000 BETWEEN item_seg.start_timestamp AND item_seg.end_timestamp - 1
               AND 1659326400000 BETWEEN pol_seg.start_timestamp AND pol_seg.end_timestamp - 1 AS in_force
    FROM peril_characteristics seg
    JOIN insurance_policy pol ON pol.locator = seg.policy_locator AND pol.product_name = 'personal-auto'
    JOIN policy_exposure_characteristics pol_seg
        ON pol_seg.entity = 'policy' AND pol_seg.locator = seg.policy_characteristics_locator
    JOIN policy_exposure_characteristics item_seg
        ON item_seg.entity = 'exposure' AND item_seg.locator = seg.exposure_characteristics_locator
    WHERE item_seg.owner_locator IN (SELECT locator FROM exposure_peril WHERE entity = 'exposure')
      AND seg.peril_locator IN (SELECT locator FROM exposure_peril WHERE entity = 'peril')
),
lines AS (
    SELECT * FROM financial_transaction JOIN insurance_policy ON locator = policy_locator
    WHERE posted_timestamp BETWEEN 1659326400000 AND 1864596800000 - 1
)
SELECT 'export_on_risk' AS report, 'on_risk_report_1659326400000.csv' AS output_name, count(*) AS row_count
FROM cover WHERE in_force
UNION ALL
SELECT 'export_all_policies', 'all_policies_report_1659326400000-1864596800000.csv', count(*)
FROM cover seg
WHERE seg.replaced_timestamp IS NULL AND seg.end_timestamp >= 1659326400000 AND seg.start_timestamp <= 1864596800000
  AND policy_modification_locator IN (SELECT locator FROM policy_modification)
UNION ALL
SELECT 'export_transaction_financial_impact', 'txn_financial_impact_report_1659326400000-1864596800000.csv', count(*)
FROM (SELECT DISTINCT policy_locator, policy_modification_locator FROM lines WHERE product_name = 'personal-auto')
UNION ALL
SELECT 'export_financial_transactions', 'financial_txns_1659326400000-1864596800000.csv', count(*) FROM lines
