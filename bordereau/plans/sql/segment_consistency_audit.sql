-- Current, issued peril segments that disagree with their exposure or policy segment.
WITH tested AS (
    SELECT seg.locator AS peril_characteristics_locator, seg.policy_locator, seg.premium,
           cover.owner_locator <> item_seg.owner_locator AS "peril belongs to another exposure",
           pol_seg.owner_locator <> seg.policy_locator AS "policy segment belongs to another policy",
           item_seg.replaced_timestamp IS NOT NULL AS "exposure segment is replaced",
           seg.start_timestamp < item_seg.start_timestamp AS "starts before exposure segment",
           seg.end_timestamp > item_seg.end_timestamp AS "ends after exposure segment",
           pol_seg.replaced_timestamp IS NOT NULL AS "policy segment is replaced",
           seg.start_timestamp < pol_seg.start_timestamp AS "starts before policy segment",
           seg.end_timestamp > pol_seg.end_timestamp AS "ends after policy segment"
    FROM peril_characteristics seg
    LEFT JOIN exposure_peril cover ON cover.entity = 'peril' AND cover.locator = seg.peril_locator
    LEFT JOIN policy_exposure_characteristics pol_seg
        ON pol_seg.entity = 'policy' AND pol_seg.locator = seg.policy_characteristics_locator
    LEFT JOIN policy_exposure_characteristics item_seg
        ON item_seg.entity = 'exposure' AND item_seg.locator = seg.exposure_characteristics_locator
    WHERE seg.issued_timestamp IS NOT NULL AND seg.replaced_timestamp IS NULL
)
SELECT * EXCLUDE (applies)
FROM (UNPIVOT tested ON COLUMNS(' ') INTO NAME finding VALUE applies)
WHERE applies
