-- Claims paid against premium earned by 2022-11-22. An earned share in cents is top / bottom.
WITH fractions AS (
    SELECT seg.*, pol.product_name, pol.currency,
           (seg.premium::DECIMAL(28,4) * 10000)::HUGEINT
               * if(seg.end_timestamp > 1669100400000, (1669100400000 - seg.start_timestamp) // 86400000, 1) AS top,
           100 * if(seg.end_timestamp > 1669100400000, (seg.end_timestamp - seg.start_timestamp) // 86400000, 1)
               AS bottom
    FROM peril_characteristics seg
    JOIN insurance_policy pol ON pol.locator = seg.policy_locator
    WHERE seg.issued_timestamp < 1669100400000 AND seg.start_timestamp < 1669100400000
      AND ifnull(seg.replaced_timestamp > 1669100400000, true)
),
shares AS (
    SELECT *, coalesce(
        (sign(top) * sign(bottom) * ((2 * abs(top) + abs(bottom)) // nullif(2 * abs(bottom), 0)))::DECIMAL(26,0) * 0.01,
        0) AS share
    FROM fractions
),
subs AS (
    SELECT * EXCLUDE (sub_claims), unnest(sub_claims) AS sub FROM claim
),
both_sides AS (
    SELECT product_name, currency, peril_locator, share, 0 AS amount FROM shares
    UNION ALL
    SELECT pol.product_name, currency, sub.peril_locator, 0, amount
    FROM claim_payable paid
    JOIN subs ON sub.locator = paid.sub_claim_locator
    JOIN insurance_policy pol ON pol.locator = subs.policy_locator
    WHERE NOT discarded AND paid.created_timestamp < 1669100400000
)
SELECT product_name, currency, name AS peril_name,
       coalesce(sum(share), 0)::DECIMAL(28,4) AS earned_premium,
       coalesce(sum(amount), 0)::DECIMAL(28,4) AS claims_paid,
       claims_paid::DOUBLE / nullif(earned_premium, 0)::DOUBLE AS loss_ratio
FROM both_sides JOIN exposure_peril ON entity = 'peril' AND locator = peril_locator
GROUP BY product_name, currency, name
