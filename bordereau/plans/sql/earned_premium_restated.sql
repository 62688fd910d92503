-- Perils whose premium earned by 2022-11-22 has since been restated. A share in cents is top / bottom.
WITH fractions AS (
    SELECT seg.*, pol.product_name, pol.currency,
           (seg.premium::DECIMAL(28,4) * 10000)::HUGEINT
               * if(seg.end_timestamp > 1669100400000, (1669100400000 - seg.start_timestamp) // 86400000, 1) AS top,
           100 * if(seg.end_timestamp > 1669100400000, (seg.end_timestamp - seg.start_timestamp) // 86400000, 1)
               AS bottom
    FROM peril_characteristics seg
    JOIN insurance_policy pol ON pol.locator = seg.policy_locator
    WHERE seg.issued_timestamp IS NOT NULL AND seg.start_timestamp < 1669100400000
),
shares AS (
    SELECT *, coalesce(
        (sign(top) * sign(bottom) * ((2 * abs(top) + abs(bottom)) // nullif(2 * abs(bottom), 0)))::DECIMAL(26,0) * 0.01,
        0) AS share
    FROM fractions
),
compared AS (
    SELECT policy_locator, peril_locator,
           sum(if(issued_timestamp < 1669100400000 AND ifnull(replaced_timestamp > 1669100400000, true), share, 0))
               ::DECIMAL(28,4) AS as_reported,
           sum(if(replaced_timestamp IS NULL, share, 0))::DECIMAL(28,4) AS restated
    FROM shares
    GROUP BY ALL
)
SELECT *, (restated - as_reported)::DECIMAL(28,4) AS difference FROM compared WHERE restated <> as_reported
