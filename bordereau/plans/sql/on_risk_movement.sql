-- Perils added, dropped or repriced between 2022-11-22 and 2022-12-22.
WITH live AS (
    SELECT seg.*, pol.product_name
    FROM peril_characteristics seg
    JOIN insurance_policy pol ON pol.locator = seg.policy_locator
    WHERE seg.issued_timestamp IS NOT NULL AND seg.replaced_timestamp IS NULL AND seg.peril_locator IS NOT NULL
),
earlier AS (
    SELECT policy_locator, peril_locator, product_name, coalesce(sum(premium), 0)::DECIMAL(28,4) AS premium_before
    FROM live WHERE 1669100400000 BETWEEN start_timestamp AND end_timestamp - 1 GROUP BY ALL
),
later AS (
    SELECT policy_locator, peril_locator, product_name, coalesce(sum(premium), 0)::DECIMAL(28,4) AS premium_after
    FROM live WHERE 1671692400000 BETWEEN start_timestamp AND end_timestamp - 1 GROUP BY ALL
)
SELECT policy_locator, peril_locator, coalesce(earlier.product_name, later.product_name) AS product_name,
       if(premium_before IS NULL, 'added', if(premium_after IS NULL, 'dropped', 'changed')) AS movement,
       premium_before, premium_after
FROM earlier FULL JOIN later USING (policy_locator, peril_locator)
WHERE premium_before IS DISTINCT FROM premium_after
