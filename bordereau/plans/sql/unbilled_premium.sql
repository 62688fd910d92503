-- Premium posted but not invoiced by 2022-11-22. A line's unearned part in cents is top / bottom.
WITH fractions AS (
    SELECT product_name, currency, policy_locator, amount,
           (amount::DECIMAL(28,4) * 10000)::HUGEINT * CASE
               WHEN end_timestamp <= 1669100400000 THEN 0
               WHEN start_timestamp < 1669100400000 THEN end_timestamp - 1669100400000
               ELSE end_timestamp - start_timestamp END AS top,
           100 * (end_timestamp - start_timestamp)::HUGEINT AS bottom
    FROM financial_transaction
    JOIN insurance_policy pol ON pol.locator = policy_locator
    WHERE type = 'premium' AND posted_timestamp <= 1669100400000
      AND NOT EXISTS (
          SELECT 1 FROM invoice bill WHERE bill.locator = invoice_locator AND created_timestamp <= 1669100400000)
),
rounded AS (
    SELECT *,
           (sign(top) * sign(bottom) * ((2 * abs(top) + abs(bottom)) // nullif(2 * abs(bottom), 0)))
               ::DECIMAL(26,0) * 0.01 AS ahead
    FROM fractions
)
SELECT product_name, currency, count(DISTINCT policy_locator) AS policies, count(*) AS lines,
       coalesce(sum(amount), 0)::DECIMAL(28,4) AS unbilled_amount,
       coalesce(sum(amount - ahead), 0)::DECIMAL(28,4) AS earned_amount
FROM rounded
GROUP BY ALL
