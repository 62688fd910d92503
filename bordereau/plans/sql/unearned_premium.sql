-- Policies with unearned premium on 2022-11-22. The unearned part in cents is top / bottom.
WITH fractions AS (
    SELECT pol.locator, pol.product_name, line.amount,
           (line.amount::DECIMAL(28,4) * 10000)::HUGEINT * greatest(end_timestamp - 1669100400000, 0) AS top,
           100 * (end_timestamp - start_timestamp)::HUGEINT AS bottom
    FROM financial_transaction line
    JOIN invoice bill ON bill.locator = line.invoice_locator AND bill.created_timestamp <= 1669100400000
    JOIN insurance_policy pol ON pol.locator = bill.policy_locator
    WHERE line.type = 'premium'
),
rounded AS (
    SELECT *,
           (sign(top) * sign(bottom) * ((2 * abs(top) + abs(bottom)) // nullif(2 * abs(bottom), 0)))
               ::DECIMAL(26,0) * 0.01 AS ahead
    FROM fractions
)
SELECT locator AS policy_locator, product_name, sum(amount)::DECIMAL(28,4) AS total_amount,
       sum(amount - ahead)::DECIMAL(28,4) AS earned_amount, sum(ahead)::DECIMAL(28,4) AS unearned_amount
FROM rounded
GROUP BY ALL
HAVING sum(ahead) <> 0
ORDER BY locator
