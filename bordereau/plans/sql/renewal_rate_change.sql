-- Each renewed peril's price per 365 days against that of its expiring cover.
WITH priced AS (
    SELECT *, (end_timestamp - start_timestamp)::HUGEINT AS millis,
           (((premium::DECIMAL(28,4) * 10000)::HUGEINT * 31536000000 + 50 * millis) // (100 * millis))
               ::DECIMAL(26,0) * 0.01 AS price
    FROM peril_characteristics
    WHERE issued_timestamp IS NOT NULL AND premium > 0 AND start_timestamp < end_timestamp
),
expiring AS (
    SELECT peril_locator, policy_locator, end_timestamp AS instant, max(price) AS price
    FROM priced
    WHERE replaced_timestamp IS NULL
    GROUP BY ALL
),
renewing AS (
    SELECT peril_locator, policy_locator, start_timestamp AS instant, max(price) AS price
    FROM priced
    WHERE policy_modification_locator IN (SELECT locator FROM policy_modification WHERE type = 'renew')
    GROUP BY ALL
)
SELECT product_name, currency,
       year(epoch_ms(instant - 25200000)) || '-Q' || quarter(epoch_ms(instant - 25200000)) AS quarter,
       count(*) AS perils, sum(expiring.price)::DECIMAL(28,4) AS expiring_price,
       sum(renewing.price)::DECIMAL(28,4) AS renewing_price,
       sum(renewing.price)::DOUBLE / nullif(sum(expiring.price), 0)::DOUBLE - 1 AS rate_change
FROM expiring
JOIN renewing USING (peril_locator, policy_locator, instant)
JOIN insurance_policy ON locator = policy_locator
GROUP BY ALL
