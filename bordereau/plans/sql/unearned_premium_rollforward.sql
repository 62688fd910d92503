-- The unearned premium reserve month by month. A line's reserve in cents is top / bottom.
WITH months AS (
    SELECT strftime(first_day, '%Y-%m') AS month,
           epoch_ms(first_day) + 25200000 AS opens,
           epoch_ms(first_day + INTERVAL 1 MONTH) + 25200000 AS closes
    FROM generate_series(TIMESTAMP '2021-01-01', TIMESTAMP '2023-06-01', INTERVAL 1 MONTH) AS days(first_day)
),
lines AS (
    SELECT pol.product_name, pol.currency, amount, start_timestamp, end_timestamp, bill.created_timestamp AS billed_at
    FROM financial_transaction line
    JOIN invoice bill ON bill.locator = line.invoice_locator AND bill.created_timestamp IS NOT NULL
    JOIN insurance_policy pol ON pol.locator = bill.policy_locator
    WHERE line.type = 'premium' AND amount IS NOT NULL AND start_timestamp < end_timestamp
),
bounds AS (
    SELECT month, 'opening' AS figure, opens AS instant FROM months
    UNION ALL
    SELECT month, 'closing', closes FROM months
),
fractions AS (
    SELECT month, product_name, currency, figure,
           (amount::DECIMAL(28,4) * 10000)::HUGEINT
               * least(end_timestamp - instant, end_timestamp - start_timestamp) AS top,
           100 * (end_timestamp - start_timestamp)::HUGEINT AS bottom
    FROM lines JOIN bounds ON billed_at < instant AND instant < end_timestamp
),
figures(month, product_name, currency, figure, amount) AS (
    SELECT month, product_name, currency, figure,
           (sign(top) * sign(bottom) * ((2 * abs(top) + abs(bottom)) // nullif(2 * abs(bottom), 0)))
               ::DECIMAL(26,0) * 0.01
    FROM fractions
    UNION ALL
    SELECT month, product_name, currency, 'billed', amount
    FROM lines JOIN months ON opens <= billed_at AND billed_at < closes
    UNION ALL
    SELECT unnest((SELECT list(month) FROM months)), product_name, currency, 'billed', 0
    FROM (SELECT DISTINCT product_name, currency FROM lines)
)
SELECT month, product_name, currency,
       sum(if(figure = 'opening', amount, 0))::DECIMAL(28,4) AS opening,
       sum(if(figure = 'billed', amount, 0))::DECIMAL(28,4) AS billed,
       sum(if(figure = 'closing', -amount, amount))::DECIMAL(28,4) AS earned,
       sum(if(figure = 'closing', amount, 0))::DECIMAL(28,4) AS closing
FROM figures
GROUP BY ALL
