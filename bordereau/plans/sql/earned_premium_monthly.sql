-- Earned premium as known at each close. A share in cents is top / bottom.
WITH months AS (
    SELECT strftime(first_day, '%Y-%m') AS month,
           epoch_ms(first_day) + 25200000 AS opens,
           epoch_ms(first_day + INTERVAL 1 MONTH) + 25200000 AS closes
    FROM generate_series(TIMESTAMP '2021-01-01', TIMESTAMP '2023-06-01', INTERVAL 1 MONTH) AS days(first_day)
),
fractions AS (
    SELECT seg.*, pol.product_name, pol.currency, month,
           (seg.premium::DECIMAL(28,4) * 10000)::HUGEINT
               * if(seg.end_timestamp > closes, (closes - seg.start_timestamp) // 86400000, 1) AS top,
           100 * if(seg.end_timestamp > closes, (seg.end_timestamp - seg.start_timestamp) // 86400000, 1) AS bottom
    FROM peril_characteristics seg
    JOIN insurance_policy pol ON pol.locator = seg.policy_locator
    JOIN months ON seg.issued_timestamp < closes
    WHERE seg.start_timestamp < closes AND ifnull(seg.replaced_timestamp > closes, true)
),
shares AS (
    SELECT *, coalesce(
        (sign(top) * sign(bottom) * ((2 * abs(top) + abs(bottom)) // nullif(2 * abs(bottom), 0)))::DECIMAL(26,0) * 0.01,
        0) AS share
    FROM fractions
),
padded AS (
    SELECT month, product_name, currency, share FROM shares
    UNION ALL
    SELECT unnest((SELECT list(month) FROM months)), product_name, currency, 0
    FROM (SELECT DISTINCT product_name, currency FROM insurance_policy)
),
closed AS (
    SELECT month, product_name, currency, sum(share)::DECIMAL(28,4) AS earned_to_date FROM padded GROUP BY ALL
)
SELECT *, (earned_to_date - lag(earned_to_date, 1, 0) OVER (PARTITION BY product_name, currency ORDER BY month))
              ::DECIMAL(28,4) AS earned_in_month
FROM closed
