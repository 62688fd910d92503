-- Reserves from earned premium, a loss ratio per book and the development of paid losses.
WITH quarters AS (
    SELECT accident, epoch_ms(accident) + 25200000 AS opens, epoch_ms(accident + INTERVAL 3 MONTH) + 25200000 AS closes
    FROM generate_series(TIMESTAMP '2021-01-01', TIMESTAMP '2023-04-01', INTERVAL 3 MONTH) AS calendar(accident)
),
shares AS (
    SELECT [product_name, currency] AS book, accident,
           (premium::DECIMAL(28,4) * 10000)::HUGEINT
               * (least(end_timestamp, closes) - greatest(start_timestamp, opens)) AS dividend,
           (end_timestamp - start_timestamp)::HUGEINT * 100 AS divisor
    FROM peril_characteristics seg
    JOIN insurance_policy pol ON pol.locator = seg.policy_locator
    JOIN quarters ON start_timestamp < closes AND end_timestamp > opens
    WHERE seg.issued_timestamp IS NOT NULL AND replaced_timestamp IS NULL AND start_timestamp < end_timestamp
),
earned AS (
    SELECT book, accident,
           sum(sign(dividend) * ((2 * abs(dividend) + divisor) // (2 * divisor)))::DECIMAL(26,0) * 0.01 AS premium
    FROM shares
    GROUP BY ALL
),
last_saved AS (
    SELECT * FROM claim_version
    QUALIFY id = max(id) OVER (PARTITION BY claim_locator)
),
accidents AS (
    SELECT sub_claims, [pol.product_name, currency] AS book, accident
    FROM claim
    JOIN insurance_policy pol ON pol.locator = claim.policy_locator
    JOIN last_saved ON claim_locator = claim.locator
    JOIN quarters ON incident_timestamp >= opens AND incident_timestamp < closes
    WHERE NOT discarded
),
losses AS (
    SELECT book, accident, amount,
           date_diff('quarter', accident, epoch_ms(paid.created_timestamp - 25200000)) AS paid_at_age
    FROM (SELECT *, unnest(sub_claims) AS sub FROM accidents)
    JOIN claim_payable paid ON paid.sub_claim_locator = sub.locator
    WHERE reserve_type = 'loss' AND paid.created_timestamp < 1688194800000
),
origins AS (
    SELECT *, date_diff('quarter', accident, DATE '2023-06-30') AS present_age
    FROM (SELECT book, accident FROM earned UNION SELECT book, accident FROM accidents)
),
factors AS (
    SELECT book, age,
           ifnull(ifnull(sum(amount) FILTER (paid_at_age <= age + 1), 0)::DOUBLE
                  / nullif(sum(amount) FILTER (paid_at_age <= age), 0)::DOUBLE, 1) AS factor
    FROM (SELECT *, unnest(range(present_age)) AS age FROM origins)
    JOIN losses USING (book, accident)
    GROUP BY book, age
),
diagonal AS (
    SELECT origins.book, origins.accident, ifnull(premium, 0)::DECIMAL(28,4) AS earned_premium,
           (SELECT ifnull(sum(amount), 0) FROM losses
            WHERE losses.book = origins.book AND losses.accident = origins.accident)::DECIMAL(28,4) AS paid_to_date,
           1 / nullif((SELECT ifnull(product(factor ORDER BY age DESC), 1) FROM factors
                       WHERE factors.book = origins.book AND age >= present_age), 0) AS developed
    FROM origins LEFT JOIN earned USING (book, accident)
),
ratios AS (
    SELECT book, sum(paid_to_date)::DOUBLE / nullif(sum(earned_premium::DOUBLE * developed), 0) AS expected_loss_ratio
    FROM diagonal
    GROUP BY ALL
)
SELECT book[1] AS product_name, book[2] AS currency, year(accident) || '-Q' || quarter(accident) AS accident_quarter,
       earned_premium, paid_to_date, developed, expected_loss_ratio,
       earned_premium::DOUBLE * (1 - developed) * expected_loss_ratio AS reserve
FROM diagonal JOIN ratios USING (book)
