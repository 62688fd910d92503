-- Chain-ladder projection of the paid-loss triangles.
WITH subs AS (
    SELECT * EXCLUDE (sub_claims), unnest(sub_claims) AS sub FROM claim
),
last_saved AS (
    SELECT * FROM claim_version
    QUALIFY id = max(id) OVER (PARTITION BY claim_locator)
),
accidents AS (
    SELECT claim.locator, pol.product_name, currency,
           date_trunc('quarter', epoch_ms(incident_timestamp - 25200000)) AS accident
    FROM claim
    JOIN insurance_policy pol ON pol.locator = claim.policy_locator
    JOIN last_saved ON claim_locator = claim.locator
    WHERE NOT discarded AND incident_timestamp BETWEEN 1609484400000 AND 1688194800000 - 1
),
losses AS (
    SELECT accidents.locator, amount,
           greatest(date_diff('quarter', accident, epoch_ms(paid.created_timestamp - 25200000)), 0) AS paid_at_age
    FROM accidents
    JOIN subs ON subs.locator = accidents.locator
    JOIN claim_payable paid ON paid.sub_claim_locator = sub.locator
    WHERE reserve_type = 'loss' AND paid.created_timestamp < 1688194800000
),
ages AS (
    SELECT *, unnest(generate_series(0, date_diff('quarter', accident, DATE '2023-06-30')))::INTEGER AS age
    FROM accidents
),
triangle AS (
    SELECT product_name, currency, year(accident) || '-Q' || quarter(accident) AS accident_quarter, age,
           coalesce(sum(amount) FILTER (paid_at_age = age), 0)::DECIMAL(28,4) AS paid,
           coalesce(sum(amount) FILTER (paid_at_age <= age), 0)::DECIMAL(28,4) AS cumulative_paid
    FROM ages LEFT JOIN losses USING (locator)
    GROUP BY ALL
),
cells AS (
    SELECT *, [product_name, currency] AS book FROM triangle
),
factors AS (
    SELECT this.book, this.age,
           ifnull(sum(next.cumulative_paid)::DOUBLE / nullif(sum(this.cumulative_paid), 0)::DOUBLE, 1) AS factor
    FROM cells this
    JOIN cells next
        ON next.book = this.book AND next.accident_quarter = this.accident_quarter AND next.age = this.age + 1
    GROUP BY ALL
),
diagonal AS (
    SELECT * FROM cells QUALIFY age = max(age) OVER (PARTITION BY book, accident_quarter)
),
projected AS (
    SELECT product_name, currency, accident_quarter, cumulative_paid AS paid_to_date,
           (SELECT ifnull(product(factor ORDER BY factors.age DESC), 1) FROM factors
            WHERE factors.book = diagonal.book AND factors.age >= diagonal.age) AS factor_to_ultimate
    FROM diagonal
)
SELECT *, paid_to_date::DOUBLE * factor_to_ultimate AS ultimate, round(ultimate - paid_to_date::DOUBLE, 2) AS reserve
FROM projected
