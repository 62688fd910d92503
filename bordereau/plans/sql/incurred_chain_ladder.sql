-- Chain-ladder projection of paid losses plus case reserves.
WITH subs AS (
    SELECT locator, unnest(sub_claims) AS sub FROM claim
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
ages AS (
    SELECT *, epoch_ms(accident + to_months(3 * age + 3)) + 25200000 AS valued_at
    FROM (SELECT *, unnest(generate_series(0, date_diff('quarter', accident, DATE '2023-06-30')))::INTEGER AS age
          FROM accidents)
),
valued AS (
    SELECT ages.*,
           (SELECT sum(amount) FROM claim_payable
            WHERE sub_claim_locator = sub.locator AND reserve_type = 'loss' AND created_timestamp < valued_at) AS paid,
           (SELECT first(amount ORDER BY created_timestamp DESC, id DESC) FROM reserve_version
            WHERE reserve_id = sub.loss_reserve_id AND amount IS NOT NULL AND created_timestamp < valued_at) AS balance
    FROM ages LEFT JOIN subs USING (locator)
),
triangle AS (
    SELECT product_name, currency, year(accident) || '-Q' || quarter(accident) AS accident_quarter, age,
           sum(ifnull(paid, 0))::DECIMAL(28,4) AS cumulative_paid,
           sum(ifnull(balance, 0))::DECIMAL(28,4) AS case_reserve,
           sum(ifnull(paid, 0) + ifnull(balance, 0))::DECIMAL(28,4) AS cumulative_incurred
    FROM valued
    GROUP BY ALL
),
cells AS (
    SELECT *, [product_name, currency] AS book FROM triangle
),
factors AS (
    SELECT this.book, this.age,
           ifnull(sum(next.cumulative_incurred)::DOUBLE / nullif(sum(this.cumulative_incurred), 0)::DOUBLE, 1) AS factor
    FROM cells this
    JOIN cells next
        ON next.book = this.book AND next.accident_quarter = this.accident_quarter AND next.age = this.age + 1
    GROUP BY ALL
),
diagonal AS (
    SELECT * FROM cells QUALIFY age = max(age) OVER (PARTITION BY book, accident_quarter)
),
projected AS (
    SELECT *, (SELECT ifnull(product(factor ORDER BY factors.age DESC), 1) FROM factors
               WHERE factors.book = diagonal.book AND factors.age >= diagonal.age) AS factor_to_ultimate
    FROM diagonal
)
SELECT product_name, currency, accident_quarter, cumulative_paid AS paid_to_date, case_reserve, factor_to_ultimate,
       cumulative_incurred::DOUBLE * factor_to_ultimate AS ultimate,
       cumulative_incurred::DOUBLE * (factor_to_ultimate - 1) AS bulk_reserve,
       case_reserve::DOUBLE + bulk_reserve AS reserve
FROM projected
