-- Chain-ladder projection of the number of claims per accident quarter.
WITH last_saved AS (
    SELECT * FROM claim_version
    QUALIFY id = max(id) OVER (PARTITION BY claim_locator)
),
reported AS (
    SELECT [pol.product_name, currency] AS book,
           date_trunc('quarter', epoch_ms(incident_timestamp - 25200000)) AS accident,
           date_diff('quarter', accident, epoch_ms(claim.created_timestamp - 25200000)) AS made_at_age,
           date_diff('quarter', accident, DATE '2023-06-30') AS present_age
    FROM claim
    JOIN insurance_policy pol ON pol.locator = claim.policy_locator
    JOIN last_saved ON claim_locator = claim.locator
    WHERE NOT discarded AND claim.created_timestamp < 1688194800000
      AND incident_timestamp BETWEEN 1609484400000 AND 1688194800000 - 1
),
factors AS (
    SELECT book, age, ifnull(count_if(made_at_age <= age + 1) / nullif(count_if(made_at_age <= age), 0), 1) AS factor
    FROM (SELECT *, unnest(range(present_age)) AS age FROM reported)
    GROUP BY book, age
),
diagonal AS (
    SELECT book, accident, present_age, count(*) AS reported_claims FROM reported GROUP BY ALL
),
projected AS (
    SELECT book[1] AS product_name, book[2] AS currency,
           year(accident) || '-Q' || quarter(accident) AS accident_quarter, reported_claims,
           (SELECT ifnull(product(factor ORDER BY age DESC), 1) FROM factors
            WHERE factors.book = diagonal.book AND age >= present_age) AS factor_to_ultimate
    FROM diagonal
)
SELECT *, reported_claims * (factor_to_ultimate - 1) AS unreported_claims FROM projected
