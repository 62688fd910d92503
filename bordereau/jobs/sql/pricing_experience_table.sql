-- Exposure, earned premium and losses per peril segment and accident quarter.
WITH segments AS (
    SELECT * FROM peril_characteristics WHERE issued_timestamp IS NOT NULL AND replaced_timestamp IS NULL
),
quarters AS (
    SELECT year(day) || '-Q' || quarter(day) AS quarter,
           epoch_ms(day) + 25200000 AS opens, epoch_ms(day + INTERVAL 3 MONTH) + 25200000 AS closes
    FROM (SELECT DATE '2021-01-01' + to_months(3 * range::INTEGER) AS day FROM range(10))
),
cover AS (
    SELECT seg.locator, quarter, opens, closes, policy_locator, product_name, currency,
           (least(end_timestamp, closes) - greatest(start_timestamp, opens)) / 31536000000 AS exposure_years,
           (end_timestamp - start_timestamp) // 86400000 AS term,
           (abs(premium)::DECIMAL(28,4) * 10000)::HUGEINT AS units,
           [sign(premium) * CASE WHEN t <= start_timestamp THEN 0
                                 WHEN t >= end_timestamp THEN (units + 50) // 100
                                 ELSE (units * ((t - start_timestamp) // 86400000) + 50 * term) // nullif(100 * term, 0)
                            END FOR t IN [opens, closes]] AS cents
    FROM segments seg
    JOIN insurance_policy pol ON pol.locator = policy_locator
    JOIN quarters ON start_timestamp < closes AND opens < end_timestamp AND start_timestamp < end_timestamp
),
balances AS (
    SELECT reserve_id, first(amount ORDER BY created_timestamp DESC, id DESC) AS balance
    FROM reserve_version
    WHERE amount IS NOT NULL AND created_timestamp < 1688194800000
    GROUP BY ALL
),
last_saved AS (
    SELECT claim_locator, incident_timestamp FROM claim_version
    QUALIFY id = max(id) OVER (PARTITION BY claim_locator)
),
losses AS (
    SELECT incident_timestamp, ifnull(loss.balance, 0) + ifnull(expense.balance, 0) AS owed,
           (SELECT first(locator ORDER BY issued_timestamp DESC, locator DESC) FROM segments
            WHERE peril_locator = sub.peril_locator
              AND start_timestamp <= incident_timestamp AND incident_timestamp < end_timestamp) AS covered_by,
           (SELECT sum(amount) FROM claim_payable
            WHERE sub_claim_locator = sub.locator AND created_timestamp < 1688194800000) AS settled
    FROM (SELECT locator AS claim_locator, unnest(sub_claims) AS sub FROM claim WHERE NOT discarded)
    JOIN last_saved USING (claim_locator)
    LEFT JOIN balances loss ON loss.reserve_id = sub.loss_reserve_id
    LEFT JOIN balances expense ON expense.reserve_id = sub.expense_reserve_id
)
SELECT locator AS peril_characteristics_locator, quarter, policy_locator, product_name, currency, exposure_years,
       ((ifnull(cents[2], 0) - ifnull(cents[1], 0))::BIGINT * 0.01)::DECIMAL(28,4) AS earned_premium,
       count(covered_by) AS sub_claims,
       ifnull(sum(settled), 0)::DECIMAL(28,4) AS paid, ifnull(sum(owed), 0)::DECIMAL(28,4) AS outstanding
FROM cover LEFT JOIN losses ON covered_by = locator AND opens <= incident_timestamp AND incident_timestamp < closes
GROUP BY ALL
