-- The months in which a claim's share of the layer of 40,000 above 10,000 moved.
WITH subs AS (
    SELECT * EXCLUDE (sub_claims), unnest(sub_claims) AS sub FROM claim WHERE NOT discarded
),
monthly AS (
    SELECT pol.product_name, currency, strftime(epoch_ms(payable.created_timestamp - 25200000), '%Y-%m') AS month,
           subs.policy_locator, subs.locator AS claim_locator, ifnull(sum(amount), 0)::DECIMAL(28,4) AS paid
    FROM subs
    JOIN insurance_policy pol ON pol.locator = subs.policy_locator
    JOIN claim_payable payable ON payable.sub_claim_locator = sub.locator
    WHERE payable.created_timestamp IS NOT NULL
    GROUP BY ALL
),
running AS (
    SELECT *, (sum(paid) OVER (PARTITION BY claim_locator ORDER BY month))::DECIMAL(28,4) AS paid_to_date FROM monthly
),
layered AS (
    SELECT *, least(greatest(paid_to_date - 10000, 0), 40000)::DECIMAL(28,4) AS ceded_to_date FROM running
)
SELECT * EXCLUDE (ceded_to_date),
       (ceded_to_date - lag(ceded_to_date, 1, 0) OVER claim_months)::DECIMAL(28,4) AS ceded, ceded_to_date
FROM layered
WINDOW claim_months AS (PARTITION BY claim_locator ORDER BY month)
QUALIFY ceded != 0
