-- The ten costliest claims of each product and currency.
WITH subs AS (
    SELECT * EXCLUDE (sub_claims), unnest(sub_claims) AS sub FROM claim
),
costs AS (
    SELECT pol.product_name, currency, subs.locator AS claim_locator, subs.policy_locator,
           sum(amount)::DECIMAL(28,4) AS net_paid
    FROM subs
    JOIN insurance_policy pol ON pol.locator = subs.policy_locator
    JOIN claim_payable ON sub_claim_locator = sub.locator
    WHERE NOT discarded
    GROUP BY ALL
    HAVING net_paid > 0
)
SELECT product_name, currency,
       (row_number() OVER (PARTITION BY product_name, currency ORDER BY net_paid DESC, claim_locator))::INTEGER
           AS position,
       claim_locator, policy_locator, net_paid,
       net_paid::DOUBLE / (sum(net_paid) OVER (PARTITION BY product_name, currency))::DOUBLE AS share
FROM costs
QUALIFY position <= 10
