-- Each month's movement of case reserves, per product, currency and reserve type.
WITH named AS (
    SELECT pol.product_name, currency, unnest(['loss', 'expense']) AS reserve_type,
           unnest([sub.loss_reserve_id, sub.expense_reserve_id]) AS reserve_id
    FROM (SELECT *, unnest(sub_claims) AS sub FROM claim) subs
    JOIN insurance_policy pol ON pol.locator = subs.policy_locator
    WHERE NOT discarded
),
versions AS (
    SELECT *, lag(amount) OVER log AS before, lead(set_in, 1, '9999') OVER log AS superseded_in
    FROM (SELECT *, strftime(epoch_ms(created_timestamp - 25200000), '%Y-%m') AS set_in FROM reserve_version)
    WHERE amount IS NOT NULL AND created_timestamp < 1688194800000
    WINDOW log AS (PARTITION BY reserve_id ORDER BY created_timestamp, id)
),
months AS (
    SELECT strftime(DATE '2021-01-01' + to_months(range::INTEGER), '%Y-%m') AS month FROM range(30)
)
SELECT month, product_name, currency, reserve_type,
       sum(if(set_in < month AND month <= superseded_in, amount, 0))::DECIMAL(28,4) AS opening,
       sum(if(set_in = month AND before IS NULL, amount, 0))::DECIMAL(28,4) AS established,
       sum(if(set_in = month AND amount > before, amount - before, 0))::DECIMAL(28,4) AS raised,
       sum(if(set_in = month AND amount < before, before - amount, 0))::DECIMAL(28,4) AS lowered,
       sum(if(set_in <= month AND month < superseded_in, amount, 0))::DECIMAL(28,4) AS closing
FROM named JOIN versions USING (reserve_id), months
GROUP BY ALL
