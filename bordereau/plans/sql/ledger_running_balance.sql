-- Every posted ledger line with its number and balance in its policy's account.
SELECT id, policy_locator, posted_timestamp, amount, row_number() OVER account AS line_number,
       (sum(ifnull(amount, 0)) OVER account)::DECIMAL(28,4) AS balance
FROM financial_transaction
WHERE policy_locator IS NOT NULL AND posted_timestamp IS NOT NULL
WINDOW account AS (PARTITION BY policy_locator ORDER BY posted_timestamp, id)
