-- Daily ledger totals once every posting has arrived.
SELECT epoch_ms(posted_timestamp - 25200000)::DATE AS day, product_name, currency, type, count(*) AS transactions,
       coalesce(sum(amount), 0)::DECIMAL(28,4) AS amount
FROM financial_transaction JOIN insurance_policy ON locator = policy_locator
WHERE posted_timestamp IS NOT NULL
GROUP BY ALL
