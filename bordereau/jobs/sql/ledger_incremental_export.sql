-- The contents of the ledger archive per month, once every line is archived.
SELECT ifnull(strftime(epoch_ms(posted_timestamp - 25200000), '%Y-%m'), 'unknown') AS posted_month,
       count(*) AS transactions, min(id) AS min_id, max(id) AS max_id,
       coalesce(sum(amount), 0)::DECIMAL(28,4) AS amount
FROM financial_transaction
GROUP BY ALL
