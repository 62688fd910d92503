-- Every invoice with its lines summed by type.
SELECT locator AS invoice_locator, invoice.policy_locator, status, due_timestamp, count(line.id) AS lines,
       coalesce(sum(amount) FILTER (type = 'premium'), 0)::DECIMAL(28,4) AS premium_amount,
       coalesce(sum(amount) FILTER (type = 'tax'), 0)::DECIMAL(28,4) AS tax_amount,
       coalesce(sum(amount) FILTER (type = 'fee'), 0)::DECIMAL(28,4) AS fee_amount,
       coalesce(sum(amount) FILTER (type = 'commission'), 0)::DECIMAL(28,4) AS commission_amount,
       coalesce(sum(amount) FILTER (type IS NULL OR type NOT IN ('premium', 'tax', 'fee', 'commission')), 0)
           ::DECIMAL(28,4) AS other_amount,
       coalesce(sum(amount) FILTER (type IS DISTINCT FROM 'commission'), 0)::DECIMAL(28,4) AS amount_due
FROM invoice LEFT JOIN financial_transaction line ON line.invoice_locator = locator
GROUP BY ALL
