-- The records of the financial impact export.
SELECT line.policy_locator, product_name, currency, policy_modification_locator,
       change.name AS modification_name, change.type AS modification_type,
       coalesce(sum(amount) FILTER (line.type = 'premium'), 0)::DECIMAL(28,4) AS premium_amount,
       coalesce(sum(amount) FILTER (line.type = 'tax'), 0)::DECIMAL(28,4) AS tax_amount,
       coalesce(sum(amount) FILTER (line.type = 'fee'), 0)::DECIMAL(28,4) AS fee_amount,
       coalesce(sum(amount) FILTER (line.type = 'commission'), 0)::DECIMAL(28,4) AS commission_amount,
       coalesce(sum(amount) FILTER (line.type IS NULL OR line.type NOT IN ('premium', 'tax', 'fee', 'commission')), 0)
           ::DECIMAL(28,4) AS other_amount,
       coalesce(sum(amount), 0)::DECIMAL(28,4) AS total_amount
FROM financial_transaction line
JOIN insurance_policy pol ON pol.locator = line.policy_locator
LEFT JOIN policy_modification change ON change.locator = line.policy_modification_locator
WHERE product_name = 'personal-auto' AND posted_timestamp BETWEEN 1659326400000 AND 1864596800000 - 1
GROUP BY ALL
