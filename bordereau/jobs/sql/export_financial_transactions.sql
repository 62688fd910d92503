-- The records of the ledger export.
SELECT id, amount, currency, posted_timestamp, type, policy_locator, product_name, peril_characteristics_locator,
       peril_name, tax_name, fee_name, commission_recipient
FROM financial_transaction JOIN insurance_policy ON locator = policy_locator
WHERE posted_timestamp BETWEEN 1659326400000 AND 1864596800000 - 1
