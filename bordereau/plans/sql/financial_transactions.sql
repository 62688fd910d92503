-- The ledger lines posted from 2022-11-22 to 2022-12-22.
SELECT id, amount, currency, posted_timestamp, type, policy_locator, product_name, peril_characteristics_locator,
       peril_name, tax_name, fee_name, commission_recipient
FROM financial_transaction JOIN insurance_policy ON locator = policy_locator
WHERE posted_timestamp BETWEEN 1669100400000 AND 1671692400000 - 1
