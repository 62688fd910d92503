-- The invoices raised by 2022-01-01 that carry premium for later cover.
SELECT locator, policy_locator
FROM invoice
WHERE created_timestamp <= 1641020400000 AND policy_locator IN (SELECT locator FROM insurance_policy)
  AND locator IN (
      SELECT invoice_locator FROM financial_transaction WHERE type = 'premium' AND end_timestamp > 1641020400000)
ORDER BY id
