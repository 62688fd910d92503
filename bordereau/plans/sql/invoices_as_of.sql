-- The invoices raised by 2022-01-01.
SELECT locator, policy_locator
FROM invoice
WHERE created_timestamp <= 1641020400000 AND policy_locator IN (SELECT locator FROM insurance_policy)
ORDER BY id
