-- The sample policy's invoiced ledger lines.
SELECT type, amount, peril_characteristics_locator, invoice_locator, due_timestamp, settlement_status, settlement_type
FROM (SELECT * FROM financial_transaction WHERE policy_locator = 'POL-007d24d1a9')
JOIN invoice ON locator = invoice_locator
