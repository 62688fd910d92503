-- The sample invoice's premium lines.
SELECT amount, currency, start_timestamp, end_timestamp, due_timestamp, created_timestamp
FROM (SELECT * FROM financial_transaction WHERE invoice_locator = 'INV-ce3ae1f5ea' AND type = 'premium')
JOIN invoice bill ON bill.locator = invoice_locator
JOIN insurance_policy pol ON pol.locator = bill.policy_locator
