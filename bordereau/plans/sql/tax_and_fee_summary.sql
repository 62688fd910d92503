-- Taxes and fees posted, billed and collected per quarter.
SELECT year(epoch_ms(posted_timestamp - 25200000)) || '-Q' || quarter(epoch_ms(posted_timestamp - 25200000)) AS quarter,
       currency, type, if(type = 'tax', tax_name, fee_name) AS charge_name,
       coalesce(sum(amount), 0)::DECIMAL(28,4) AS posted_amount,
       coalesce(sum(amount) FILTER (bill.locator IS NOT NULL), 0)::DECIMAL(28,4) AS billed_amount,
       coalesce(sum(amount) FILTER (bill.status = 'paid'), 0)::DECIMAL(28,4) AS collected_amount
FROM financial_transaction line
JOIN insurance_policy pol ON pol.locator = line.policy_locator
LEFT JOIN invoice bill ON bill.locator = line.invoice_locator
WHERE type IN ('tax', 'fee') AND posted_timestamp IS NOT NULL
GROUP BY ALL
