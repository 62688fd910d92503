-- The invoices that were open on 2022-11-22, by days overdue.
WITH outstanding AS (
    SELECT product_name, currency, due_timestamp, (1669100400000 - due_timestamp) // 86400000 AS days_late,
           (SELECT sum(amount) FROM financial_transaction
            WHERE invoice_locator = bill.locator AND posted_timestamp <= 1669100400000
              AND (type IS NULL OR type <> 'commission')) AS owed
    FROM invoice bill
    JOIN insurance_policy pol ON pol.locator = bill.policy_locator
    WHERE created_timestamp <= 1669100400000
      AND (status = 'void' AND updated_timestamp <= 1669100400000) IS NOT TRUE
      AND NOT EXISTS (
          SELECT 1 FROM invoice_payment
          WHERE invoice_locator = bill.locator AND posted_timestamp <= 1669100400000
            AND ifnull(reverse_timestamp > 1669100400000, true))
)
SELECT product_name, currency,
       CASE WHEN due_timestamp IS NULL THEN 'no due date' WHEN due_timestamp >= 1669100400000 THEN 'not due'
            WHEN days_late < 30 THEN '0-29' WHEN days_late < 60 THEN '30-59' WHEN days_late < 90 THEN '60-89'
            ELSE '90+' END AS bucket,
       count(*) AS invoices, coalesce(sum(owed), 0)::DECIMAL(28,4) AS amount
FROM outstanding
GROUP BY ALL
