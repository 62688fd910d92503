-- Each invoice's payment state on 2023-07-01, once both feeds have arrived.
WITH matched AS (
    SELECT locator AS invoice_locator, policy_locator, due_timestamp,
           (SELECT min(posted_timestamp) FROM invoice_payment receipt
            WHERE receipt.invoice_locator = invoice.locator AND reverse_timestamp IS NULL) AS paid_timestamp
    FROM invoice
)
SELECT *, if(paid_timestamp IS NULL,
             if(due_timestamp < 1688194800000, 'overdue', 'open'),
             if(paid_timestamp > due_timestamp, 'paid late', 'paid')) AS state
FROM matched
