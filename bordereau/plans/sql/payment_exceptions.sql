-- Invoices whose status and standing payments disagree.
WITH standing AS (
    SELECT invoice_locator, posted_timestamp FROM invoice_payment WHERE invoice_locator IS NOT NULL
    EXCEPT
    SELECT invoice_locator, posted_timestamp FROM invoice_payment WHERE reverse_timestamp IS NOT NULL
),
counted AS (
    SELECT locator AS invoice_locator, policy_locator, status,
           (SELECT count(*) FROM standing WHERE standing.invoice_locator = locator) AS payments, settlement_type
    FROM invoice
)
SELECT * EXCLUDE (settlement_type), 'paid without a payment' AS finding
FROM counted WHERE status = 'paid' AND settlement_type = 'payment' AND payments = 0
UNION ALL
SELECT * EXCLUDE (settlement_type), 'payment on an invoice not marked paid'
FROM counted WHERE status IS DISTINCT FROM 'paid' AND payments > 0
UNION ALL
SELECT * EXCLUDE (settlement_type), 'paid more than once' FROM counted WHERE payments > 1
UNION ALL
SELECT invoice_locator, NULL, NULL, count(*), 'payment on an unknown invoice'
FROM standing WHERE invoice_locator NOT IN (SELECT locator FROM invoice) GROUP BY invoice_locator
