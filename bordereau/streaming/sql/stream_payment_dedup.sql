-- Each payment once, after the whole feed has arrived.
SELECT invoice_locator, posted_timestamp, min(reverse_timestamp) AS reverse_timestamp, count(*) AS deliveries
FROM invoice_payment
WHERE invoice_locator IS NOT NULL AND posted_timestamp IS NOT NULL
GROUP BY ALL
