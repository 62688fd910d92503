-- How late invoices are paid, per product and due month.
WITH timed AS (
    SELECT product_name, strftime(epoch_ms(due_timestamp - 25200000), '%Y-%m') AS due_month,
           (SELECT min(posted_timestamp) FROM invoice_payment
            WHERE invoice_locator = bill.locator AND reverse_timestamp IS NULL) - due_timestamp AS millis_late
    FROM invoice bill
    JOIN insurance_policy pol ON pol.locator = bill.policy_locator
    WHERE due_timestamp IS NOT NULL
),
grouped AS (
    SELECT product_name, due_month, count(*) AS invoices, count(millis_late) AS paid,
           count(*) FILTER (millis_late > 0) AS paid_late,
           list(floor(millis_late / 86400000)::BIGINT ORDER BY millis_late NULLS LAST) AS delays
    FROM timed
    GROUP BY ALL
)
SELECT * EXCLUDE (delays), delays[(paid + 1) // 2] AS median_delay, delays[(9 * paid + 9) // 10] AS p90_delay
FROM grouped
