-- Monthly commission per recipient and currency, with the year to date and rank.
WITH monthly AS (
    SELECT commission_recipient, currency, strftime(epoch_ms(updated_timestamp - 25200000), '%Y-%m') AS month,
           count(DISTINCT pol.locator) AS policies, coalesce(sum(-amount), 0)::DECIMAL(28,4) AS commission
    FROM financial_transaction line
    JOIN insurance_policy pol ON pol.locator = line.policy_locator
    JOIN invoice bill ON bill.locator = line.invoice_locator
    WHERE type = 'commission' AND status = 'paid' AND updated_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       (sum(commission) OVER (PARTITION BY commission_recipient, currency, left(month, 4) ORDER BY month))
           ::DECIMAL(28,4) AS year_to_date,
       (rank() OVER (PARTITION BY currency, month ORDER BY commission DESC))::INTEGER AS month_rank
FROM monthly
