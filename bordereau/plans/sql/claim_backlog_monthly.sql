-- Undiscarded claims by status at each month's close, with their mean age.
WITH months AS (
    SELECT strftime(first_day, '%Y-%m') AS month,
           epoch_ms(first_day) + 25200000 AS opens,
           epoch_ms(first_day + INTERVAL 1 MONTH) + 25200000 AS closes
    FROM generate_series(TIMESTAMP '2021-01-01', TIMESTAMP '2023-06-01', INTERVAL 1 MONTH) AS days(first_day)
),
standing AS (
    SELECT month, product_name, claim_status, (closes - claim.created_timestamp) / 86400000 AS age_days
    FROM claim
    JOIN months ON claim.created_timestamp <= closes
    LEFT JOIN claim_version saved ON claim_locator = locator AND saved.created_timestamp <= closes
    WHERE NOT discarded
    QUALIFY row_number() OVER (PARTITION BY locator, month ORDER BY saved.created_timestamp DESC, id DESC) = 1
)
SELECT month, product_name, claim_status, count(*) AS claims, avg(age_days) AS mean_age_days
FROM standing
GROUP BY ALL
