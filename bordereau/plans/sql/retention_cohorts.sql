-- The share of each month's new policies that is still in force at each later close.
WITH months AS (
    SELECT strftime(first_day, '%Y-%m') AS month,
           epoch_ms(first_day) + 25200000 AS opens,
           epoch_ms(first_day + INTERVAL 1 MONTH) + 25200000 AS closes
    FROM generate_series(TIMESTAMP '2021-01-01', TIMESTAMP '2023-06-01', INTERVAL 1 MONTH) AS days(first_day)
),
followed AS (
    SELECT product_name, born.month AS start_month,
           date_diff('month', epoch_ms(born.opens), epoch_ms(seen.opens))::INTEGER AS age,
           count(*) AS cohort_size,
           count(*) FILTER (policy_end_timestamp > seen.closes AND ifnull(cancellation_timestamp > seen.closes, true))
               AS retained
    FROM insurance_policy
    JOIN months born ON policy_start_timestamp >= born.opens AND policy_start_timestamp < born.closes
    JOIN months seen ON seen.opens >= born.opens
    WHERE issued_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT *, retained / cohort_size AS retention FROM followed
