-- Booked and released premium per month, once every peril segment has arrived.
WITH movements AS (
    SELECT policy_locator, issued_timestamp AS instant, premium AS booked, 0 AS released
    FROM peril_characteristics
    WHERE issued_timestamp IS NOT NULL
    UNION ALL
    SELECT policy_locator, replaced_timestamp, 0, premium
    FROM peril_characteristics
    WHERE issued_timestamp IS NOT NULL AND replaced_timestamp IS NOT NULL
),
summed AS (
    SELECT strftime(epoch_ms(instant - 25200000), '%Y-%m') AS month, product_name, currency,
           coalesce(sum(booked), 0)::DECIMAL(28,4) AS booked, coalesce(sum(released), 0)::DECIMAL(28,4) AS released
    FROM movements JOIN insurance_policy ON locator = policy_locator
    GROUP BY ALL
)
SELECT *, (booked - released)::DECIMAL(28,4) AS net_written FROM summed
