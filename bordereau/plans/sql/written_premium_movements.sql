-- Every booking and release of written premium, with each policy's total so far.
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
    SELECT policy_locator, instant AS movement_timestamp,
           coalesce(sum(booked), 0)::DECIMAL(28,4) AS booked, coalesce(sum(released), 0)::DECIMAL(28,4) AS released
    FROM movements
    WHERE policy_locator IS NOT NULL
    GROUP BY ALL
)
SELECT *, (booked - released)::DECIMAL(28,4) AS net_change,
       (sum(booked - released) OVER (PARTITION BY policy_locator ORDER BY movement_timestamp))::DECIMAL(28,4)
           AS written_to_date
FROM summed
