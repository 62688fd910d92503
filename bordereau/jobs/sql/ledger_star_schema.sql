WITH last_fields AS (
    SELECT characteristics_locator, field_name, nullif(lower(trim(field_value, ' ')), '') AS value
    FROM characteristics_fields
    WHERE entity = 'policy' AND NOT is_group
    QUALIFY row_number() OVER (PARTITION BY characteristics_locator, field_name ORDER BY id DESC) = 1
), segments AS (
    SELECT s.locator, s.owner_locator AS policy_locator, s.start_timestamp, s.end_timestamp,
           max(f.value) FILTER (f.field_name = 'channel') AS channel,
           max(f.value) FILTER (f.field_name = 'territory') AS territory,
           max(f.value) FILTER (f.field_name = 'credit_tier') AS credit_tier
    FROM policy_exposure_characteristics s
    LEFT JOIN last_fields f ON f.characteristics_locator = s.locator
    WHERE s.entity = 'policy' AND s.replaced_timestamp IS NULL AND s.locator IN (
        SELECT policy_characteristics_locator FROM peril_characteristics WHERE issued_timestamp IS NOT NULL
    )
    GROUP BY ALL
), bounds AS (
    SELECT policy_locator, instant AS valid_from,
           lead(instant) OVER (PARTITION BY policy_locator ORDER BY instant) AS valid_to
    FROM (SELECT DISTINCT policy_locator, unnest([start_timestamp, end_timestamp]) AS instant FROM segments)
), pieces AS (
    SELECT b.*, s.channel, s.territory, s.credit_tier
    FROM bounds b
    JOIN segments s
      ON s.policy_locator = b.policy_locator AND s.start_timestamp <= b.valid_from AND b.valid_from < s.end_timestamp
    QUALIFY row_number() OVER (
        PARTITION BY b.policy_locator, b.valid_from ORDER BY s.start_timestamp DESC, s.locator DESC
    ) = 1
), openings AS (
    SELECT *, lag(valid_to) OVER alike IS DISTINCT FROM valid_from AS opens
    FROM pieces
    WINDOW alike AS (PARTITION BY policy_locator, channel, territory, credit_tier ORDER BY valid_from)
), numbered AS (
    SELECT *, count_if(opens) OVER (PARTITION BY policy_locator ORDER BY valid_from) AS number FROM openings
), versions AS (
    SELECT n.policy_locator, min(n.valid_from) AS valid_from, max(n.valid_to) AS valid_to, p.product_name, p.currency,
           n.channel, n.territory, n.credit_tier
    FROM numbered n
    JOIN insurance_policy p ON p.locator = n.policy_locator
    GROUP BY n.policy_locator, n.number, p.product_name, p.currency, n.channel, n.territory, n.credit_tier
), facts AS (
    SELECT v.*, t.id, t.amount
    FROM versions v
    FULL JOIN financial_transaction t
      ON t.policy_locator = v.policy_locator
     AND coalesce(t.start_timestamp, t.posted_timestamp) >= v.valid_from
     AND coalesce(t.start_timestamp, t.posted_timestamp) < v.valid_to
    UNION ALL BY NAME
    SELECT NULL AS id
)
SELECT * EXCLUDE (id, amount), count(id) AS transactions, coalesce(sum(amount), 0)::DECIMAL(28, 4) AS amount
FROM facts
GROUP BY ALL
