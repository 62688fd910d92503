-- Reserves that are negative, left on a finished claim or idle for over 180 days at the reporting date.
WITH named AS (
    SELECT DISTINCT locator AS claim_locator, policy_locator, unnest(['loss', 'expense']) AS reserve_type,
           unnest([sub.loss_reserve_id, sub.expense_reserve_id]) AS reserve_id
    FROM (SELECT *, unnest(sub_claims) AS sub FROM claim)
    WHERE NOT discarded AND created_timestamp <= 1669100400000
),
balances AS (
    SELECT reserve_id, first(amount ORDER BY created_timestamp DESC, id DESC) AS balance,
           max(created_timestamp) AS set_at
    FROM reserve_version
    WHERE amount IS NOT NULL AND created_timestamp <= 1669100400000
    GROUP BY ALL
),
statuses AS (
    SELECT claim_locator, first(claim_status ORDER BY id DESC) AS claim_status
    FROM claim_version
    WHERE created_timestamp <= 1669100400000
    GROUP BY ALL
)
SELECT *, CASE WHEN balance < 0 THEN 'negative'
               WHEN claim_status IN ('closed', 'denied') THEN 'left on a finished claim'
               WHEN (1669100400000 - set_at) / 86400000 > 180 THEN 'idle' END AS finding
FROM named JOIN balances USING (reserve_id) LEFT JOIN statuses USING (claim_locator)
WHERE balance != 0 AND finding IS NOT NULL
