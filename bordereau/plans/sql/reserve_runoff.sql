-- How the case reserves of the middle of 2022 have turned out by the cut of the extract.
WITH balances AS (
    SELECT reserve_id,
           first(amount ORDER BY created_timestamp DESC, id DESC) FILTER (created_timestamp <= 1656658800000) AS old,
           first(amount ORDER BY created_timestamp DESC, id DESC) AS new
    FROM reserve_version
    WHERE amount IS NOT NULL AND created_timestamp <= 1688194800000
    GROUP BY ALL
),
subs AS (
    SELECT locator, unnest(sub_claims) AS sub FROM claim
),
amounts AS (
    SELECT subs.locator, 0 AS old, amount AS paid, 0 AS new
    FROM subs JOIN claim_payable ON sub_claim_locator = sub.locator
    WHERE created_timestamp > 1656658800000 AND created_timestamp <= 1688194800000
      AND reserve_type IN ('loss', 'expense')
    UNION ALL SELECT locator, old, 0, new FROM subs JOIN balances ON reserve_id = sub.loss_reserve_id
    UNION ALL SELECT locator, old, 0, new FROM subs JOIN balances ON reserve_id = sub.expense_reserve_id
)
SELECT pol.product_name, currency, count(DISTINCT claim.locator) AS claims,
       ifnull(sum(old), 0)::DECIMAL(28,4) AS reserved,
       ifnull(sum(paid), 0)::DECIMAL(28,4) AS paid_since,
       ifnull(sum(new), 0)::DECIMAL(28,4) AS still_outstanding,
       (paid_since + still_outstanding - reserved)::DECIMAL(28,4) AS development
FROM claim
JOIN insurance_policy pol ON pol.locator = claim.policy_locator
LEFT JOIN amounts ON amounts.locator = claim.locator
WHERE NOT discarded AND created_timestamp <= 1656658800000
GROUP BY pol.product_name, currency
