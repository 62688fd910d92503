-- Every claim at the reporting date, with what is paid, outstanding and incurred.
WITH balances AS (
    SELECT reserve_id, first(amount ORDER BY created_timestamp DESC, id DESC) AS balance
    FROM reserve_version
    WHERE amount IS NOT NULL AND created_timestamp <= 1669100400000
    GROUP BY ALL
),
subs AS (
    SELECT locator, unnest(sub_claims) AS sub FROM claim
),
amounts AS (
    SELECT subs.locator, 'paid ' || reserve_type AS kind, amount
    FROM subs JOIN claim_payable ON sub_claim_locator = sub.locator AND created_timestamp <= 1669100400000
    UNION ALL SELECT locator, 'owed loss', balance FROM subs JOIN balances ON reserve_id = sub.loss_reserve_id
    UNION ALL SELECT locator, 'owed expense', balance FROM subs JOIN balances ON reserve_id = sub.expense_reserve_id
),
last_saved AS (
    SELECT * FROM claim_version
    WHERE created_timestamp <= 1669100400000
    QUALIFY id = max(id) OVER (PARTITION BY claim_locator)
),
claims AS (
    SELECT claim.locator AS claim_locator, policyholder_locator, policy_locator, pol.product_name, currency,
           claim_status, incident_timestamp,
           ifnull(sum(amount) FILTER (kind = 'paid loss'), 0)::DECIMAL(28,4) AS loss_paid,
           ifnull(sum(amount) FILTER (kind = 'paid expense'), 0)::DECIMAL(28,4) AS expense_paid,
           ifnull(sum(amount) FILTER (kind = 'owed loss'), 0)::DECIMAL(28,4) AS loss_outstanding,
           ifnull(sum(amount) FILTER (kind = 'owed expense'), 0)::DECIMAL(28,4) AS expense_outstanding
    FROM claim
    JOIN insurance_policy pol ON pol.locator = claim.policy_locator
    LEFT JOIN last_saved ON last_saved.claim_locator = claim.locator
    LEFT JOIN amounts ON amounts.locator = claim.locator
    WHERE NOT discarded AND claim.created_timestamp <= 1669100400000
    GROUP BY ALL
)
SELECT *, (loss_paid + expense_paid + loss_outstanding + expense_outstanding)::DECIMAL(28,4) AS incurred FROM claims
