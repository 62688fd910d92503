WITH renewals AS (
    SELECT m.locator, m.policy_locator, p.policyholder_locator, p.currency, m.issued_timestamp AS as_of
    FROM policy_modification m
    JOIN insurance_policy p ON p.locator = m.policy_locator
    WHERE m.type = 'renew' AND m.issued_timestamp IS NOT NULL
), members AS (
    SELECT r.locator, p.locator AS member, r.as_of
    FROM renewals r
    JOIN insurance_policy p
      ON p.policyholder_locator = r.policyholder_locator AND p.currency IS NOT DISTINCT FROM r.currency
    UNION
    SELECT locator, policy_locator, as_of FROM renewals
), accounts AS (
    SELECT *, as_of - 365 * 86400000::BIGINT AS since FROM members
), sub_claims AS (
    SELECT policy_locator, unnest(sub_claims).locator AS locator FROM claim
), features AS (
    SELECT a.locator, 1 AS policies
    FROM accounts a
    JOIN insurance_policy p ON p.locator = a.member AND p.issued_timestamp < a.as_of
    UNION ALL BY NAME
    SELECT a.locator, t.amount AS premium_posted
    FROM accounts a
    JOIN financial_transaction t ON t.policy_locator = a.member
    WHERE t.type = 'premium' AND t.posted_timestamp >= a.since AND t.posted_timestamp < a.as_of
    UNION ALL BY NAME
    SELECT a.locator, 1 AS claims
    FROM accounts a
    JOIN claim c ON c.policy_locator = a.member AND c.created_timestamp >= a.since AND c.created_timestamp < a.as_of
    UNION ALL BY NAME
    SELECT a.locator, p.amount AS claims_paid
    FROM accounts a
    JOIN sub_claims s ON s.policy_locator = a.member
    JOIN claim_payable p ON p.sub_claim_locator = s.locator
    WHERE p.created_timestamp >= a.since AND p.created_timestamp < a.as_of
    UNION ALL BY NAME
    SELECT a.locator, 1 AS late_invoices
    FROM accounts a
    JOIN invoice i ON i.policy_locator = a.member AND i.due_timestamp >= a.since AND i.due_timestamp < a.as_of
    WHERE NOT EXISTS (
        SELECT 1
        FROM invoice_payment p
        WHERE p.invoice_locator = i.locator AND p.posted_timestamp <= i.due_timestamp
          AND (p.reverse_timestamp IS NULL OR p.reverse_timestamp >= a.as_of)
    )
)
SELECT r.locator AS policy_modification_locator, r.policy_locator, r.policyholder_locator, r.currency, r.as_of,
       count(f.policies) AS policies,
       coalesce(sum(f.premium_posted), 0)::DECIMAL(28, 4) AS premium_posted,
       count(f.claims) AS claims,
       coalesce(sum(f.claims_paid), 0)::DECIMAL(28, 4) AS claims_paid,
       count(f.late_invoices) AS late_invoices
FROM renewals r
LEFT JOIN features f ON f.locator = r.locator
GROUP BY ALL
