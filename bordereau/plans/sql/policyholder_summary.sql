-- Policies, premium, unpaid invoices and claims per policyholder and currency.
WITH per_policy AS (
    SELECT pol.*,
           (SELECT sum(premium) FROM peril_characteristics seg
            WHERE seg.policy_locator = pol.locator
              AND seg.issued_timestamp IS NOT NULL AND seg.replaced_timestamp IS NULL) AS premium,
           (SELECT count(*) FROM invoice WHERE policy_locator = pol.locator AND status = 'unpaid') AS unpaid,
           (SELECT count(*) FROM claim WHERE policy_locator = pol.locator AND NOT discarded) AS claims
    FROM insurance_policy pol
    WHERE policyholder_locator IS NOT NULL
)
SELECT policyholder_locator, currency, count(*) AS policies, min(policy_start_timestamp) AS first_start,
       coalesce(sum(premium), 0)::DECIMAL(28,4) AS written_premium,
       sum(unpaid)::BIGINT AS unpaid_invoices, sum(claims)::BIGINT AS claims
FROM per_policy
GROUP BY ALL
