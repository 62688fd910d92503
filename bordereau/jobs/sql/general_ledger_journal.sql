-- The trial balance of ledger lines and claim payments, per month, currency and account.
WITH entries AS (
    SELECT policy_locator, posted_timestamp AS booked, amount,
           if(type = 'commission', 'commission_payable', 'receivable') AS first_account, type AS second_account
    FROM financial_transaction
    UNION ALL
    SELECT (SELECT first(policy_locator ORDER BY subs.locator)
            FROM (SELECT locator, policy_locator, unnest(sub_claims) AS sub FROM claim) subs
            WHERE sub.locator = sub_claim_locator),
           created_timestamp, amount, 'claims', 'cash'
    FROM claim_payable
),
lines AS (
    SELECT strftime(epoch_ms(booked - 25200000), '%Y-%m') AS month, currency,
           unnest([first_account, second_account]) AS account, unnest([amount, -amount]) AS signed
    FROM entries JOIN insurance_policy ON locator = policy_locator
    WHERE amount IS NOT NULL AND booked IS NOT NULL AND currency IS NOT NULL AND second_account IS NOT NULL
)
SELECT month, currency, account,
       sum(if(signed > 0, signed, 0))::DECIMAL(28,4) AS debit,
       sum(if(signed < 0, -signed, 0))::DECIMAL(28,4) AS credit,
       (sum(sum(signed)) OVER (PARTITION BY currency, account ORDER BY month))::DECIMAL(28,4) AS balance
FROM lines
GROUP BY month, currency, account
