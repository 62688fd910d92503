-- Perils whose ledger premium differs from their written premium.
WITH entries AS (
    SELECT peril_locator, premium AS written, 0 AS posted
    FROM peril_characteristics seg
    WHERE seg.issued_timestamp IS NOT NULL AND seg.replaced_timestamp IS NULL
    UNION ALL
    SELECT peril_locator, 0, amount
    FROM financial_transaction LEFT JOIN peril_characteristics ON locator = peril_characteristics_locator
    WHERE type = 'premium'
),
summed AS (
    SELECT peril_locator, coalesce(sum(written), 0)::DECIMAL(28,4) AS written_premium,
           coalesce(sum(posted), 0)::DECIMAL(28,4) AS ledger_premium
    FROM entries
    GROUP BY ALL
)
SELECT *, (ledger_premium - written_premium)::DECIMAL(28,4) AS difference FROM summed WHERE difference <> 0
