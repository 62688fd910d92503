-- Commission per peril and recipient on the invoices paid from 2022-11-22 to 2022-12-22.
WITH lines AS (
    SELECT seg.peril_locator, type, amount, commission_recipient
    FROM financial_transaction
    JOIN peril_characteristics seg ON seg.locator = peril_characteristics_locator
    WHERE invoice_locator IN (
        SELECT locator FROM invoice
        WHERE status = 'paid' AND updated_timestamp BETWEEN 1669100400000 AND 1671692400000 - 1)
),
premiums AS (
    SELECT peril_locator, sum(amount)::DECIMAL(28,4) AS peril_premium FROM lines WHERE type = 'premium' GROUP BY ALL
)
SELECT pol.locator AS policy_locator, product_name, item.locator AS exposure_locator, item.name AS exposure_name,
       peril_locator, cover.name AS peril_name, commission_recipient, peril_premium,
       sum(-amount)::DECIMAL(28,4) AS commission_amount
FROM lines
JOIN premiums USING (peril_locator)
JOIN exposure_peril cover ON cover.entity = 'peril' AND cover.locator = peril_locator
JOIN exposure_peril item ON item.entity = 'exposure' AND item.locator = cover.owner_locator
JOIN insurance_policy pol ON pol.locator = item.owner_locator
WHERE type = 'commission'
GROUP BY ALL
