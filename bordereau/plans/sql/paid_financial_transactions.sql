-- The lines of paid invoices, once per unreversed payment from 2022-11-22 to 2022-12-22.
WITH receipts AS (
    SELECT invoice_locator, created_timestamp AS invoice_created_timestamp, due_timestamp AS invoice_due_timestamp,
           posted_timestamp AS payment_posted_timestamp
    FROM invoice_payment JOIN invoice ON locator = invoice_locator
    WHERE status = 'paid' AND reverse_timestamp IS NULL AND posted_timestamp BETWEEN 1669100400000 AND 1671692400000 - 1
),
items AS (
    SELECT seg.locator AS peril_characteristics_locator, item_seg.owner_locator AS exposure_id
    FROM peril_characteristics seg
    JOIN policy_exposure_characteristics item_seg
        ON item_seg.entity = 'exposure' AND item_seg.locator = seg.exposure_characteristics_locator
)
SELECT id, amount, currency, posted_timestamp, line.type, invoice_locator, line.policy_locator, product_name,
       peril_characteristics_locator, peril_name, tax_name, fee_name, commission_recipient, invoice_created_timestamp,
       invoice_due_timestamp, payment_posted_timestamp, exposure_id, change.name AS modification_name
FROM financial_transaction line
JOIN receipts USING (invoice_locator)
JOIN insurance_policy pol ON pol.locator = line.policy_locator
JOIN policy_modification change ON change.locator = line.policy_modification_locator
LEFT JOIN items USING (peril_characteristics_locator)
