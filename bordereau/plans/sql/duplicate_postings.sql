-- Ledger lines that repeat one with a lower id.
SELECT id, min(id) OVER alike AS original_id, policy_locator, type, amount, count(*) OVER alike AS copies
FROM financial_transaction
WINDOW alike AS (
    PARTITION BY policy_locator, invoice_locator, peril_characteristics_locator, policy_modification_locator, type,
        amount, posted_timestamp, start_timestamp, end_timestamp, peril_name, tax_name, fee_name, commission_recipient)
QUALIFY id > original_id
