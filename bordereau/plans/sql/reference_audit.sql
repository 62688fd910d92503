-- Null and dangling values of every link column.
WITH targets(column_name, locator) AS (
    SELECT 'policy_locator', locator FROM insurance_policy
    UNION SELECT 'peril_locator', locator FROM exposure_peril WHERE entity = 'peril'
    UNION SELECT entity || '_characteristics_locator', locator FROM policy_exposure_characteristics
          WHERE entity IN ('policy', 'exposure')
    UNION SELECT 'peril_characteristics_locator', locator FROM peril_characteristics
    UNION SELECT 'policy_modification_locator', locator FROM policy_modification
    UNION SELECT 'invoice_locator', locator FROM invoice
    UNION SELECT 'claim_locator', locator FROM claim
    UNION SELECT 'sub_claim_locator', unnest(sub_claims).locator FROM claim
    UNION SELECT 'reversed_locator', locator FROM claim_payable
),
links(table_name, column_name, locators) AS (
    SELECT 'peril_characteristics', 'peril_locator', list(peril_locator) FROM peril_characteristics
    UNION ALL
    SELECT 'peril_characteristics', 'policy_locator', list(policy_locator) FROM peril_characteristics
    UNION ALL
    SELECT 'peril_characteristics', 'policy_characteristics_locator', list(policy_characteristics_locator)
    FROM peril_characteristics
    UNION ALL
    SELECT 'peril_characteristics', 'exposure_characteristics_locator', list(exposure_characteristics_locator)
    FROM peril_characteristics
    UNION ALL
    SELECT 'peril_characteristics', 'policy_modification_locator', list(policy_modification_locator)
    FROM peril_characteristics
    UNION ALL
    SELECT 'financial_transaction', 'policy_locator', list(policy_locator) FROM financial_transaction
    UNION ALL
    SELECT 'financial_transaction', 'invoice_locator', list(invoice_locator) FROM financial_transaction
    UNION ALL
    SELECT 'financial_transaction', 'peril_characteristics_locator', list(peril_characteristics_locator)
    FROM financial_transaction
    UNION ALL
    SELECT 'financial_transaction', 'policy_modification_locator', list(policy_modification_locator)
    FROM financial_transaction
    UNION ALL
    SELECT 'policy_modification', 'policy_locator', list(policy_locator) FROM policy_modification
    UNION ALL
    SELECT 'invoice', 'policy_locator', list(policy_locator) FROM invoice
    UNION ALL
    SELECT 'invoice_payment', 'invoice_locator', list(invoice_locator) FROM invoice_payment
    UNION ALL
    SELECT 'claim', 'policy_locator', list(policy_locator) FROM claim
    UNION ALL
    SELECT 'claim_version', 'claim_locator', list(claim_locator) FROM claim_version
    UNION ALL
    SELECT 'claim_payable', 'sub_claim_locator', list(sub_claim_locator) FROM claim_payable
    UNION ALL
    SELECT 'claim_payable', 'reversed_locator', list(reversed_locator) FROM claim_payable
),
dangling AS (
    SELECT table_name, column_name, count(locator) AS lost_rows, count(DISTINCT locator) AS lost_keys
    FROM (SELECT table_name, column_name, unnest(locators) AS locator FROM links)
    ANTI JOIN targets USING (column_name, locator)
    GROUP BY ALL
)
SELECT table_name, column_name, ifnull(len(locators), 0) AS total_rows,
       ifnull(len(locators) - list_count(locators), 0) AS null_rows,
       ifnull(lost_rows, 0) AS dangling_rows, ifnull(lost_keys, 0) AS dangling_keys
FROM links LEFT JOIN dangling USING (table_name, column_name)
