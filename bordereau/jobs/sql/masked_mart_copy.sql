WITH cells AS (
    SELECT 'insurance_policy' AS table_name, locator AS row_key, policyholder_locator AS identity, NULL AS kept
    FROM insurance_policy
    UNION ALL
    SELECT 'claim_payable', locator, recipient, NULL FROM claim_payable
    UNION ALL
    SELECT 'characteristics_fields', entity || ':' || id,
           CASE WHEN field_name IN ('driver_firstname', 'driver_lastname', 'driver_license', 'vin')
                THEN lower(trim(field_value, ' ')) END,
           CASE WHEN field_name IN ('channel', 'territory', 'credit_tier', 'discount', 'drivers', 'driver_designation',
                                    'insured_value', 'year', 'make', 'construction', 'lienholders', 'lender',
                                    'deductible', 'limit')
                THEN field_value END
    FROM characteristics_fields
), pads AS (
    -- The sample secret, padded as HMAC prescribes.
    SELECT unhex('534e575b465a531b455355445342' || repeat('36', 50)) AS inner_pad,
           unhex('39243d312c3039712f393f2e3928' || repeat('5c', 50)) AS outer_pad
)
SELECT table_name, row_key,
       coalesce(kept, sha256(outer_pad || unhex(sha256(inner_pad || encode(nullif(identity, '')))))) AS masked_value
FROM cells, pads
