-- Gross written premium of 2022-11-22 to 2022-12-22 per policy.
SELECT pol.locator AS policyLocator, sum(seg.premium)::DECIMAL(28,4) AS gross_written_premium
FROM insurance_policy pol
JOIN peril_characteristics seg ON seg.policy_locator = pol.locator
WHERE seg.replaced_timestamp IS NULL AND seg.issued_timestamp BETWEEN 1669100400000 AND 1671692400000 - 1
GROUP BY ALL
