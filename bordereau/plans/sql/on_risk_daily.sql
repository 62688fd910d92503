-- Policies, segments and premium on risk as each day begins.
SELECT midnight::DATE AS day, pol.product_name, pol.currency,
       count(DISTINCT pol.locator) AS policies, count(*) AS segments,
       coalesce(sum(seg.premium), 0)::DECIMAL(28,4) AS premium
FROM generate_series(TIMESTAMP '2021-01-01', TIMESTAMP '2023-06-30', INTERVAL 1 DAY) AS days(midnight)
JOIN peril_characteristics seg
    ON seg.start_timestamp <= epoch_ms(midnight) + 25200000 AND epoch_ms(midnight) + 25200000 < seg.end_timestamp
JOIN insurance_policy pol ON pol.locator = seg.policy_locator
WHERE seg.issued_timestamp IS NOT NULL AND seg.replaced_timestamp IS NULL
GROUP BY ALL
