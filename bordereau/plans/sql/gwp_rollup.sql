-- Gross written premium by currency, product and month of issue, with subtotals.
WITH written AS (
    SELECT pol.locator, currency, product_name, premium,
           strftime(epoch_ms(seg.issued_timestamp - 25200000), '%Y-%m') AS issue_month
    FROM peril_characteristics seg
    JOIN insurance_policy pol ON pol.locator = seg.policy_locator
    WHERE seg.issued_timestamp IS NOT NULL AND seg.replaced_timestamp IS NULL
)
SELECT (3 - grouping(product_name) - grouping(issue_month))::INTEGER AS depth, currency, product_name, issue_month,
       count(DISTINCT locator) AS policies, count(*) AS segments, sum(premium)::DECIMAL(28,4) AS gross_written_premium
FROM written
GROUP BY currency, ROLLUP (product_name, issue_month)
