-- The number of policyholders.
SELECT count(*) AS policyholder_count FROM customer
