-- The number of policies.
SELECT count(*) AS policy_count FROM insurance_policy
