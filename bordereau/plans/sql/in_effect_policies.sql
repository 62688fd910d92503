-- Monthly-paid policies in effect on 2022-11-22.
SELECT * EXCLUDE (grace_periods)
FROM insurance_policy
WHERE 1669100400000 BETWEEN policy_start_timestamp + 1 AND policy_end_timestamp - 1
  AND lower(payment_schedule_name) = 'monthly' AND issued_timestamp IS NOT NULL AND cancellation_timestamp IS NULL
