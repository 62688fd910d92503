-- Unrounded premium earned per policy and peril by 2022-11-22.
WITH counted AS (
    SELECT *, (1669100400000 - start_timestamp) // 86400000 AS days_run,
           (end_timestamp - start_timestamp) // 86400000 AS days_in_term
    FROM peril_characteristics seg
    WHERE seg.issued_timestamp < 1669100400000 AND seg.start_timestamp < 1669100400000
      AND ifnull(seg.replaced_timestamp > 1669100400000, true)
      AND policy_locator IN (SELECT locator FROM insurance_policy)
)
SELECT policy_locator, peril_locator,
       sum(if(end_timestamp > 1669100400000, premium::DOUBLE * days_run / nullif(days_in_term, 0), premium::DOUBLE))
           AS earned_premium
FROM counted
GROUP BY ALL
