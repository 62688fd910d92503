-- The sample policy's modifications by type.
SELECT type AS modification_type, if(type IS NULL, 0, count(*)) AS count
FROM policy_modification
WHERE policy_locator = 'POL-007d24d1a9'
GROUP BY type
