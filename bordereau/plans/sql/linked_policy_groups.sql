-- Groups of policies connected by a policyholder or a driving licence.
WITH RECURSIVE tokens AS (
    SELECT locator AS policy, 'holder ' || policyholder_locator AS token
    FROM insurance_policy
    WHERE policyholder_locator IS NOT NULL
    UNION
    SELECT pol.locator,
           'licence ' || translate(
               trim(field.field_value, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
    FROM characteristics_fields field
    JOIN policy_exposure_characteristics seg ON seg.entity = 'policy' AND seg.locator = field.characteristics_locator
    JOIN insurance_policy pol ON pol.locator = seg.owner_locator
    WHERE field.entity = 'policy' AND field.field_name = 'driver_license' AND NOT field.is_group
      AND trim(field.field_value, ' ') <> ''
),
spokes AS (
    SELECT policy, min(policy) OVER (PARTITION BY token) AS hub FROM tokens
),
links(source, target) AS (
    SELECT policy, hub FROM spokes UNION SELECT hub, policy FROM spokes
),
reached(policy, origin) AS (
    SELECT locator, locator FROM insurance_policy
    UNION
    SELECT target, origin FROM reached JOIN links ON source = policy WHERE origin < target
),
labelled AS (
    SELECT policy AS policy_locator, min(origin) AS group_locator FROM reached GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY group_locator) AS group_size FROM labelled
