-- One row per role id.
SELECT role_id,
       min(nullif(upper(trim(specialty, ' ')), '')) AS specialty,
       min(is_hard_to_fill) AS is_hard_to_fill
FROM dim_role
GROUP BY role_id
