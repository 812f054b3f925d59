WITH members AS (
    SELECT label,
           false AS is_unknown,
           min(CASE field WHEN 'dim_facility.region' THEN 1 WHEN 'fact_candidate.region' THEN 3 ELSE 2 END)
               AS first_load
    FROM region_mentions
    GROUP BY label
    UNION ALL
    SELECT 'UNKNOWN', true, 1
)
SELECT (row_number() OVER (ORDER BY first_load, is_unknown, label))::INT AS region_key,
       label AS region_name_upper,
       is_unknown,
       first_load
FROM members
