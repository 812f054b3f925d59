WITH members AS (
    SELECT trim(recruiter_id, ' ') AS id,
           nullif(trim(recruiter_name, ' '), '') AS name,
           nullif(trim(level, ' '), '') AS seniority,
           nullif(trim(team_specialty_focus, ' '), '') AS focus,
           g.region_key,
           hire_date,
           capacity_target_open_reqs AS target,
           false AS is_unknown,
           'dim_recruiter' AS source_notes
    FROM dim_recruiter
    LEFT JOIN build_dim_region g ON NOT g.is_unknown AND g.region_name_upper = upper(trim(region, ' '))
    WHERE id <> ''
    UNION ALL
    SELECT 'Unknown', 'Unknown', NULL, NULL, max(region_key), NULL, NULL, true,
           'System row for NULL/unmapped recruiters'
    FROM build_dim_region
)
SELECT (row_number() OVER (
           ORDER BY is_unknown, id, name NULLS FIRST, seniority NULLS FIRST, focus NULLS FIRST,
                    region_key NULLS FIRST, hire_date NULLS FIRST, target NULLS FIRST
       ))::INT AS recruiter_key,
       id AS recruiter_id,
       id AS recruiter_id_trim,
       name AS recruiter_name,
       region_key AS recruiter_region_key,
       seniority AS recruiter_level,
       focus AS team_specialty_focus,
       hire_date,
       target AS capacity_target_open_reqs,
       is_unknown,
       source_notes
FROM members
