SELECT * EXCLUDE (recruiter_id_trim)
FROM build_dim_recruiter
ORDER BY is_unknown, recruiter_name NULLS FIRST, recruiter_id, recruiter_key
LIMIT 50
