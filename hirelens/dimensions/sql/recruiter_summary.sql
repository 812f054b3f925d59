SELECT count(*) AS recruiter_count,
       count(*) FILTER (is_unknown) AS unknown_rows,
       count(*) FILTER (NOT is_unknown AND recruiter_region_key IS NULL) AS recruiters_missing_region_key
FROM build_dim_recruiter
