SELECT * FROM mart_row_counts
UNION ALL SELECT 'dim_specialty', count(*) FROM build_dim_specialty
UNION ALL SELECT 'dim_region', count(*) FROM build_dim_region
UNION ALL SELECT 'dim_recruiter_conformed', count(*) FROM build_dim_recruiter
