SELECT count(*) AS region_count, count(*) FILTER (is_unknown) AS unknown_rows FROM build_dim_region
