SELECT * EXCLUDE (region_name_upper) FROM build_dim_region ORDER BY is_unknown, region_name
