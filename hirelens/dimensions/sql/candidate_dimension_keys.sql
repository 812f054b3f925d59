SELECT c.candidate_id,
       coalesce(r.region_key, (SELECT max(region_key) FROM build_dim_region)) AS region_key,
       coalesce(s.specialty_key, (SELECT max(specialty_key) FROM build_dim_specialty)) AS specialty_key
FROM fact_candidate c
LEFT JOIN build_dim_region r ON NOT r.is_unknown AND r.region_name_upper = upper(trim(c.region, ' '))
LEFT JOIN build_dim_specialty s
    ON NOT s.is_unknown AND s.specialty_name_upper = upper(trim(c.primary_specialty, ' '))
