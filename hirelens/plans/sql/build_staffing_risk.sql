SELECT month_start_date,
       region,
       specialty,
       region_key,
       specialty_key,
       count(*) AS open_reqs,
       count(*) FILTER (age > 60) AS at_risk_reqs,
       at_risk_reqs / open_reqs AS at_risk_rate,
       avg(age) AS avg_age_days,
       max(age)::INT AS max_age_days,
       count(*) FILTER (is_rural) AS rural_open_reqs,
       count(*) FILTER (NOT is_rural) AS non_rural_open_reqs,
       count(*) FILTER (is_hard_to_fill) AS hard_to_fill_open_reqs
FROM open_requisitions
LEFT JOIN build_dim_region g ON g.region_name_upper = upper(region) AND g.is_unknown = (region = 'Unknown')
LEFT JOIN build_dim_specialty s
    ON s.specialty_name_upper = upper(specialty) AND s.is_unknown = (specialty = 'Unknown')
GROUP BY 1, 2, 3, 4, 5
