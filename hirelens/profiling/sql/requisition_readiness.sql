SELECT table_name,
       max(base_rows) AS total_rows,
       max(percentage) FILTER (metric = 'null_open_date') AS percentage_null_open_date,
       max(percentage) FILTER (metric = 'null_close_date') AS percentage_null_close_date,
       max(percentage) FILTER (metric = 'null_recruiter_id') AS percentage_null_recruiter_id,
       max(percentage) FILTER (metric = 'blank_recruiter_id') AS percentage_blank_recruiter_id,
       max(percentage) FILTER (metric = 'null_role_id') AS percentage_null_role_id,
       max(percentage) FILTER (metric = 'null_facility_id') AS percentage_null_facility_id
FROM kpi_readiness_rates
WHERE table_name = 'fact_requisition'
GROUP BY table_name
