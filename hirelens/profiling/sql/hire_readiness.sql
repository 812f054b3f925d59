SELECT table_name,
       max(base_rows) AS total_rows,
       max(percentage) FILTER (metric = 'null_start_date') AS percentage_null_start_date,
       max(percentage) FILTER (metric = 'null_early_attrition_90d_flag') AS percentage_null_early_attrition_flag
FROM kpi_readiness_rates
WHERE table_name = 'fact_hire_hris'
GROUP BY table_name
