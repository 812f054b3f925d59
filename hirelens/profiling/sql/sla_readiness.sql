SELECT table_name,
       max(base_rows) AS total_rows,
       max(percentage) FILTER (metric = 'null_sla_days_target') AS percentage_null_sla_days_target,
       max(percentage) FILTER (metric = 'null_sla_met_flag') AS percentage_null_sla_met_flag,
       max(percentage) FILTER (metric = 'null_days_in_previous_stage') AS percentage_null_days_in_previous_stage
FROM kpi_readiness_rates
WHERE table_name = 'fact_stage_event'
GROUP BY table_name
