SELECT loaded_ts::DATE AS load_date,
       count(*) AS total_rows,
       count(*) FILTER (coalesce(trim(stage_event_id, ' '), '') = '') AS missing_key_rows,
       count(e.application_id) - count(a.application_id) AS orphan_rows,
       count(*) FILTER (sla_met_flag <> (days_in_previous_stage <= sla_days_target)) AS inconsistent_sla_rows,
       count(*) FILTER (loaded_ts::DATE - event_ts::DATE > 1) AS late_rows,
       max(loaded_ts::DATE - event_ts::DATE)::INT AS max_delay_days
FROM fact_stage_event e
LEFT JOIN (SELECT DISTINCT application_id FROM fact_application) a ON a.application_id = e.application_id
GROUP BY 1
