WITH as_text AS (
    SELECT 'dim_source' AS table_name, COLUMNS(*)::VARCHAR FROM dim_source
    UNION ALL BY NAME SELECT 'dim_role' AS table_name, COLUMNS(*)::VARCHAR FROM dim_role
    UNION ALL BY NAME SELECT 'dim_facility' AS table_name, COLUMNS(*)::VARCHAR FROM dim_facility
    UNION ALL BY NAME SELECT 'dim_recruiter' AS table_name, COLUMNS(*)::VARCHAR FROM dim_recruiter
    UNION ALL BY NAME SELECT 'dim_campaign' AS table_name, COLUMNS(*)::VARCHAR FROM dim_campaign
    UNION ALL BY NAME SELECT 'fact_candidate' AS table_name, COLUMNS(*)::VARCHAR FROM fact_candidate
    UNION ALL BY NAME SELECT 'fact_requisition' AS table_name, COLUMNS(*)::VARCHAR FROM fact_requisition
    UNION ALL BY NAME SELECT 'fact_application' AS table_name, COLUMNS(*)::VARCHAR FROM fact_application
    UNION ALL BY NAME SELECT 'fact_offer' AS table_name, COLUMNS(*)::VARCHAR FROM fact_offer
    UNION ALL BY NAME SELECT 'fact_hire_hris' AS table_name, COLUMNS(*)::VARCHAR FROM fact_hire_hris
    UNION ALL BY NAME SELECT 'fact_stage_event' AS table_name, COLUMNS(*)::VARCHAR FROM fact_stage_event
    UNION ALL BY NAME
    SELECT 'fact_job_board_daily' AS table_name, COLUMNS(*)::VARCHAR FROM fact_job_board_daily
),
filled_cells AS (UNPIVOT as_text ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE cell)
SELECT table_name,
       column_name,
       row_count AS total_rows,
       row_count - count(cell) AS null_rows,
       count(DISTINCT cell) AS distinct_values,
       if(data_type = 'VARCHAR', count(*) FILTER (trim(cell, ' ') = ''), NULL) AS blank_rows,
       if(data_type = 'VARCHAR', count(*) FILTER (trim(cell, ' ') NOT IN ('', cell)), NULL) AS padded_rows,
       if(data_type = 'VARCHAR', max(length(cell))::INT, NULL) AS max_length
FROM row_counts
JOIN information_schema.columns USING (table_name)
LEFT JOIN filled_cells USING (table_name, column_name)
GROUP BY table_name, column_name, row_count, data_type
