WITH as_text AS (
    SELECT 'dim_source' AS table_name, source_id AS record_key, COLUMNS(* EXCLUDE (source_id))::VARCHAR
    FROM dim_source
    UNION ALL BY NAME
    SELECT 'dim_role' AS table_name, role_id AS record_key, COLUMNS(* EXCLUDE (role_id))::VARCHAR
    FROM dim_role
    UNION ALL BY NAME
    SELECT 'dim_facility' AS table_name, facility_id AS record_key, COLUMNS(* EXCLUDE (facility_id))::VARCHAR
    FROM dim_facility
    UNION ALL BY NAME
    SELECT 'dim_recruiter' AS table_name, recruiter_id AS record_key, COLUMNS(* EXCLUDE (recruiter_id))::VARCHAR
    FROM dim_recruiter
    UNION ALL BY NAME
    SELECT 'dim_campaign' AS table_name, campaign_id AS record_key, COLUMNS(* EXCLUDE (campaign_id))::VARCHAR
    FROM dim_campaign
    UNION ALL BY NAME
    SELECT 'fact_candidate' AS table_name, candidate_id AS record_key, COLUMNS(* EXCLUDE (candidate_id))::VARCHAR
    FROM fact_candidate
    UNION ALL BY NAME
    SELECT 'fact_requisition' AS table_name, req_id AS record_key, COLUMNS(* EXCLUDE (req_id))::VARCHAR
    FROM fact_requisition
    UNION ALL BY NAME
    SELECT 'fact_application' AS table_name, application_id AS record_key, COLUMNS(* EXCLUDE (application_id))::VARCHAR
    FROM fact_application
    UNION ALL BY NAME
    SELECT 'fact_offer' AS table_name, offer_id AS record_key, COLUMNS(* EXCLUDE (offer_id))::VARCHAR
    FROM fact_offer
    UNION ALL BY NAME
    SELECT 'fact_hire_hris' AS table_name, hire_id AS record_key, COLUMNS(* EXCLUDE (hire_id))::VARCHAR
    FROM fact_hire_hris
    UNION ALL BY NAME
    SELECT 'fact_stage_event' AS table_name, stage_event_id AS record_key, COLUMNS(* EXCLUDE (stage_event_id))::VARCHAR
    FROM fact_stage_event
),
repeats AS (
    SELECT table_name, record_key, count(*) AS key_rows
    FROM as_text
    WHERE trim(record_key, ' ') <> ''
    GROUP BY 1, 2
    HAVING count(*) > 1
),
filled_cells AS (UNPIVOT as_text ON COLUMNS(* EXCLUDE (table_name, record_key)) INTO NAME column_name VALUE cell),
key_values AS (
    SELECT table_name, record_key, column_name, count(*) AS filled, count(DISTINCT cell) AS versions
    FROM filled_cells
    GROUP BY 1, 2, 3
)
SELECT table_name,
       column_name,
       count(key_rows) AS repeated_keys,
       count(*) FILTER (versions > 1) AS conflicting_keys,
       coalesce(sum(key_rows) FILTER (versions > 1), 0)::BIGINT AS conflicting_rows,
       count(*) FILTER (versions = 1 AND filled < key_rows) AS fillable_keys
FROM row_counts
JOIN information_schema.columns USING (table_name)
LEFT JOIN repeats USING (table_name)
LEFT JOIN key_values USING (table_name, record_key, column_name)
WHERE ordinal_position > 1 AND table_name <> 'fact_job_board_daily'
GROUP BY 1, 2
