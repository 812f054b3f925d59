SELECT 'fact_requisition' AS table_name,
       min(open_date)::TIMESTAMP AS date_1_min, max(open_date)::TIMESTAMP AS date_1_max,
       min(close_date) AS date_2_min, max(close_date) AS date_2_max,
       min(target_start_date) AS date_3_min, max(target_start_date) AS date_3_max
FROM fact_requisition
UNION ALL
SELECT 'fact_offer', min(offer_date), max(offer_date),
       min(proposed_start_date), max(proposed_start_date), NULL, NULL
FROM fact_offer
UNION ALL
SELECT 'fact_hire_hris', min(start_date), max(start_date),
       min(termination_date), max(termination_date), NULL, NULL
FROM fact_hire_hris
UNION ALL
SELECT 'fact_stage_event', min(event_ts), max(event_ts), NULL, NULL, NULL, NULL FROM fact_stage_event
UNION ALL
SELECT 'fact_job_board_daily', min(date), max(date), NULL, NULL, NULL, NULL FROM fact_job_board_daily
UNION ALL
SELECT 'fact_application', min(apply_date), max(apply_date), NULL, NULL, NULL, NULL FROM fact_application
UNION ALL
SELECT 'fact_candidate', min(lead_create_date), max(lead_create_date), NULL, NULL, NULL, NULL
FROM fact_candidate
UNION ALL
SELECT 'dim_campaign', min(start_date), max(start_date), min(end_date), max(end_date), NULL, NULL
FROM dim_campaign
UNION ALL
SELECT 'dim_recruiter', min(hire_date), max(hire_date), NULL, NULL, NULL, NULL FROM dim_recruiter
