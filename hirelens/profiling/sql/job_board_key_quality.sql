SELECT 'fact_job_board_daily' AS table_name,
       count(*) AS total_rows,
       count(*) FILTER (date IS NULL OR source_id IS NULL OR campaign_id IS NULL) AS null_in_composite_key,
       count(*) - count(DISTINCT row(date, coalesce(source_id, ''), coalesce(campaign_id, '')))
           AS duplicate_composite_key
FROM fact_job_board_daily
