SELECT date_trunc('month', date)::DATE AS month_start_date,
       coalesce(source_id, 'UNKNOWN') AS source_id,
       coalesce(campaign_id, 'UNKNOWN') AS campaign_id,
       count(*) AS daily_rows,
       sum(applications_completed)::BIGINT AS total_applications,
       sum(spend_usd)::DECIMAL(18, 2) AS total_spend_usd,
       bool_and(year(date) = 2025) AS is_backfilled
FROM (
    SELECT * FROM fact_job_board_daily WHERE year(date) <> 2025
    UNION ALL
    SELECT DISTINCT * FROM fact_job_board_daily WHERE year(date) = 2025
)
GROUP BY 1, 2, 3
