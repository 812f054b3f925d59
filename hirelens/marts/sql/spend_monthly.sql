SELECT date_trunc('month', date)::DATE AS month_start_date,
       coalesce(source_id, 'UNKNOWN') AS source_id,
       coalesce(campaign_id, 'UNKNOWN') AS campaign_id,
       count(*) AS daily_rows,
       sum(impressions)::BIGINT AS total_impressions,
       sum(clicks)::BIGINT AS total_clicks,
       sum(apply_starts)::BIGINT AS total_apply_starts,
       sum(applications_completed)::BIGINT AS total_applications,
       sum(spend_usd)::DECIMAL(18, 2) AS total_spend_usd
FROM fact_job_board_daily
WHERE date IS NOT NULL
GROUP BY 1, 2, 3
