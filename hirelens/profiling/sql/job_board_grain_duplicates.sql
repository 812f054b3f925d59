SELECT date,
       source_id,
       campaign_id,
       count(*) AS row_count,
       count(DISTINCT row(impressions, clicks, apply_starts, applications_completed, spend_usd)) AS versions,
       min(spend_usd) AS min_spend_usd,
       max(spend_usd) AS max_spend_usd,
       sum(spend_usd)::DECIMAL(18, 2) AS total_spend_usd
FROM fact_job_board_daily
GROUP BY ALL
HAVING count(*) > 1
