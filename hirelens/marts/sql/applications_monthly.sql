SELECT date_trunc('month', apply_date)::DATE AS month_start_date,
       coalesce(source_id, 'UNKNOWN') AS source_id,
       coalesce(campaign_id, 'UNKNOWN') AS campaign_id,
       count(*) AS application_count
FROM fact_application
WHERE apply_date IS NOT NULL
GROUP BY 1, 2, 3
