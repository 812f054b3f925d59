WITH months AS (
    SELECT date_trunc('month', date)::DATE AS month_start_date,
           coalesce(b.campaign_id, 'UNKNOWN') AS campaign_id,
           sum(spend_usd) AS spend,
           (spend * 100)::BIGINT AS cents,
           sum(applications_completed) AS applications,
           sum(spend_usd) FILTER (date < starts OR date > ends) AS off_schedule
    FROM fact_job_board_daily b
    LEFT JOIN (
        SELECT campaign_id, min(start_date) AS starts, max(end_date) AS ends FROM dim_campaign GROUP BY 1
    ) c ON c.campaign_id = coalesce(b.campaign_id, 'UNKNOWN')
    WHERE date IS NOT NULL
    GROUP BY 1, 2
)
SELECT month_start_date,
       campaign_id,
       spend::DECIMAL(18, 2) AS total_spend_usd,
       applications::BIGINT AS total_applications,
       (sign(cents) * ((2 * abs(cents) + applications) // nullif(2 * greatest(applications, 0), 0))
           * 0.01)::DECIMAL(18, 2) AS cost_per_application,
       coalesce(off_schedule, 0)::DECIMAL(18, 2) AS off_schedule_spend_usd
FROM months
