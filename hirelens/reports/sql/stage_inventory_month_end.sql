WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(event_ts)), max(event_ts), INTERVAL 1 MONTH))::DATE
               AS month_start_date
    FROM stage_moves
),
standing AS (
    SELECT month_start_date, to_stage, is_final, last_day(month_start_date) - event_ts::DATE AS wait
    FROM months
    JOIN stage_moves ON event_ts::DATE <= last_day(month_start_date)
    QUALIFY row_number() OVER (
        PARTITION BY month_start_date, application_id ORDER BY event_ts DESC, is_final DESC, to_stage DESC
    ) = 1
)
SELECT month_start_date,
       to_stage AS stage,
       count(*) AS applications,
       avg(wait) AS avg_wait_days,
       max(wait)::INT AS max_wait_days
FROM standing
WHERE NOT is_final
GROUP BY 1, 2
