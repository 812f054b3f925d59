WITH days AS (
    SELECT unnest([open_date, close_date]) AS day FROM fact_requisition
    UNION ALL SELECT offer_date FROM fact_offer
    UNION ALL SELECT event_ts::DATE FROM fact_stage_event
)
SELECT first_day::DATE AS month_start_date, last_day(first_day) AS month_end_date
FROM (
    SELECT unnest(generate_series(date_trunc('month', min(day)), max(day), INTERVAL 1 MONTH)) AS first_day
    FROM days
)
