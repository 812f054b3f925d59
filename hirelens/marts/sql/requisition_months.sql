-- The months from the first to the last opening or closing.
WITH days AS (SELECT unnest([open_date, close_date]) AS day FROM fact_requisition)
SELECT first_day::DATE AS month_start_date, last_day(first_day) AS month_end_date
FROM (
    SELECT unnest(generate_series(date_trunc('month', min(day)), max(day), INTERVAL 1 MONTH)) AS first_day
    FROM days
)
