SELECT date_trunc('month', close_date)::DATE AS month_start_date,
       count(*) AS reqs_closed_in_month,
       median(close_date - open_date)::DOUBLE AS median_time_to_fill_days
FROM fact_requisition
WHERE close_date - open_date IS NOT NULL
GROUP BY 1
