SELECT date_trunc('month', close_date)::DATE AS month_start_date,
       count(*) AS reqs_closed_in_month,
       (sign(sum(days)) * ((200 * abs(sum(days)) + count(*)) // (2 * count(*))) * 0.01)::DECIMAL(10, 2)
           AS avg_time_to_fill_days
FROM (SELECT close_date, close_date - open_date AS days FROM fact_requisition)
WHERE days IS NOT NULL
GROUP BY 1
