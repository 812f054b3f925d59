WITH every_month AS (
    SELECT *, unnest((SELECT list(month_start_date) FROM requisition_months)) AS month
    FROM located_requisitions
    WHERE open_date <= coalesce(close_date, 'infinity')
),
aged AS (
    SELECT *,
           CASE WHEN open_date <= last_day(month) AND coalesce(close_date, 'infinity') > last_day(month)
                THEN last_day(month) - open_date END AS age
    FROM every_month
)
SELECT month AS month_start_date,
       specialty,
       lag(count(age), 1, 0) OVER (PARTITION BY specialty ORDER BY month) AS opening_backlog,
       count(*) FILTER (date_trunc('month', open_date) = month) AS opened,
       count(*) FILTER (date_trunc('month', close_date) = month) AS closed,
       count(age) AS closing_backlog,
       count(*) FILTER (age <= 30) AS age_0_30,
       count(*) FILTER (age BETWEEN 31 AND 60) AS age_31_60,
       count(*) FILTER (age BETWEEN 61 AND 90) AS age_61_90,
       count(*) FILTER (age > 90) AS age_over_90
FROM aged
GROUP BY month, specialty
