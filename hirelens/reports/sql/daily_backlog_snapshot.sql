WITH days AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS snapshot_date
    FROM (SELECT unnest([open_date, close_date]) AS day FROM fact_requisition)
)
SELECT snapshot_date,
       region,
       specialty,
       count(*) AS open_reqs,
       count(*) FILTER (snapshot_date - open_date > 60) AS at_risk_reqs
FROM days
JOIN located_requisitions ON snapshot_date >= open_date AND snapshot_date < coalesce(close_date, 'infinity')
GROUP BY ALL
