WITH covered AS (
    SELECT facility_id,
           open_date,
           unnest(generate_series(open_date, least(close_date - 1, DATE '2026-03-31'), INTERVAL 1 DAY))::DATE
               AS day
    FROM fact_requisition
    WHERE facility_id IS NOT NULL
),
days AS (
    SELECT facility_id,
           day,
           count(*) AS open_reqs,
           count(*) FILTER (open_date = day) AS opened,
           day - (row_number() OVER (PARTITION BY facility_id ORDER BY day))::INT AS run
    FROM covered
    GROUP BY facility_id, day
)
SELECT facility_id,
       min(day) AS first_day,
       max(day) AS last_day,
       count(*)::INT AS spell_days,
       sum(opened)::BIGINT AS reqs,
       max(open_reqs) AS peak_open_reqs
FROM days
GROUP BY facility_id, run
