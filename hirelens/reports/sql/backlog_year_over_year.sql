WITH cells AS (
    SELECT month_start_date, region, specialty, count(*) AS open_reqs FROM open_requisitions GROUP BY ALL
)
SELECT present.*,
       past.open_reqs AS prior_year_open_reqs,
       present.open_reqs - past.open_reqs AS yoy_change,
       yoy_change / past.open_reqs AS yoy_rate
FROM cells present
LEFT JOIN cells past
    ON past.month_start_date = present.month_start_date - INTERVAL 12 MONTH
    AND past.region = present.region
    AND past.specialty = present.specialty
