SELECT month_start_date,
       CASE is_rural WHEN true THEN 'rural' WHEN false THEN 'non_rural' ELSE 'unknown' END AS site_type,
       count(*) AS open_reqs,
       count(*) FILTER (age > 60) AS at_risk_reqs,
       at_risk_reqs / open_reqs AS at_risk_rate,
       avg(age) AS avg_age_days
FROM open_requisitions
GROUP BY 1, 2
