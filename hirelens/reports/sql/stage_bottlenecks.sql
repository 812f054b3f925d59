SELECT coalesce(specialty, 'Unknown') AS specialty,
       from_stage,
       count(*) AS moves,
       avg(days_in_previous_stage) AS avg_days,
       quantile_cont(days_in_previous_stage::DOUBLE, 0.5) AS median_days,
       quantile_cont(days_in_previous_stage::DOUBLE, 0.9) AS p90_days,
       avg((days_in_previous_stage > sla_days_target)::INT) AS late_rate
FROM fact_stage_event
LEFT JOIN located_applications USING (application_id)
WHERE from_stage IS NOT NULL AND days_in_previous_stage >= 0
GROUP BY 1, 2
