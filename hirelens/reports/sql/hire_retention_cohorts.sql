SELECT date_trunc('quarter', start_date)::DATE AS cohort_quarter,
       source_id,
       horizon_days,
       count(*) AS observed_hires,
       count(*) FILTER (coalesce(termination_date, 'infinity') > start_date + horizon_days) AS retained_hires,
       retained_hires / observed_hires AS retention_rate
FROM (SELECT *, unnest([90, 180, 365]) AS horizon_days FROM credited_hires)
WHERE start_date <= coalesce(termination_date, 'infinity') AND start_date + horizon_days <= '2026-03-31'
GROUP BY 1, 2, 3
