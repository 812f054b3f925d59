-- The stage events that count towards SLA compliance.
SELECT *, date_trunc('month', event_ts)::DATE AS month_start_date
FROM fact_stage_event
WHERE event_ts IS NOT NULL
  AND sla_days_target IS NOT NULL
  AND days_in_previous_stage IS NOT NULL
  AND sla_met_flag IS NOT NULL
