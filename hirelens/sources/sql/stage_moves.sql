-- The stage events that can be placed in an application's history.
SELECT *, to_stage IN ('Hired', 'Rejected', 'Withdrawn') AS is_final
FROM fact_stage_event
WHERE application_id IS NOT NULL AND event_ts IS NOT NULL AND to_stage IS NOT NULL
