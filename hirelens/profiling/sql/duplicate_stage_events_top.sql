SELECT application_id, event_ts, from_stage, to_stage, event_type, actor_type, recruiter_id,
       count(*) AS dup_count
FROM fact_stage_event
GROUP BY ALL
HAVING count(*) > 1
ORDER BY dup_count DESC, application_id NULLS FIRST, event_ts NULLS FIRST, from_stage NULLS FIRST,
         to_stage NULLS FIRST, event_type NULLS FIRST, actor_type NULLS FIRST, recruiter_id NULLS FIRST
LIMIT 50
