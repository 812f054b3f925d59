SELECT application_id, event_ts, from_stage, to_stage, event_type, actor_type, recruiter_id,
       first(stage_event_id ORDER BY loaded_ts, stage_event_id NULLS FIRST) AS stage_event_id,
       min(loaded_ts) AS loaded_ts
FROM fact_stage_event
GROUP BY ALL
