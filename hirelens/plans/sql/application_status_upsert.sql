SELECT application_id,
       to_stage AS current_stage,
       event_ts AS stage_since,
       1 + (loaded_ts >= '2026-01-01')::INT + (loaded_ts >= '2026-03-01')::INT AS changed_in_batch
FROM stage_moves
QUALIFY row_number() OVER (
    PARTITION BY application_id ORDER BY event_ts DESC, is_final DESC, to_stage DESC, loaded_ts
) = 1
