SELECT application_id, to_stage AS current_stage, event_ts AS stage_since, idle_days
FROM (
    SELECT *, (max(event_ts::DATE) OVER () - event_ts::DATE)::INT AS idle_days
    FROM stage_moves
    QUALIFY row_number() OVER (
        PARTITION BY application_id ORDER BY event_ts DESC, is_final DESC, to_stage DESC
    ) = 1
)
WHERE NOT is_final AND idle_days > 60
