WITH sequenced AS (
    SELECT *,
           lag(to_stage) OVER history AS previous_stage,
           lag(event_ts) OVER history AS previous_ts,
           sum(is_final::INT) OVER history - is_final::INT AS earlier_endings
    FROM (SELECT DISTINCT application_id, event_ts, from_stage, to_stage, is_final FROM stage_moves)
    WINDOW history AS (PARTITION BY application_id ORDER BY event_ts, from_stage NULLS FIRST, to_stage)
)
SELECT application_id,
       count(*) AS moves,
       count(*) FILTER (from_stage IS DISTINCT FROM previous_stage) AS chain_breaks,
       count(*) FILTER (earlier_endings > 0) AS moves_after_end,
       count(*) FILTER (event_ts = previous_ts) AS tied_moves
FROM sequenced
GROUP BY application_id
HAVING chain_breaks > 0 OR moves_after_end > 0
