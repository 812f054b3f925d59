SELECT if(sla_met_flag, 'flag_true_but_should_be_false', 'flag_false_but_should_be_true') AS mismatch_type,
       count(*) AS row_count
FROM fact_stage_event
WHERE sla_met_flag <> (days_in_previous_stage <= sla_days_target)
GROUP BY ALL
