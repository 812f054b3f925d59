SELECT count(*) AS total_rows,
       count(*) FILTER (sla_met_flag) AS flagged_met,
       count(*) FILTER (is_late) AS actually_late,
       count(*) FILTER (NOT sla_met_flag AND NOT is_late) AS flag_false_but_should_be_true,
       count(*) FILTER (sla_met_flag AND is_late) AS flag_true_but_should_be_false,
       count(*) FILTER (sla_met_flag = is_late) AS inconsistent_sla_rows,
       ((20000 * flagged_met + total_rows) // nullif(2 * total_rows, 0) * 0.01)::DECIMAL(5, 2)
           AS percentage_flagged_met_sla,
       ((20000 * actually_late + total_rows) // nullif(2 * total_rows, 0) * 0.01)::DECIMAL(5, 2)
           AS percentage_late_based_on_elapsed_time
FROM (SELECT sla_met_flag, days_in_previous_stage > sla_days_target AS is_late FROM fact_stage_event)
WHERE is_late IS NOT NULL
