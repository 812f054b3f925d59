SELECT month_start_date,
       coalesce(t.recruiter_id, 'Unknown') AS recruiter_id,
       count(*) AS sla_events_in_month,
       count(*) FILTER (sla_met_flag) AS sla_met_in_month,
       ((20000 * sla_met_in_month + count(*)) // (2 * count(*)) * 0.0001)::DECIMAL(10, 4)
           AS sla_compliance_rate
FROM measured_events e
LEFT JOIN recruiter_targets t ON t.recruiter_id = trim(e.recruiter_id, ' ')
GROUP BY 1, 2
