SELECT month_start_date,
       recruiter_id,
       open_reqs_month_end AS open_reqs,
       lag(open_reqs) OVER (PARTITION BY recruiter_id ORDER BY month_start_date) AS previous_open_reqs,
       open_reqs - previous_open_reqs AS load_change,
       load_change / nullif(previous_open_reqs, 0) AS change_rate
FROM build_recruiter_capacity
WHERE NOT is_unknown
