SELECT month_start_date,
       (row_number() OVER (ORDER BY open_reqs_month_end DESC, recruiter_id))::INT AS load_rank,
       recruiter_id,
       open_reqs_month_end AS open_reqs,
       capacity_target_open_reqs,
       capacity_gap
FROM build_recruiter_capacity
WHERE NOT is_unknown AND month_start_date = (SELECT max(m.month_start_date) FROM requisition_months m)
QUALIFY load_rank <= 25
