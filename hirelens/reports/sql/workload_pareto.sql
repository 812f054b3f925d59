SELECT month_start_date,
       recruiter_id,
       open_reqs_month_end AS open_reqs,
       (row_number() OVER busiest_first)::INT AS load_rank,
       open_reqs_month_end / sum(open_reqs_month_end) OVER whole_month AS load_share,
       sum(open_reqs_month_end) OVER busiest_first / sum(open_reqs_month_end) OVER whole_month
           AS cumulative_share
FROM build_recruiter_capacity
WHERE NOT is_unknown AND open_reqs_month_end > 0
WINDOW whole_month AS (PARTITION BY month_start_date),
       busiest_first AS (PARTITION BY month_start_date ORDER BY open_reqs_month_end DESC, recruiter_id)
