SELECT month_start_date,
       count(capacity_target_open_reqs) AS recruiters_with_target,
       count(*) FILTER (capacity_gap > 0) AS recruiters_over_capacity,
       sum(greatest(capacity_gap, 0))::BIGINT AS excess_reqs,
       100 * recruiters_over_capacity / nullif(recruiters_with_target, 0) AS percent_over_capacity
FROM build_recruiter_capacity
GROUP BY 1
