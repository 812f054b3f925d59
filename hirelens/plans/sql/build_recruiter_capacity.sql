WITH members AS (
    SELECT recruiter_id, false AS is_unknown, target FROM recruiter_targets
    UNION ALL
    SELECT 'Unknown', true, NULL
),
loads AS (
    SELECT month_start_date,
           coalesce(t.recruiter_id, 'Unknown') AS recruiter_id,
           t.recruiter_id IS NULL AS is_unknown,
           count(*) AS open_reqs
    FROM open_requisitions o
    LEFT JOIN recruiter_targets t ON t.recruiter_id = trim(o.recruiter_id, ' ')
    GROUP BY 1, 2, 3
)
SELECT month_start_date,
       recruiter_id,
       is_unknown,
       coalesce(open_reqs, 0) AS open_reqs_month_end,
       target AS capacity_target_open_reqs,
       open_reqs_month_end - target AS capacity_gap,
       coalesce(open_reqs_month_end > target, false) AS is_over_capacity
FROM (
    SELECT *, unnest((SELECT list(m.month_start_date) FROM requisition_months m)) AS month_start_date
    FROM members
)
LEFT JOIN loads USING (month_start_date, recruiter_id, is_unknown)
