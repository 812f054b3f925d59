WITH counted AS (
    SELECT *,
           sum((NOT is_over_capacity)::INT) OVER (PARTITION BY recruiter_id ORDER BY month_start_date)
               AS calm_months
    FROM build_recruiter_capacity
    WHERE NOT is_unknown
)
SELECT recruiter_id,
       min(month_start_date) AS first_month,
       max(month_start_date) AS last_month,
       count(*)::INT AS streak_months,
       max(capacity_gap) AS peak_gap,
       last_month = (SELECT max(m.month_start_date) FROM requisition_months m) AS is_ongoing
FROM counted
WHERE is_over_capacity
GROUP BY recruiter_id, calm_months
