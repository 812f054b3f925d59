WITH left_rows (check_name, month_start_date, amount) AS (
    SELECT unnest(['risk_backlog', 'capacity_backlog']), month_start_date, open_reqs_month_end
    FROM build_enterprise_health
    UNION ALL SELECT 'declines', month_start_date, declined_offers FROM build_quality_stability
    UNION ALL SELECT 'spend', date_trunc('month', date)::DATE, spend_usd FROM fact_job_board_daily
),
right_rows (check_name, month_start_date, amount) AS (
    SELECT 'risk_backlog', month_start_date, open_reqs FROM build_staffing_risk
    UNION ALL SELECT 'capacity_backlog', month_start_date, open_reqs_month_end FROM build_recruiter_capacity
    UNION ALL SELECT 'declines', month_start_date, declined_offers FROM build_offer_decline_reasons
    UNION ALL SELECT 'spend', month_start_date, total_spend_usd FROM build_spend_effectiveness
)
SELECT *, (left_total - right_total)::DECIMAL(18, 2) AS difference
FROM (
    SELECT check_name, month_start_date, coalesce(sum(amount), 0)::DECIMAL(18, 2) AS left_total
    FROM left_rows
    GROUP BY 1, 2
)
JOIN (
    SELECT check_name, month_start_date, coalesce(sum(amount), 0)::DECIMAL(18, 2) AS right_total
    FROM right_rows
    GROUP BY 1, 2
) USING (check_name, month_start_date)
