SELECT DATE '2026-03-01' AS month_start_date,
       (SELECT coalesce(sum(total_open_reqs), 0)::BIGINT FROM backlog_heatmap) AS open_reqs,
       median_time_to_fill_days,
       offer_accept_rate,
       sla_compliance_rate,
       (SELECT c.cost_per_hire FROM latest_cost_per_hire c WHERE slice_type = 'all') AS cost_per_hire,
       agency_reliance_percent
FROM (SELECT DATE '2026-03-01' AS month_start_date)
LEFT JOIN median_time_to_fill USING (month_start_date)
LEFT JOIN offer_acceptance USING (month_start_date)
LEFT JOIN sla_compliance USING (month_start_date)
LEFT JOIN agency_reliance USING (month_start_date)
