SELECT month_start_date,
       (
           SELECT count(*)
           FROM fact_requisition
           WHERE month_end_date >= open_date AND month_end_date < coalesce(close_date, 'infinity')
       ) AS open_reqs_month_end,
       coalesce(reqs_closed_in_month, 0) AS reqs_closed_in_month,
       avg_time_to_fill_days,
       coalesce(offers_decided_in_month, 0) AS offers_decided_in_month,
       coalesce(offers_accepted_in_month, 0) AS offers_accepted_in_month,
       offer_accept_rate,
       coalesce(sla_events_in_month, 0) AS sla_events_in_month,
       coalesce(sla_met_in_month, 0) AS sla_met_in_month,
       sla_compliance_rate
FROM month_spine
LEFT JOIN time_to_fill USING (month_start_date)
LEFT JOIN offer_acceptance USING (month_start_date)
LEFT JOIN sla_compliance USING (month_start_date)
