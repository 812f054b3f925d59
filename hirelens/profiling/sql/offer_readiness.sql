SELECT table_name,
       max(base_rows) AS total_rows,
       max(percentage) FILTER (metric = 'null_offer_date') AS percentage_null_offer_date,
       max(percentage) FILTER (metric = 'null_offer_status') AS percentage_null_offer_status,
       max(percentage) FILTER (metric = 'blank_offer_status') AS percentage_blank_offer_status,
       max(percentage) FILTER (metric = 'null_proposed_start_date') AS percentage_null_proposed_start_date,
       max(bad_rows) FILTER (metric = 'declined_missing_reason') AS declined_missing_reason,
       max(percentage) FILTER (metric = 'declined_missing_reason') AS percentage_declined_missing_reason
FROM kpi_readiness_rates
WHERE table_name = 'fact_offer'
GROUP BY table_name
