SELECT month_start_date, source_id, campaign_id, count(*) AS hire_count FROM credited_hires GROUP BY ALL
