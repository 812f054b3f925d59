SELECT month_start_date, source_id, campaign_id, count(*) AS offer_count FROM credited_offers GROUP BY ALL
